"""Verify matches within a cluster of near-duplicates without pairwise comparison.

Each set is compared once with the cluster's centroid C: the shingles found in most of its sets.
If two sets are missing d1 and d2 of those shingles and have a1 and a2 extra ones, their similarity is at least

    (|C| - d1 - d2) / (|C| + a1 + a2).

Define a set's distance as ``(d + threshold * a) / |C|``. The bound reaches the threshold if the two
distances sum to at most ``1 - threshold``. The sets proven to match this way form the cluster's core.
The bound holds for any C, so a poor centroid only leaves more pairs to be compared individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.hot_keys import with_salt, with_group_totals, join_lookup
from costloom.llm.runtime import materialise

CORE_COLUMNS = "node long, first_id long, partners long, parent long, core long"

# Approximate number of sets sampled per cluster to compute its centroid.
_CENTROID_SAMPLE_SIZE = 64


def assign_clusters(members: DataFrame, bucket_sets: int) -> DataFrame:
    """Assign a cluster id (``crowd``) to each ``node`` in a leaf with more than ``bucket_sets`` sets.

    ``members`` has each node's ``places``: the ``(sets, leaf)`` of its leaves. Every run separates some
    of a group's sets from its main leaf, so each leaf is merged into the largest leaf it shares a set with.
    The ``votes`` column flags the nodes sampled for the centroid.
    """
    is_oversized = F.col("sets") > bucket_sets
    members = members.withColumn("largest", F.array_max("places"))
    leaves = members.select("largest", F.inline("places")).filter(is_oversized)
    leaves = leaves.groupBy("leaf").agg(F.max("largest").alias("joined"))
    nodes = join_lookup(
        with_salt(members.select("node", "largest.*").filter(is_oversized), "node"),
        leaves,
        "leaf",
    )
    is_sampled = (
        F.pmod(F.xxhash64("node"), F.col("joined.sets")) < _CENTROID_SAMPLE_SIZE
    )
    return nodes.select(
        "node", F.col("joined.leaf").alias("crowd"), is_sampled.alias("votes")
    )


def find_cluster_cores(
    members: DataFrame, threshold: float, all_pairs: bool
) -> DataFrame:
    """Return one row for each set in a cluster's core.

    ``partners`` counts the documents in the core's other sets, ``parent`` is the core's smallest id
    and ``core`` is its smallest node.

    ``members`` has the columns from ``assign_clusters``, plus ``first_id``, ``copies`` and the ``shingles``
    array. With ``all_pairs``, every pair of sets in a core matches. Otherwise, each set matches the one
    nearest the centroid, which still connects them and allows up to twice the radius.
    """
    with_centroids = join_lookup(
        with_salt(members, "node"), _compute_centroids(members.filter("votes")), "crowd"
    )
    overlap = F.size(F.array_intersect("shingles", "centre"))
    centroid_size = F.size("centre")
    distance = (
        centroid_size - overlap + threshold * (F.size("shingles") - overlap)
    ) / centroid_size
    distances = materialise(
        with_centroids.select(
            "node", "first_id", "copies", "crowd", distance.alias("distance")
        )
    )

    radius = (
        F.lit((1 - threshold) / 2) if all_pairs else 1 - threshold - F.min("distance")
    )
    distances = with_group_totals(
        with_salt(distances, "node"), "crowd", having=F.lit(True), reach=radius
    )
    cores = with_group_totals(
        with_salt(distances.filter(F.col("distance") < F.col("reach")), "node"),
        "crowd",
        having=F.col("sets") > 1,
        sets=F.count("*"),
        documents=F.sum("copies"),
        parent=F.min("first_id"),
        core=F.min("node"),
    )
    return cores.select(
        "node",
        "first_id",
        (F.col("documents") - F.col("copies")).alias("partners"),
        "parent",
        "core",
    )


def _compute_centroids(sample: DataFrame) -> DataFrame:
    """Return the shingles in over half of each cluster's sampled sets. A centroid is at most twice their mean size."""
    sample_sizes = sample.groupBy("crowd").agg(F.count("*").alias("voters"))
    shingle_counts = (
        sample.select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(sample_sizes, "crowd").filter(
        2 * F.col("count") > F.col("voters")
    )
    return majority_shingles.groupBy("crowd").agg(
        F.collect_list("shingle").alias("centre")
    )
