"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingles are first collapsed into one set. Chosen Path recursion assigns
the sets to buckets, where a brute-force comparison of compact sketches finds candidate matches.
Only sets with a candidate are verified exactly on their shingles.

A pair may share many buckets but is verified once: each set belongs to one block and is replicated
to one tile (a pair of blocks) for each block containing a candidate. Each tile aggregates its links
locally into a count and a spanning edge per set, so pairs are never materialised as rows and a large
cluster is spread across many tasks. Pairs within the core of such a cluster are not compared at all,
because the ``crowds`` module proves that they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm import arrays, shingles
from costloom.llm.chosen_path import JoinSettings, build_leaf_buckets
from costloom.llm.components import connected_components, find_component_roots
from costloom.llm.crowds import CORE_COLUMNS, find_cluster_cores, assign_clusters
from costloom.llm.documents import (
    KEY_COLUMNS,
    doc_id,
    key_columns,
    to_keyed_rows,
    sanitise_text,
)
from costloom.llm.hot_keys import (
    explode_salts,
    with_salt,
    collect_salts,
    with_group_totals,
    join_lookup,
)
from costloom.llm.runtime import (
    Batches,
    map_batches,
    materialise,
    materialise_with_metrics,
)
from costloom.operators.frames import create_literal_df
from costloom.operators.joins import broadcast_within_limit, estimate_size_bytes

_IDENTITY_COLUMNS = ("node", "first_id", "fingerprint", "copies")
_SKETCH_COLUMNS = ("size", "tokens", "sketch", "signs")


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold. Text is
    split on whitespace and lowercased; a text with too few words becomes a single shingle. Every link
    is verified exactly. A class is a connected component, identified by its minimum ``doc_id``.

    A text without words has no links. Rows with a null id are excluded from matching and get no links
    and a null class. Duplicate rows are linked to each other, and different texts with the same id
    may share a class.
    """
    return _assign_duplicate_classes(docs, settings, counted=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one copy of the lowest-id document in each ``jaccard_join`` class, plus all rows with a null id."""
    doc_stats = (
        _assign_duplicate_classes(docs, settings, counted=False)
        .filter(F.isnotnull("doc_id"))
        .groupBy(KEY_COLUMNS)
    )
    doc_stats = doc_stats.agg(
        F.bool_and(F.col("doc_id") == F.col("class_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicates, metrics = materialise_with_metrics(
        doc_stats.filter(~F.col("leads") | (F.col("rows") > 1)),
        repeated_leaders=F.count_if("leads"),
    )
    keyed_docs = to_keyed_rows(docs)
    deduped = keyed_docs.join(duplicates, KEY_COLUMNS, "left_anti")
    if metrics["repeated_leaders"]:
        deduped = deduped.unionByName(
            keyed_docs.join(
                duplicates.filter("leads"), KEY_COLUMNS, "left_semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return deduped.select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, settings: JoinSettings, counted: bool
) -> DataFrame:
    """Return each row's ``KEY_COLUMNS``, id, duplicate class and link count.

    If ``counted`` is false, ``n_links`` only indicates whether the row has any links.
    """
    sketched = map_batches(
        docs.select(*key_columns(), doc_id(), sanitise_text()),
        partial(_sketch_batches, words=settings.shingle_words),
        "doc long, version long, doc_id long, fingerprint binary, size long, tokens binary, sketch binary, signs long",
    )
    salted = with_salt(materialise(sketched), *KEY_COLUMNS)
    sets = salted.dropna(subset=["doc_id", "fingerprint"]).groupBy("fingerprint")
    sets = sets.agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        collect_salts(),
        *(F.first(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    sets = materialise(sets.withColumn("node", F.monotonically_increasing_id()))

    links = _find_links(docs, sets, settings, counted)
    edges = links.filter(F.col("first_id") != F.col("parent")).select(
        F.col("first_id").alias("node"), "parent"
    )
    components = connected_components(edges).withColumnRenamed("node", "first_id")
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))

    set_classes = sets.join(link_counts, "node", "left").join(
        components, "first_id", "left"
    )
    set_classes = set_classes.select(
        "fingerprint",
        "salts",
        F.coalesce("parent", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
    )
    joined = salted.join(
        explode_salts(set_classes.filter(F.col("n_links") > 0)),
        ["fingerprint", "salt"],
        "left",
    )
    return joined.select(
        *KEY_COLUMNS,
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _find_links(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings, counted: bool
) -> DataFrame:
    """Return ``(node, first_id, partners, parent)`` rows that connect all linked sets.

    If ``counted`` is true, summing ``partners`` per node gives its number of linked documents in other sets.
    """
    leaves = build_leaf_buckets(sets.select("node", "tokens", "signs"), settings)
    leaves_by_node = leaves.groupBy("node").agg(
        F.collect_set(F.struct("sets", "leaf")).alias("places")
    )
    largest_leaf = F.array_max("places")
    members, metrics = materialise_with_metrics(
        leaves_by_node.join(sets.select("node", "size", "sketch"), "node").withColumn(
            "home", largest_leaf["leaf"]
        ),
        crowded=F.count_if(largest_leaf["sets"] > settings.bucket_sets),
    )
    cores = create_literal_df(docs.sparkSession, CORE_COLUMNS)
    if metrics["crowded"]:
        clusters = materialise(assign_clusters(members, settings.bucket_sets))
        clustered_sets = sets.select(*_IDENTITY_COLUMNS).join(clusters, "node")
        cores = materialise(
            find_cluster_cores(
                materialise(_with_shingles(docs, clustered_sets, settings)),
                settings.threshold,
                counted,
            )
        )
        members = members.join(clusters, "node", "left").withColumn(
            "home", F.coalesce("crowd", "home")
        )
    members = members.join(cores.select("node", "core"), "node", "left")
    return _verify_candidates(
        docs, sets, _find_candidates(members, settings), settings
    ).unionByName(cores.drop("core"))


def _find_candidates(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set with a sketch match in some leaf, with its ``block`` and its matches' blocks (``others``).

    Blocks subdivide the sets with the same ``home`` key, so similar sets occupy few blocks. Pairs within
    a ``core`` are excluded, and each core gets its own blocks so those pairs are not compared later either.
    """
    members = with_salt(members.withColumn("home", F.xxhash64("home", "core")), "node")
    blocks_needed = F.greatest(
        F.count("*") / settings.block_sets, F.sum("size") / settings.block_shingles
    )
    with_block_counts = with_group_totals(
        members, "home", having=F.lit(True), blocks=F.ceil(blocks_needed)
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    group_id = F.coalesce("core", "node")
    leaf_members = with_block_counts.select(
        "node",
        "sketch",
        block_id.alias("block"),
        group_id.alias("kin"),
        F.inline("places"),
    )

    core_counts = (
        members.filter(F.isnotnull("core"))
        .select("core", F.inline("places"))
        .groupBy("leaf", "core")
        .count()
    )
    largest_cores = core_counts.groupBy("leaf").agg(
        F.max(F.struct("count", "core")).alias("main")
    )
    candidates = map_batches(
        _build_leaf_tiles(
            join_lookup(with_salt(leaf_members, "node"), largest_cores, "leaf", "left"),
            settings.bucket_sets,
        ),
        partial(_prefilter_batches, least_agreement=settings.least_agreement),
        "node long, block long, others array<long>",
    )
    candidate_blocks = F.array_distinct(F.flatten(F.collect_set("others")))
    return materialise(
        candidates.groupBy("node", "block").agg(candidate_blocks.alias("others"))
    )


def _build_leaf_tiles(leaf_members: DataFrame, bucket_sets: int) -> DataFrame:
    """Split each leaf into chunks and build a tile per chunk pair, unless both are in the leaf's ``main`` core."""
    in_core = F.col("kin") == F.col("main.core")
    core_size = F.zeroifnull("main.count")
    core_chunks = F.ceil(core_size / bucket_sets)
    non_core_chunks = F.ceil((F.col("sets") - core_size) / bucket_sets)
    node_hash = F.xxhash64("node")
    chunk_id = F.when(
        in_core, non_core_chunks + F.pmod(node_hash, core_chunks)
    ).otherwise(F.pmod(node_hash, non_core_chunks))
    fan_out = F.when(in_core, non_core_chunks).otherwise(non_core_chunks + core_chunks)
    replicated = leaf_members.filter(non_core_chunks > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), fan_out - 1))
    )
    return _in_tiles(
        replicated,
        F.xxhash64("leaf", chunk_id),
        F.xxhash64("leaf", "other"),
        "node",
        "block",
        "kin",
        "sketch",
    )


def _verify_candidates(
    docs: DataFrame, sets: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidates exactly, returning the linked document count and minimum connected id per tile and linked set."""
    candidate_sets = sets.select(*_IDENTITY_COLUMNS).join(
        candidates, "node", "left_semi"
    )
    shingled = _with_shingles(docs, candidate_sets, settings, packed=True)
    members = candidates.join(shingled, "node").withColumn("other", F.explode("others"))
    tiled = _in_tiles(members, F.col("block"), F.col("other"), *shingled.columns)
    verify_fn = partial(_verify_batches, threshold=settings.threshold)
    return materialise(
        map_batches(
            tiled, verify_fn, "node long, first_id long, partners long, parent long"
        )
    )


def _with_shingles(
    docs: DataFrame, wanted: DataFrame, settings: JoinSettings, packed: bool = False
) -> DataFrame:
    """Replace ``fingerprint`` in the ``wanted`` sets with ``shingles``, as an array or, if ``packed``, as binary.

    Document text is not shuffled as long as ``wanted`` is small enough to broadcast.
    """
    wanted, metrics = materialise_with_metrics(wanted, size=estimate_size_bytes())
    texts = docs.select(doc_id().alias("first_id"), sanitise_text())
    texts = texts.join(broadcast_within_limit(wanted, metrics["size"]), "first_id")
    passthrough_schema = wanted.drop("fingerprint").schema
    shingle_fn = partial(
        _shingle_batches,
        words=settings.shingle_words,
        carried=passthrough_schema.names,
        packed=packed,
    )
    output_schema = f"{passthrough_schema.toDDL()}, shingles {'binary' if packed else 'array<long>'}"
    return map_batches(texts, shingle_fn, output_schema).dropDuplicates(["node"])


def _in_tiles(
    members: DataFrame, own: Column, other: Column, *columns: str
) -> DataFrame:
    """Repartition and sort by tile to co-locate the rows of each pair of groups.

    ``side`` is 1 or -1 to distinguish the two groups, or 0 when a group is paired with itself.
    """
    tile = F.xxhash64(F.least(own, other), F.greatest(own, other))
    side = (own < other).cast("int") - (own > other).cast("int")
    tiled = members.select(tile.alias("tile"), side.alias("side"), *columns)
    return tiled.repartition("tile").sortWithinPartitions("tile")


def _sketch_batches(batches: Batches, words: int) -> Batches:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return arrays.binary_column(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].size
        )

    for batch in arrays.rebatch_by_size(batches, "text"):
        sets = shingles.shingle_sets(batch["text"], words)
        tokens = shingles.minhash_tokens(sets)
        sketches = shingles.b_bit_sketches(tokens)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
                "fingerprint": shingles.fingerprints(sets),
                "size": [len(row) for row in sets],
                "tokens": pack_rows(tokens),
                "sketch": pack_rows(sketches),
                "signs": sketches[:, 0, 0].astype(np.int64),
            }
        )


def _shingle_batches(
    batches: Batches, words: int, carried: list[str], packed: bool
) -> Batches:
    build_column = arrays.binary_column if packed else arrays.list_column
    for batch in arrays.rebatch_by_size(batches, "text"):
        sets = shingles.shingle_sets(batch["text"], words)
        shingle_column = build_column(
            np.concatenate(sets).view(np.int64),
            arrays.lengths_to_offsets([len(row) for row in sets]),
        )
        # Check the fingerprint, since different texts can share an id.
        is_match = [
            actual == expected
            for actual, expected in zip(
                shingles.fingerprints(sets), batch["fingerprint"]
            )
        ]
        yield batch.select(carried).append_column("shingles", shingle_column).filter(
            is_match
        )


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray | bool]]:
    """Yield each tile's row slice, the left and right indices within it, and a mask of the pairs to compare."""
    sides = batch["side"].to_numpy()
    for start, end in pairwise(arrays.run_offsets(batch["tile"].to_numpy()).tolist()):
        left = np.flatnonzero(sides[start:end] >= 0)
        right = np.flatnonzero(sides[start:end] <= 0)
        yield slice(start, end), left, right, (
            True if sides[start] else left[:, None] < right
        )


def _prefilter_batches(batches: Batches, least_agreement: int) -> Batches:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        sketches = (
            arrays.get_bytes_and_offsets(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        blocks, block_idx = np.unique(batch["block"].to_numpy(), return_inverse=True)
        _, first_rows, node_idx = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        group_ids = batch["kin"].to_numpy()
        node_block_pairs = []
        for rows, left, right, pair_mask in _iter_tiles(batch):
            is_similar = pair_mask & (
                shingles.count_matching_tokens(
                    sketches[rows][left], sketches[rows][right]
                )
                >= least_agreement
            )
            left_idx, right_idx = np.nonzero(
                is_similar & (group_ids[rows][left, None] != group_ids[rows][right])
            )
            endpoints = rows.start + np.array([left[left_idx], right[right_idx]])
            node_block_pairs.append(
                np.unique(
                    node_idx[endpoints] * len(blocks) + block_idx[endpoints[::-1]]
                )
            )
        source_node_idx, target_block_idx = np.divmod(
            np.unique(np.concatenate(node_block_pairs)), len(blocks)
        )
        offsets = arrays.run_offsets(source_node_idx)
        candidates = batch.select(["node", "block"]).take(
            first_rows[source_node_idx[offsets[:-1]]]
        )
        yield candidates.append_column(
            "others", arrays.list_column(blocks[target_block_idx], offsets)
        )


def _verify_batches(batches: Batches, threshold: float) -> Batches:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        data, byte_offsets = arrays.get_bytes_and_offsets(batch["shingles"])
        values = data.view(np.uint64)
        offsets = byte_offsets // 8
        sizes = np.diff(offsets)
        copies = batch["copies"].to_numpy()
        ids = batch["first_id"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        parents = ids.copy()
        for rows, left, right, pair_mask in _iter_tiles(batch):
            bounds = offsets[rows.start : rows.stop + 1]
            overlap = shingles.compute_intersection_sizes(
                values[bounds[0] : bounds[-1]], bounds, left, right
            )
            is_linked = pair_mask & (
                overlap / (sizes[rows][left, None] + sizes[rows][right] - overlap)
                >= threshold
            )
            link_counts[rows][left] += is_linked @ copies[rows][right]
            link_counts[rows][right] += copies[rows][left] @ is_linked
            left_idx, right_idx = np.nonzero(is_linked)
            roots = find_component_roots(
                rows.stop - rows.start, left[left_idx], right[right_idx]
            )
            np.minimum.at(parents[rows], roots, ids[rows])
            parents[rows] = parents[rows][roots]
        links = pa.record_batch(
            {
                "node": batch["node"],
                "first_id": ids,
                "partners": link_counts,
                "parent": parents,
            }
        )
        yield links.filter(link_counts > 0)
