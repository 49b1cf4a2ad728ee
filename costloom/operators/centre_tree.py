"""Cost rollups over the centre hierarchy, handling arbitrary depth and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import sum_money
from costloom.functions.periods import reporting_year
from costloom.operators.joins import broadcast_within_limit, estimate_size_bytes
from costloom.operators.lineage import checkpoint_with_metrics


def resolve_ancestors(centres: DataFrame) -> DataFrame:
    """Return each centre's ``ancestors``, nearest first. Traversal stops at a null or unknown parent, or a cycle.

    Uses pointer jumping: each iteration extends an unfinished path with the path of its topmost
    ancestor, so a tree of depth d takes about log2(d) iterations.
    """
    known_parents = centres.select(F.col("centre_code").alias("known_parent"))
    parent = F.nullif("known_parent", "centre_code")
    paths = centres.join(
        known_parents, F.col("parent_code") == F.col("known_parent"), "left"
    ).select(
        "centre_code",
        parent.alias("topmost"),
        F.array_compact(F.array(parent)).alias("ancestors"),
    )
    combined_path = F.coalesce(F.concat("ancestors", "further"), "ancestors")
    distinct_ancestors = F.array_except(combined_path, F.array("centre_code"))
    next_unless_cycle = F.when(
        F.size(distinct_ancestors) == F.size(combined_path), F.col("next_topmost")
    )
    while True:
        paths, metrics = checkpoint_with_metrics(
            paths, unfinished=F.count("topmost"), size=estimate_size_bytes()
        )
        if not metrics["unfinished"]:
            return paths.drop("topmost")
        ancestor_paths = broadcast_within_limit(
            paths.toDF("topmost", "next_topmost", "further"), metrics["size"]
        )
        joined_df = paths.join(ancestor_paths, "topmost", "left")
        paths = joined_df.select(
            "centre_code",
            next_unless_cycle.alias("topmost"),
            distinct_ancestors.alias("ancestors"),
        )


def subtree_costs(facts: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each centre's own annual cost and its subtree total, as booked before allocation."""
    closure_df = resolve_ancestors(centres).select(
        F.col("centre_code").alias("member"),
        F.size("ancestors").alias("member_depth"),
        F.explode(F.concat(F.array("centre_code"), "ancestors")).alias("head"),
    )
    is_subtree_root = F.col("member") == F.col("head")
    subtree_stats = closure_df.groupBy("head").agg(
        F.max(F.when(is_subtree_root, F.col("member_depth"))).alias("depth"),
        F.count("*").alias("subtree_centres"),
    )
    return (
        facts.filter("fact_type = 'COST'")
        .groupBy(F.col("entity_code").alias("member"), reporting_year())
        .agg(F.sum("amount").alias("cost"))
        .join(closure_df, "member")
        .groupBy("head", "reporting_year")
        .agg(
            sum_money(F.when(is_subtree_root, F.col("cost"))).alias("own_cost"),
            sum_money("cost").alias("subtree_cost"),
        )
        .join(subtree_stats, "head")
        .select(
            "head",
            "reporting_year",
            "depth",
            "subtree_centres",
            "own_cost",
            "subtree_cost",
        )
        .withColumnRenamed("head", "centre_code")
    )
