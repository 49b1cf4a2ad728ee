"""Chosen Path recursion: bucket sets so that every similar pair is likely to share a bucket.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). A run
starts with all sets in one bucket. Each bucket samples ``1 / threshold`` token positions on average
and splits on those tokens, so a pair at the threshold shares one child bucket in expectation, while
dissimilar pairs are separated quickly. Each Spark iteration splits all buckets of all runs by one level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm.hot_keys import with_salt, with_group_totals
from costloom.llm.runtime import materialise, materialise_with_metrics
from costloom.llm.shingles import TOKEN_BYTES, NUM_MINHASH_TOKENS
from costloom.operators.frames import union_all

# Depth assumed when choosing the initial number of runs. More runs are added if they go deeper.
_PLANNED_DEPTH = 6

# At this depth every bucket is a leaf, regardless of its size.
_MAX_DEPTH = 24

# A bucket whose mean similarity reaches this fraction of the threshold gains nothing from splitting.
_DENSE_RATIO = 0.9

_SIGN_BITS = 32


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall, and bucket and block sizes for the similarity join."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.9999
    # A bucket's sketches are compared by brute force unless splitting saves more than this many comparisons per set.
    bucket_sets: int = 1024
    # Approximate size limits per block. Shingles are compared for two blocks of sets at a time.
    block_sets: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 0.999999):
            raise ConfigurationError(
                "The threshold must be from 0.2 to 1, and the recall from 0 to 0.999999"
            )
        if (
            min(
                self.shingle_words,
                self.bucket_sets,
                self.block_sets,
                self.block_shingles,
            )
            < 1
        ):
            raise ConfigurationError("Shingle, bucket and block sizes must be positive")

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial PMF of the number of matching tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASH_TOKENS, n) * p**n * q ** (NUM_MINHASH_TOKENS - n)
                for n in range(NUM_MINHASH_TOKENS + 1)
            ]
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a pair to be compared exactly. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), (1 - self.recall) / 10, "right"
            )
        )

    def expected_recall(self, depths: list[int]) -> float:
        """Return the probability of finding a pair at the threshold, assuming it is in each run's deepest buckets."""
        agreement = np.arange(NUM_MINHASH_TOKENS + 1) / NUM_MINHASH_TOKENS
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        collision_probs = [np.ones(NUM_MINHASH_TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            miss_prob = 1 - agreement * collision_probs[-1]
            collision_probs.append(
                1
                - miss_prob**min_children
                * (1 - extra_child_prob + extra_child_prob * miss_prob)
            )
        hit_prob = 1 - math.prod(
            (1 - collision_probs[depth] for depth in depths), start=collision_probs[0]
        )
        return float((self._agreement_chances * hit_prob)[self.least_agreement :].sum())


def build_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``(node, leaf, sets)`` for all leaves with two or more sets, adding runs until the target recall is met.

    ``sets`` has the columns ``node``, ``tokens`` and ``signs``. Leaves with the same members
    have the same id across runs.
    """
    leaves: list[DataFrame] = []
    depths: list[int] = []
    while settings.expected_recall(depths) < settings.recall:
        planned_depths = [max(depths, default=_PLANNED_DEPTH)]
        while settings.expected_recall(depths + planned_depths) < settings.recall:
            planned_depths.append(planned_depths[0])
        new_leaves, new_depths = _descend(
            sets, range(len(depths), len(depths) + len(planned_depths)), settings
        )
        leaves += new_leaves
        depths += new_depths
    return union_all(leaves)


def _descend(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> tuple[list[DataFrame], list[int]]:
    """Split buckets for the given runs, returning the leaves of each level and the depth of each run."""
    roots = sets.withColumn("run", F.explode(F.lit(list(runs))))
    frontier = roots.withColumns(
        {"path": F.xxhash64("run"), "position": F.col("run") * 7}
    )
    leaves, depths = [], dict.fromkeys(runs, 1)
    for depth in range(1, _MAX_DEPTH + 1):
        members = with_group_totals(
            with_salt(_children(frontier, settings.threshold), "node"),
            "path",
            having=F.col("sets") > 1,
            sets=F.count("*"),
            leaf=F.bit_xor(F.xxhash64("node")),
            # The first level replicates every set many times, so skip the estimate to keep its rows narrow.
            similarity=_estimate_mean_similarity() if depth > 1 else F.lit(0.0),
        )
        # Splitting separates a set from dissimilar members, so it only pays off when there are many of them.
        saved_comparisons = F.col("sets") * (
            1 - F.col("similarity") / (_DENSE_RATIO * settings.threshold)
        )
        should_split = (saved_comparisons > settings.bucket_sets) & F.lit(
            depth < _MAX_DEPTH
        )
        level, metrics = materialise_with_metrics(
            members.select(
                "node",
                "run",
                "path",
                "position",
                "leaf",
                "sets",
                should_split.alias("goes_on"),
            ),
            open_runs=F.collect_set(F.when(F.col("goes_on"), F.col("run"))),
        )
        leaves.append(level.filter(~F.col("goes_on")).select("node", "leaf", "sets"))
        if not metrics["open_runs"]:
            break
        depths.update(dict.fromkeys(metrics["open_runs"], depth + 1))
        paths = F.collect_list(F.struct("run", "path", "position")).alias("paths")
        active_sets = sets.join(
            level.filter("goes_on").groupBy("node").agg(paths), "node"
        )
        if depth == 1:
            # Most sets finish at the first level. Materialise the rest so deeper levels read only their tokens.
            active_sets = materialise(active_sets)
            sets = active_sets.drop("paths")
        frontier = active_sets.select(*sets.columns, F.inline("paths"))
    return leaves, list(depths.values())


def _children(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets by hashing its tokens at the positions its bucket samples.

    Positions advance by random steps so that a path does not reuse a position too soon.
    """
    extra_child_prob, min_children = math.modf(1 / threshold)
    uniform_hash = F.pmod(F.xxhash64("path"), 1 << 20) / (1 << 20)
    last_child = (uniform_hash < extra_child_prob).cast("int") + int(min_children) - 1
    step = 1 + F.pmod(F.hash("path"), 4)
    children = members.withColumn("child", F.explode(F.sequence(F.lit(0), last_child)))
    children = children.withColumn(
        "position", (F.col("position") + step + F.col("child")) % NUM_MINHASH_TOKENS
    )
    token = F.substring("tokens", F.col("position") * TOKEN_BYTES + 1, TOKEN_BYTES)
    return children.select(
        "node",
        "signs",
        "run",
        "position",
        F.xxhash64("path", "position", token).alias("path"),
    )


def _estimate_mean_similarity() -> Column:
    """Return an aggregate that estimates a bucket's mean pairwise similarity without generating pairs.

    Each bit of ``signs`` is one bit of a token, interpreted as +1 or -1. The expected product of two
    sets' signs is their similarity, so the squared mean sign estimates the mean over all pairs.
    """
    sum_squares_sql = " + ".join(
        f"pow(2 * sum(getbit(signs, {bit})) / count(*) - 1, 2)"
        for bit in range(_SIGN_BITS)
    )
    return F.expr(sum_squares_sql) / _SIGN_BITS
