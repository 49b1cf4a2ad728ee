from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from costloom.llm.components import connected_components
from costloom.llm.documents import deterministic_sample
from costloom.llm.hot_keys import (
    NUM_SALTS,
    explode_salts,
    with_salt,
    with_group_totals,
    join_lookup,
)
from costloom.operators import joins
from costloom.operators.frames import create_literal_df
from tests.support import collect_sorted


def skewed(spark):
    """Build 3000 salted rows: 1000 for hot key 0 and two for each remaining key."""
    return with_salt(
        spark.range(3000).selectExpr("id", "if(id < 1000, 0, id div 2) AS key"), "id"
    )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_explode_salts_emits_one_row_per_set_bit(spark):
    masks = [(1 << salt) - (salt == 63 and 1 << 64) for salt in range(NUM_SALTS)] + [
        0b1010,
        -1,
        0,
        None,
    ]
    expected = [
        (number, salt)
        for number, mask in enumerate(masks)
        for salt in range(NUM_SALTS)
        if (mask or 0) >> salt & 1
    ]
    assert (
        collect_sorted(
            explode_salts(
                create_literal_df(spark, "number int, salts bigint", enumerate(masks))
            )
        )
        == expected
    )


def test_group_totals_spread_hot_key_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = with_group_totals(
        skewed(spark), "key", having=F.lit(True), size=F.count("*")
    )
    assert collect_sorted(joined_df.groupBy("size").count()) == [
        (2, 2000),
        (1000, 1000),
    ]
    assert max_partition_size(joined_df) < 600


def test_uses_salted_join_when_lookup_exceeds_broadcast_limit(
    spark, set_option, monkeypatch
):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    joined_df = join_lookup(
        skewed(spark),
        create_literal_df(
            spark, "key bigint, name string", [(0, "hot"), (700, "cold")]
        ),
        "key",
    )
    assert collect_sorted(joined_df.groupBy("name").count()) == [
        ("cold", 2),
        ("hot", 1000),
    ]
    assert max_partition_size(joined_df) < 300


@pytest.mark.usefixtures("scattered")
def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 500)),
        (1, 2),
        (2, -3),
        (-3, 1),
        (1, 2),
        (7, 7),
    ]
    components_df = connected_components(
        create_literal_df(spark, "node bigint, parent bigint", edges).repartition(5)
    )
    expected = [(1, -3), (2, -3), *((node, 100) for node in range(101, 300))]
    assert collect_sorted(components_df) == [
        *expected,
        *((leaf, 400) for leaf in range(401, 500)),
        (999, 400),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted(
            deterministic_sample(spark.range(0, 5000, 1, num_partitions), 40, "id")
        )
        for num_partitions in (1, 5)
    )
    assert first == second and len(first) == 40
    assert deterministic_sample(spark.range(30), 40, "id").count() == 30
