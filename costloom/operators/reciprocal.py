"""Reciprocal cost allocation among shared-service centres that charge each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double
from costloom.operators.allocation import get_phase_rules
from costloom.operators.frames import cross_join_periods
from costloom.operators.lineage import checkpointed

MUTUAL = "MUTUAL"

_SETTLEMENT_SCHEMA = "centre_code string, period_id string, tier string, own_cost double, received_cost double"


def allocate_reciprocal_costs(
    facts: DataFrame,
    centres: DataFrame,
    rules: DataFrame,
    rule_set: str = MUTUAL,
    iterations: int = 50,
) -> DataFrame:
    """Compute each centre's own, received and full cost per period by iterative allocation.

    In each iteration, shared-service centres allocate their current balance; other tiers retain what
    they receive. Periods are independent and bounded in size by the centre master and its rules,
    so each is solved in memory in a single task, avoiding a shuffle per iteration.
    """
    tiers = centres.select("centre_code", "tier")
    shared_centres = tiers.filter("tier = 'SSC'").select("centre_code")
    own_costs = checkpointed(
        facts.filter("fact_type = 'COST'")
        .groupBy(F.col("entity_code").alias("centre_code"), "period_id")
        .agg(to_double(F.sum("amount")).alias("own_cost"))
        .join(shared_centres, "centre_code")
    )
    initial_costs = (
        cross_join_periods(tiers, own_costs)
        .join(own_costs, ["centre_code", "period_id"], "left")
        .fillna({"own_cost": 0.0})
    )
    edges = (
        get_phase_rules(rules, rule_set, 1)
        .join(shared_centres.toDF("source_code"), "source_code", "left_semi")
        .join(
            tiers.withColumnRenamed("centre_code", "destination_code"),
            "destination_code",
            "left_semi",
        )
        .select("source_code", "destination_code", to_double("share").alias("share"))
    )

    def allocate_period(period_costs: pa.Table, period_edges: pa.Table) -> pa.Table:
        codes = period_costs["centre_code"].combine_chunks()
        source_idx = pc.index_in(period_edges["source_code"], codes).to_numpy()
        destination_idx = pc.index_in(
            period_edges["destination_code"], codes
        ).to_numpy()
        shares = period_edges["share"].to_numpy()
        balances = period_costs["own_cost"].to_numpy()
        received = np.zeros(len(codes))
        for _ in range(iterations):
            balances = np.bincount(
                destination_idx,
                weights=balances[source_idx] * shares,
                minlength=len(codes),
            )
            received += balances
        return period_costs.append_column("received_cost", pa.array(received))

    return (
        initial_costs.groupBy("period_id")
        .cogroup(cross_join_periods(edges, own_costs).groupBy("period_id"))
        .applyInArrow(allocate_period, _SETTLEMENT_SCHEMA)
        .withColumn("full_cost", F.col("own_cost") + F.col("received_cost"))
    )
