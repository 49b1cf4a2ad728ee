"""The pipeline from facts through both allocation phases to indicators."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators import allocation, indicators
from costloom.operators.lineage import checkpointed


@dataclass(frozen=True)
class CostModel:
    """Tables derived from period totals using one allocation rule set."""

    totals: DataFrame
    rules: DataFrame
    rule_set: str = allocation.ACTIVE

    @classmethod
    def of_facts(
        cls,
        facts: DataFrame,
        centres: DataFrame,
        rules: DataFrame,
        concentration: bool = True,
    ) -> CostModel:
        """Build a model by scanning the facts once, eagerly; see ``allocation.aggregate_period_totals``."""
        return cls(
            checkpointed(
                allocation.aggregate_period_totals(facts, centres, concentration)
            ),
            rules,
        )

    def under(self, rule_set: str) -> CostModel:
        """Return a model that applies ``rule_set`` to the same totals."""
        return replace(self, rule_set=rule_set)

    @cached_property
    def revenue_facts(self) -> DataFrame:
        """One aggregated revenue fact per service and period, so reports do not rescan the facts."""
        revenue_totals = self.totals.filter("revenue IS NOT NULL")
        return revenue_totals.select(
            F.lit("REVENUE").alias("fact_type"),
            "entity_code",
            "period_id",
            F.col("revenue").alias("amount"),
        )

    @cached_property
    def shared_allocation(self) -> DataFrame:
        return allocation.allocate_shared_costs(
            self.totals, allocation.get_phase_rules(self.rules, self.rule_set, 1)
        )

    @cached_property
    def centre_costs(self) -> DataFrame:
        return allocation.compute_operating_costs(self.totals, self.shared_allocation)

    @cached_property
    def service_allocation(self) -> DataFrame:
        return allocation.allocate_to_services(
            self.centre_costs, allocation.get_phase_rules(self.rules, self.rule_set, 2)
        )

    @cached_property
    def centre_indicators(self) -> DataFrame:
        return indicators.centre_indicators(self.centre_costs)

    @cached_property
    def service_indicators(self) -> DataFrame:
        return indicators.service_indicators(self.totals, self.service_allocation)
