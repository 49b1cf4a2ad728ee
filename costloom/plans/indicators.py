"""Compute allocations, indicators and alerts, either in full or incrementally for late-arriving facts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import UnbalancedRulesError
from costloom.functions.numbers import to_money
from costloom.functions.periods import in_years, reporting_year
from costloom.operators.alerts import generate_all_alerts
from costloom.operators.allocation import ACTIVE, find_unbalanced_sources
from costloom.operators.cost_model import CostModel
from costloom.operators.frames import union_all
from costloom.settings import DEFAULTS, Settings
from costloom.sources import outputs
from costloom.sources.inputs import ALLOCATION_RULES, COST_CENTRES
from costloom.sources.store import Replace, Store
from costloom.sources.table import Table


def require_balanced_rules(rules: DataFrame) -> None:
    """Raise an error listing sources whose active rules do not total 100%. The centre master bounds the collect."""
    unbalanced = find_unbalanced_sources(
        rules.filter(F.col("rule_set") == ACTIVE)
    ).orderBy("phase", "source_code")
    if violations := unbalanced.collect():
        details = "; ".join(
            f"phase {rule.phase} {rule.source_code} gives {rule.total_pct}%"
            for rule in violations
        )
        raise UnbalancedRulesError(f"Allocation rules do not add up to 100: {details}")


def read_stored_facts(store: Store, years: Collection[int] | None = None) -> DataFrame:
    """Union stored actuals, budgets and volumes into one DataFrame with a ``fact_type`` and an exact ``amount``."""

    def read_facts(
        fact_type: str, table: Table, amount_col: str = "amount_base"
    ) -> DataFrame:
        common_cols = {
            "fact_type": F.lit(fact_type),
            "source_row_id": F.col("source_row_id").cast("string"),
            "amount": to_money(amount_col),
        }
        df = store.read(table, years).withColumnRenamed("service_code", "entity_code")
        return df.withColumns(common_cols).drop(amount_col)

    return union_all(
        [
            *(
                read_facts(nature, table)
                for nature, table in outputs.FACT_TABLES.items()
            ),
            *(
                read_facts(f"{nature}_BUDGET", table)
                for nature, table in outputs.BUDGET_TABLES.items()
            ),
            read_facts("VOLUME", outputs.ACTIVITY_VOLUMES, "volume_units"),
        ]
    )


def store_results(
    store: Store,
    model: CostModel,
    settings: Settings = DEFAULTS,
    tables: Sequence[Table] = outputs.RESULT_TABLES,
    years: Collection[int] | None = None,
) -> dict[str, int]:
    """Overwrite the result tables, or only the given years, with the model's output in a single commit."""
    builders = {
        outputs.SHARED_ALLOCATION: lambda: model.shared_allocation,
        outputs.SERVICE_ALLOCATION: lambda: model.service_allocation,
        outputs.CENTRE_INDICATORS: lambda: model.centre_indicators,
        outputs.SERVICE_INDICATORS: lambda: model.service_indicators,
        outputs.ALERTS: lambda: generate_all_alerts(
            model.centre_indicators, model.service_indicators, settings.thresholds
        ),
    }
    return store.commit(*(Replace(table, builders[table](), years) for table in tables))


def run_indicators(
    store: Store,
    facts: DataFrame,
    centres: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Validate the rules, then overwrite the five result tables. Returns their row counts."""
    require_balanced_rules(rules)
    return store_results(store, CostModel.of_facts(facts, centres, rules), settings)


def run_stored_indicators(
    store: Store, settings: Settings = DEFAULTS
) -> dict[str, int]:
    """Call ``run_indicators`` on the stored facts, centres and rules."""
    return run_indicators(
        store,
        read_stored_facts(store),
        store.read(COST_CENTRES),
        store.read(ALLOCATION_RULES),
        settings,
    )


def refresh_indicators(
    store: Store,
    facts: DataFrame,
    centres: DataFrame,
    rules: DataFrame,
    since: datetime,
    settings: Settings = DEFAULTS,
    change_log: DataFrame | None = None,
) -> list[int]:
    """Refresh the stored result tables for facts with ``loaded_at >= since``. Returns the years overwritten.

    A late-arriving fact affects other services through allocation and later periods through running
    totals, but never another year, so affected years are recomputed in full and the rest are untouched.
    If facts can also be deleted, pass a ``change_log`` of every changed ``period_id`` and its ``loaded_at``.
    """
    recent_changes = (facts if change_log is None else change_log).filter(
        F.col("loaded_at") >= since
    )
    years = sorted(
        year for (year,) in recent_changes.select(reporting_year()).distinct().collect()
    )
    if years:
        tables = [table for table in outputs.RESULT_TABLES if store.has(table)]
        affected_facts = facts.filter(in_years("period_id", years))
        model = CostModel.of_facts(
            affected_facts,
            centres,
            rules,
            concentration=outputs.CENTRE_INDICATORS in tables,
        )
        store_results(store, model, settings, tables, years)
    return years


def refresh_stored_indicators(
    store: Store, since: datetime, settings: Settings = DEFAULTS
) -> list[int]:
    """Validate the stored rules, then call ``refresh_indicators`` for stored facts changed by loads and replays."""
    facts = read_stored_facts(store)
    rules = store.read(ALLOCATION_RULES)
    require_balanced_rules(rules)
    change_log = union_all([facts, store.read(outputs.REBOOKED_PERIODS)])
    return refresh_indicators(
        store, facts, store.read(COST_CENTRES), rules, since, settings, change_log
    )
