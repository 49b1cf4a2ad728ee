"""Period-close reports: completeness checks, trial balance and budget variance drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.columns import first_matching_condition
from costloom.functions.numbers import to_money, percent, sum_money
from costloom.functions.periods import (
    period_to_month_index,
    month_of,
    month_index_to_period,
    year_of,
)
from costloom.operators.alerts import is_above
from costloom.operators.calendar import build_open_periods
from costloom.operators.frames import union_all
from costloom.operators.lineage import checkpointed
from costloom.operators.ranking import add_row_number
from costloom.settings import DEFAULTS, Settings

FACT_TYPES = ("COST", "COST_BUDGET", "REVENUE", "REVENUE_BUDGET", "VOLUME")

_ACCOUNT_KEY = ("company_code", "object_account", "source_currency")


def close_check(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return completeness counts and close status per fact type for every period in the open calendar or the facts.

    A fact is misdated if its transaction date falls outside its period. ``silent_entities`` counts
    entities with facts of that type in the previous month but none in the current one.
    """
    txn_date = F.col("transaction_date")
    period = F.col("period_id")
    is_misdated = (F.year(txn_date) != year_of(period)) | (
        F.month(txn_date) != month_of(period)
    )
    entity_counts = facts.groupBy("fact_type", "entity_code", "period_id").agg(
        F.count("*").alias("facts"), F.count_if(is_misdated).alias("misdated")
    )
    next_month = period_to_month_index(period) + 1
    entity_window = Window.partitionBy("fact_type", "entity_code").orderBy(
        period_to_month_index(period)
    )
    next_posted_month = F.lead(period_to_month_index(period)).over(entity_window)
    flagged = entity_counts.withColumn(
        "falls_silent", ~next_posted_month.eqNullSafe(next_month)
    )
    period_counts = checkpointed(
        flagged.groupBy("period_id", "fact_type").agg(
            F.sum("facts").alias("fact_rows"),
            F.count("*").alias("entity_count"),
            F.sum("misdated").alias("misdated_rows"),
            F.count_if("falls_silent").alias("silent_entities"),
        )
    )
    gaps = period_counts.select(
        month_index_to_period(next_month).alias("period_id"),
        "fact_type",
        "silent_entities",
    )

    open_periods = build_open_periods(facts.sparkSession, settings).select(
        "period_id", F.lit(True).alias("is_configured")
    )
    all_periods = union_all([open_periods, period_counts])
    periods = all_periods.groupBy("period_id").agg(
        F.max("is_configured").alias("is_configured")
    )
    join_keys = ["period_id", "fact_type"]
    count_cols = ["fact_rows", "entity_count", "misdated_rows", "silent_entities"]
    spine = periods.withColumn("fact_type", F.explode(F.lit(list(FACT_TYPES))))
    filled = (
        spine.join(period_counts.drop("silent_entities"), join_keys, "left")
        .join(gaps, join_keys, "left")
        .fillna(0, count_cols)
    )
    status_conditions = {
        "UNKNOWN_PERIOD": F.isnull("is_configured"),
        "EMPTY": F.col("fact_rows") == 0,
        "MISDATED": F.col("misdated_rows") > 0,
        "GAPS": F.col("silent_entities") > 0,
        "READY": F.lit(True),
    }
    return filled.select(
        *join_keys,
        *count_cols,
        first_matching_condition(status_conditions).alias("status"),
    )


def build_trial_balance(ledger_lines: DataFrame) -> DataFrame:
    """Compute monthly debits, credits and signed balances per company, account and currency, without FX conversion.

    Balances reset to 0 each year. Each account has one row per month from its first posting through December.
    """
    amount = F.col("amount_source")
    month = F.col("month")
    year = F.col("year")

    def to_decimal_or_zero(value: Column) -> Column:
        return F.zeroifnull(value).cast("decimal(38,2)")

    dated_lines = ledger_lines.withColumns(
        {"year": F.year("transaction_date"), "month": F.month("transaction_date")}
    )
    monthly_totals = dated_lines.groupBy(*_ACCOUNT_KEY, "year", "month").agg(
        F.count("*").alias("line_count"),
        F.sum(F.when(amount > 0, amount)).alias("debit"),
        F.sum(F.when(amount < 0, -amount)).alias("credit"),
        F.sum(amount).alias("movement"),
    )
    year_window = Window.partitionBy(*_ACCOUNT_KEY, "year").orderBy("month")
    balances = monthly_totals.withColumns(
        {
            "balance": F.sum("movement").over(year_window),
            "months": F.sequence(month, F.lead(month, 1, 13).over(year_window) - 1),
        }
    )
    balances = balances.withColumn("before", F.lag("balance").over(year_window))
    has_lines = F.col("shown") == month
    return balances.withColumn("shown", F.explode("months")).select(
        *_ACCOUNT_KEY,
        month_index_to_period(year * 12 + F.col("shown") - 1).alias("period_id"),
        F.when(has_lines, F.col("line_count")).otherwise(0).alias("line_count"),
        to_decimal_or_zero(
            F.when(has_lines, F.col("before")).otherwise(F.col("balance"))
        ).alias("opening_balance"),
        to_decimal_or_zero(F.when(has_lines, F.col("debit"))).alias("debit"),
        to_decimal_or_zero(F.when(has_lines, F.col("credit"))).alias("credit"),
        to_decimal_or_zero(F.col("balance")).alias("closing_balance"),
    )


def variance_drivers(
    facts: DataFrame, centres: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each operating centre's material direct cost overruns by category, ranked by descending variance.

    ``largest_fact_id`` identifies the category's largest cost fact, with ties broken by lowest id.
    """
    is_cost = F.col("fact_type") == "COST"
    amount = F.col("amount")
    largest_fact = F.min(F.when(is_cost, F.struct((-amount).alias("rank"), "fact_id")))
    category_totals = (
        facts.filter(
            "category_type = 'DIRECT_COST' AND fact_type IN ('COST', 'COST_BUDGET')"
        )
        .groupBy(
            F.col("entity_code").alias("centre_code"), "period_id", "category_code"
        )
        .agg(
            sum_money(F.when(is_cost, amount)).alias("actual"),
            sum_money(F.when(~is_cost, amount)).alias("budget"),
            largest_fact["fact_id"].alias("largest_fact_id"),
        )
        .join(centres.filter("tier = 'OCC'").select("centre_code"), "centre_code")
        .withColumn("variance", to_money(F.col("actual") - F.col("budget")))
    )
    group_keys = ["centre_code", "period_id"]
    threshold = settings.thresholds.get("material_variance")
    overrun, budget = (
        F.sum(name).over(Window.partitionBy(group_keys))
        for name in ("variance", "budget")
    )
    is_material = (
        F.lit(False)
        if threshold is None
        else is_above(percent(overrun, budget), threshold)
    )
    flagged = category_totals.withColumns(
        {"share_pct": percent("variance", overrun), "is_material": is_material}
    )
    ranked = add_row_number(
        flagged.filter("is_material"),
        group_keys,
        [F.desc("variance"), F.asc_nulls_last("category_code")],
    )
    return ranked.select(
        *group_keys,
        "category_code",
        "position",
        "actual",
        "budget",
        "variance",
        "share_pct",
        "largest_fact_id",
    )
