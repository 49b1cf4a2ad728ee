"""DuckDB statements for the queries over allocation, indicators and alerts."""

from __future__ import annotations

from costloom.operators.alerts import ALERT_RULES
from costloom.queries.common_sql import with_ctes
from costloom.queries.ledger_sql import TYPED_FACTS
from costloom.queries.uploads_sql import BUDGETS_WITH_CATEGORY_TYPE, VOLUMES

_AMOUNTS = "COLUMNS('cost|pct|budget|revenue|volume|position')::DOUBLE"

UNBALANCED_SOURCES = """
    SELECT rule_set, phase, source_code, count(*) AS rule_count, sum(allocation_pct)::DOUBLE AS total_pct
    FROM allocation_rules GROUP BY ALL HAVING sum(allocation_pct) NOT BETWEEN 99.999 AND 100.001
"""
_RULES_BALANCE = (
    f"NOT EXISTS (SELECT 1 FROM ({UNBALANCED_SOURCES}) WHERE rule_set = 'ACTIVE')"
)


def _phase_one_sql(rule_set: str = "ACTIVE", facts: str = "booked_facts") -> str:
    return f"""
        SELECT source_code AS source_ssc, destination_code AS destination_occ, period_id,
            source.centre_name AS source_name, destination.centre_name AS destination_name, driver_code, allocation_pct,
            cost AS source_ssc_cost, cost * allocation_pct * 0.01 AS allocated_indirect_cost
        FROM (SELECT entity_code, period_id, sum(amount) AS cost FROM {facts} WHERE fact_type = 'COST' GROUP BY ALL)
        JOIN cost_centres source ON source.centre_code = entity_code AND source.tier = 'SSC'
        JOIN allocation_rules ON rule_set = '{rule_set}' AND phase = 1 AND source_code = entity_code
        LEFT JOIN cost_centres destination ON destination.centre_code = destination_code
    """


def _centre_indicators_sql(
    rule_set: str = "ACTIVE", facts: str = "booked_facts"
) -> str:
    return with_ctes(
        """
        SELECT centre_code, period_id, total_direct_cost, coalesce(received, 0) AS allocated_ssc_cost,
            total_direct_cost + allocated_ssc_cost AS total_occ_cost, budget_direct,
            total_direct_cost - budget_direct AS cost_variance_abs,
            100 * cost_variance_abs / nullif(budget_direct, 0) AS cost_variance_pct,
            100 * allocated_ssc_cost / nullif(total_occ_cost, 0) AS overhead_share_pct,
            sum(total_direct_cost) OVER so_far / nullif(sum(budget_direct) OVER so_far, 0) AS budget_consumption_ytd,
            coalesce(top_share, 0) AS top_cost_category_share
        FROM own LEFT JOIN receipts USING (centre_code, period_id) LEFT JOIN shares USING (centre_code, period_id)
        WINDOW so_far AS (PARTITION BY centre_code, period_id[:4] ORDER BY period_id)
        """,
        own=f"""
            SELECT centre_code, period_id, coalesce(sum(amount) FILTER (fact_type = 'COST'), 0) AS total_direct_cost,
                coalesce(sum(amount) FILTER (fact_type = 'COST_BUDGET'), 0) AS budget_direct
            FROM {facts} JOIN cost_centres ON centre_code = entity_code AND tier = 'OCC'
            WHERE fact_type IN ('COST', 'COST_BUDGET') AND category_type = 'DIRECT_COST' GROUP BY ALL
        """,
        receipts=f"""
            SELECT destination_occ AS centre_code, period_id, sum(allocated_indirect_cost) AS received
            FROM ({_phase_one_sql(rule_set, facts)}) GROUP BY ALL
        """,
        shares=f"""
            SELECT entity_code AS centre_code, period_id, 100 * max(cost) / nullif(sum(cost), 0) AS top_share
            FROM (SELECT entity_code, period_id, category_code, sum(amount) AS cost
                FROM {facts} WHERE fact_type = 'COST' GROUP BY ALL)
            GROUP BY ALL
        """,
    )


def _phase_two_sql(rule_set: str = "ACTIVE", facts: str = "booked_facts") -> str:
    return f"""
        SELECT centre_code AS source_occ, destination_code AS destination_psl, period_id, driver_code, allocation_pct,
            total_direct_cost * allocation_pct * 0.01 AS direct_allocated_cost,
            allocated_ssc_cost * allocation_pct * 0.01 AS indirect_allocated_cost,
            direct_allocated_cost + indirect_allocated_cost AS total_allocated_cost
        FROM ({_centre_indicators_sql(rule_set, facts)})
        JOIN allocation_rules ON rule_set = '{rule_set}' AND phase = 2 AND source_code = centre_code
    """


def _service_indicators_sql(
    rule_set: str = "ACTIVE", facts: str = "booked_facts"
) -> str:
    def service_totals_sql(fact_type: str) -> str:
        return f"""SELECT entity_code AS service_code, period_id, sum(amount) AS amount
            FROM {facts} WHERE fact_type = '{fact_type}' GROUP BY ALL"""

    return with_ctes(
        """
        SELECT service_code, period_id, coalesce(direct, 0) AS direct_allocated_cost,
            coalesce(indirect, 0) AS indirect_allocated_cost, coalesce(direct + indirect, 0) AS total_attributed_cost,
            coalesce(revenues.amount, 0) AS actual_revenue, coalesce(targets.amount, 0) AS budgeted_revenue,
            coalesce(activity.amount, 0) AS activity_volume,
            actual_revenue - total_attributed_cost AS service_net_position,
            100 * service_net_position / nullif(actual_revenue, 0) AS analytical_margin_pct,
            actual_revenue / nullif(total_attributed_cost, 0) AS cost_recovery_ratio,
            100 * (actual_revenue - budgeted_revenue) / nullif(budgeted_revenue, 0) AS revenue_variance_pct,
            total_attributed_cost / nullif(activity_volume, 0) AS cost_efficiency_index,
            sum(actual_revenue) OVER so_far / nullif(sum(budgeted_revenue) OVER so_far, 0)
                AS revenue_budget_achievement_ytd
        FROM costs FULL JOIN revenues USING (service_code, period_id)
        LEFT JOIN targets USING (service_code, period_id) LEFT JOIN activity USING (service_code, period_id)
        WINDOW so_far AS (PARTITION BY service_code, period_id[:4] ORDER BY period_id)
        """,
        costs=f"""
            SELECT destination_psl AS service_code, period_id, sum(direct_allocated_cost) AS direct,
                sum(indirect_allocated_cost) AS indirect
            FROM ({_phase_two_sql(rule_set, facts)}) GROUP BY ALL
        """,
        revenues=service_totals_sql("REVENUE"),
        targets=service_totals_sql("REVENUE_BUDGET"),
        activity=service_totals_sql("VOLUME"),
    )


# These keep exact decimal amounts for use in downstream calculations.
EXACT_CENTRES = _centre_indicators_sql()
EXACT_ALLOCATION = _phase_two_sql()
EXACT_SERVICES = _service_indicators_sql()

SHARED_ALLOCATION = f"""
    SELECT source_ssc, destination_occ, period_id, source_name, destination_name, driver_code, {_AMOUNTS}
    FROM ({_phase_one_sql()})
"""
SERVICE_ALLOCATION = f"SELECT source_occ, destination_psl, period_id, driver_code, {_AMOUNTS} FROM ({EXACT_ALLOCATION})"
CENTRE_INDICATORS = f"SELECT centre_code, period_id, {_AMOUNTS} FROM ({EXACT_CENTRES})"
SERVICE_INDICATORS = (
    f"SELECT service_code, period_id, {_AMOUNTS} FROM ({EXACT_SERVICES})"
)

_ALERT_MESSAGES = f"""
    SELECT * FROM (VALUES {", ".join(f"('{r.name}', $${r.description}$$, $${r.action}$$)" for r in ALERT_RULES)})
        wording(rule_name, description, recommended_action)
"""


def _alerts_sql(
    indicators: str,
    entity_type: str,
    entity_code: str,
    rules: list[tuple[str, str, str, float, str]],
) -> str:
    rule_queries = (
        f"""SELECT '{entity_type}' AS entity_type, {entity_code} AS entity_code, period_id, '{name}' AS rule_name,
            ({value})::DOUBLE AS indicator_value, ({threshold})::DOUBLE AS threshold_value, '{severity}' AS severity
        FROM indicators WHERE round(({value})::DOUBLE, 12) {comparison} {threshold}"""
        for name, value, comparison, threshold, severity in rules
    )
    return with_ctes(
        f"SELECT fired.*, description FROM ({' UNION ALL '.join(rule_queries)}) fired JOIN wording USING (rule_name)",
        indicators=indicators,
        wording=_ALERT_MESSAGES,
    )


def service_alerts_sql(indicators: str, shortfall: str = "revenue_variance_pct") -> str:
    has_cost = "total_attributed_cost > 0"
    indirect_share = (
        f"if({has_cost}, 100 * indirect_allocated_cost / total_attributed_cost, NULL)"
    )
    rules = [
        (
            "missing_revenue",
            f"if({has_cost}, actual_revenue, NULL)",
            "=",
            0,
            "DATA_QUALITY",
        ),
        ("service_deficit", "service_net_position", "<", 0, "PRIORITY_REVIEW"),
        ("negative_margin", "analytical_margin_pct", "<", 0, "PRIORITY_REVIEW"),
        ("low_cost_recovery", "cost_recovery_ratio", "<", 0.85, "PRIORITY_REVIEW"),
        ("critical_deficit", "cost_recovery_ratio", "<", 0.7, "CRITICAL"),
        ("high_indirect_share", indirect_share, ">", 60, "WARNING"),
        ("revenue_shortfall", shortfall, "<", -5, "WARNING"),
    ]
    return _alerts_sql(indicators, "PSL", "service_code", rules)


CENTRE_ALERTS = _alerts_sql(
    EXACT_CENTRES,
    "OCC",
    "centre_code",
    [
        (
            "cost_overrun",
            "if(budget_direct <> 0, cost_variance_abs, NULL)",
            ">",
            0,
            "WARNING",
        ),
        ("material_variance", "cost_variance_pct", ">", 10, "PRIORITY_REVIEW"),
        (
            "budget_ahead",
            "if(budget_direct <> 0, budget_consumption_ytd, NULL)",
            ">",
            1.15,
            "WARNING",
        ),
        ("high_overhead", "overhead_share_pct", ">", 45, "WARNING"),
    ],
)
SERVICE_ALERTS = service_alerts_sql(EXACT_SERVICES)
_ALL_ALERTS = (
    f"SELECT * FROM ({CENTRE_ALERTS}) UNION ALL SELECT * FROM ({SERVICE_ALERTS})"
)

ALERT_WORKLIST = with_ctes(
    """
    SELECT row_number() OVER (
        ORDER BY list_position(['CRITICAL', 'PRIORITY_REVIEW', 'WARNING', 'DATA_QUALITY'], severity),
            period_id, entity_code, rule_name) AS position,
        alerts.* EXCLUDE (description),
        CASE WHEN rule_name = 'critical_deficit' THEN 'Escalate' WHEN rule_name = 'missing_revenue' THEN 'Fix'
            WHEN rule_name IN ('material_variance', 'negative_margin') THEN 'Investigate'
            WHEN rule_name IN ('cost_overrun', 'budget_ahead', 'revenue_shortfall') THEN 'Monitor'
            ELSE 'Review' END AS priority_class,
        recommended_action
    FROM alerts JOIN wording USING (rule_name) WHERE period_id LIKE '2025-%'
    """,
    alerts=_ALL_ALERTS,
    wording=_ALERT_MESSAGES,
)

ALERT_COUNTS = f"""
    SELECT period_id[:4]::INT AS reporting_year, severity, count(*) AS alert_count,
        count(DISTINCT entity_code) FILTER (entity_type = 'OCC') AS centre_count,
        count(DISTINCT entity_code) FILTER (entity_type = 'PSL') AS service_count
    FROM ({_ALL_ALERTS}) GROUP BY ALL
"""


def _period_aggregate_sql(aggregate: str, table: str) -> str:
    return f"(SELECT coalesce({aggregate}, 0) FROM {table} t WHERE t.period_id = period.period_id)"


CONSERVATION = with_ctes(
    f"""
    SELECT period_id, COLUMNS(* EXCLUDE (period_id))::DOUBLE, abs(ssc_cost - phase1_sent) <= 0.01 AS all_sent,
        abs(phase1_sent - phase1_received) <= 0.01 AS all_received,
        abs(centre_total - service_total) <= 0.01 AS all_attributed
    FROM (
        SELECT *, booked_cost - ssc_cost - direct_cost AS excluded_cost,
            {_period_aggregate_sql("sum(allocated_indirect_cost)", "phase_one")} AS phase1_sent,
            {_period_aggregate_sql("sum(allocated_ssc_cost)", "centres")} AS phase1_received,
            {_period_aggregate_sql("sum(total_occ_cost)", "centres")} AS centre_total,
            {_period_aggregate_sql("sum(total_allocated_cost)", "phase_two")} AS service_total
        FROM (
            SELECT period_id, sum(amount) AS booked_cost, coalesce(sum(amount) FILTER (tier = 'SSC'), 0) AS ssc_cost,
                coalesce(sum(amount) FILTER (tier = 'OCC' AND category_type = 'DIRECT_COST'), 0) AS direct_cost
            FROM booked_facts LEFT JOIN cost_centres ON centre_code = entity_code
            WHERE fact_type = 'COST' GROUP BY 1) period)
    """,
    phase_one=_phase_one_sql(),
    centres=EXACT_CENTRES,
    phase_two=EXACT_ALLOCATION,
)

RESULT_CONTROL_TOTALS = with_ctes(
    f"""
    SELECT period_id, {_period_aggregate_sql("count(*)", "phase_one")} AS phase1_rows,
        {_period_aggregate_sql("count(*)", "phase_two")} AS phase2_rows, {_period_aggregate_sql("count(*)", "centres")} AS centre_rows,
        {_period_aggregate_sql("count(*)", "services")} AS service_rows, {_period_aggregate_sql("count(*)", "alerts")} AS alert_rows,
        {_period_aggregate_sql("sum(total_occ_cost)", "centres")}::DOUBLE AS total_occ_cost,
        {_period_aggregate_sql("sum(total_attributed_cost)", "services")}::DOUBLE AS total_attributed_cost,
        {_period_aggregate_sql("sum(actual_revenue)", "services")}::DOUBLE AS actual_revenue
    FROM (SELECT period_id FROM phase_one UNION SELECT period_id FROM centres
        UNION SELECT period_id FROM services) period
    WHERE {_RULES_BALANCE}
    """,
    phase_one=_phase_one_sql(),
    phase_two=EXACT_ALLOCATION,
    centres=EXACT_CENTRES,
    services=EXACT_SERVICES,
    alerts=_ALL_ALERTS,
)

PROPOSED_RULE_EFFECTS = with_ctes(
    """
    SELECT service_code, reporting_year, revenue::DOUBLE AS actual_revenue, was::DOUBLE AS cost_active,
        would_be::DOUBLE AS cost_proposed, revenue / nullif(was, 0) AS recovery_active,
        revenue / nullif(would_be, 0) AS recovery_proposed, revenue >= was AND revenue < would_be AS turns_to_deficit
    FROM (
        SELECT service_code, period_id[:4]::INT AS reporting_year, coalesce(sum(active.actual_revenue), 0) AS revenue,
            coalesce(sum(active.total_attributed_cost), 0) AS was,
            coalesce(sum(proposed.total_attributed_cost), 0) AS would_be
        FROM active FULL JOIN proposed USING (service_code, period_id) GROUP BY 1, 2)
    """,
    active=EXACT_SERVICES,
    proposed=_service_indicators_sql("PROPOSED"),
)

RESTATEMENTS = with_ctes(
    """
    SELECT service_code, period_id, earlier.service_net_position IS NULL AS is_new,
        earlier.service_net_position::DOUBLE AS net_before, later.service_net_position::DOUBLE AS net_after,
        earlier.revenue_budget_achievement_ytd AS achievement_ytd_before,
        later.revenue_budget_achievement_ytd AS achievement_ytd_after
    FROM later LEFT JOIN earlier USING (service_code, period_id)
    """,
    early_facts="SELECT * FROM booked_facts WHERE loaded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'",
    earlier=_service_indicators_sql(facts="early_facts"),
    later=EXACT_SERVICES,
)

INDICATORS_FROM_SOURCES = with_ctes(
    f"SELECT service_code, period_id, {_AMOUNTS} FROM services WHERE {_RULES_BALANCE}",
    loaded_facts=f"""
        SELECT nature AS fact_type, entity_code, period_id, category_code, category_type, amount_base AS amount
        FROM ({TYPED_FACTS})
        UNION ALL
        SELECT nature || '_BUDGET', entity_code, period_id, category_code, category_type, amount_base
        FROM ({BUDGETS_WITH_CATEGORY_TYPE})
        UNION ALL
        SELECT 'VOLUME', service_code, period_id, NULL, NULL, volume_units FROM ({VOLUMES})
    """,
    services=_service_indicators_sql(facts="loaded_facts"),
)

SUBTREE_COSTS = """
    WITH RECURSIVE lineage AS (
        SELECT centre_code AS member, centre_code AS head FROM cost_centres
        UNION
        SELECT member, parent.centre_code FROM lineage
        JOIN cost_centres child ON child.centre_code = head
        JOIN cost_centres parent ON parent.centre_code = child.parent_code
    )
    SELECT head AS centre_code, period_id[:4]::INT AS reporting_year,
        (SELECT count(*) - 1 FROM lineage up WHERE up.member = lineage.head)::INT AS depth,
        (SELECT count(*) FROM lineage down WHERE down.head = lineage.head) AS subtree_centres,
        coalesce(sum(amount) FILTER (member = head), 0)::DOUBLE AS own_cost, sum(amount)::DOUBLE AS subtree_cost
    FROM lineage JOIN booked_facts ON entity_code = member AND fact_type = 'COST' GROUP BY 1, 2
"""

SETTLED_COSTS = """
    WITH RECURSIVE held AS (
        SELECT 0 AS pass, centre_code, period_id, sum(amount)::DOUBLE AS cost
        FROM booked_facts JOIN cost_centres ON centre_code = entity_code AND tier = 'SSC'
        WHERE fact_type = 'COST' GROUP BY ALL
        UNION ALL
        SELECT pass + 1, destination_code, period_id, sum(cost * allocation_pct / 100)
        FROM held JOIN cost_centres USING (centre_code)
        JOIN allocation_rules ON rule_set = 'MUTUAL' AND phase = 1 AND source_code = centre_code
        WHERE tier = 'SSC' AND pass < 50 GROUP BY ALL
    )
    SELECT centre_code, period_id, tier, coalesce(sum(cost) FILTER (pass = 0), 0) AS own_cost,
        coalesce(sum(cost) FILTER (pass > 0), 0) AS received_cost, coalesce(sum(cost), 0) AS full_cost
    FROM (SELECT centre_code, tier, unnest((SELECT list(DISTINCT period_id) FROM held)) AS period_id FROM cost_centres)
    LEFT JOIN held USING (centre_code, period_id) GROUP BY 1, 2, 3
"""

COST_ORIGINS = with_ctes(
    """
    SELECT *, 100 * indirect_cost / nullif(sum(indirect_cost) OVER (PARTITION BY reporting_year, service_code), 0)
        AS share_pct
    FROM (
        SELECT period_id[:4]::INT AS reporting_year, onward.destination_code AS service_code, source_ssc,
            sum(allocated_indirect_cost * onward.allocation_pct * 0.01)::DOUBLE AS indirect_cost
        FROM sent JOIN allocation_rules onward ON rule_set = 'ACTIVE' AND phase = 2 AND source_code = destination_occ
        WHERE (destination_occ, period_id) IN (SELECT (centre_code, period_id) FROM centres) GROUP BY ALL)
    """,
    sent=_phase_one_sql(),
    centres=EXACT_CENTRES,
)

ALERT_CASES = with_ctes(
    """
    SELECT s.entity_type, s.entity_code, s.rule_name, s.period_id AS first_period, min(e.period_id) AS last_period,
        coalesce(date_diff('month', s.month, min(e.month)), 0) + 1 AS alert_count, s.severity,
        last_period = (SELECT max(period_id) FROM booked_facts) AS is_open,
        CASE WHEN s.rule_name IN ('cost_overrun', 'budget_ahead', 'high_indirect_share') THEN 'Finance Controller'
            WHEN s.rule_name IN ('low_cost_recovery', 'high_overhead', 'service_deficit') THEN 'Finance Director'
            WHEN s.rule_name = 'revenue_shortfall' THEN 'Commercial Manager'
            WHEN s.rule_name = 'material_variance' THEN 'Finance Director and Operational Manager'
            WHEN s.rule_name = 'critical_deficit' THEN 'Port Director and Finance Director'
            WHEN s.rule_name = 'negative_margin' THEN 'Finance and Service Manager'
            WHEN s.rule_name = 'missing_revenue' THEN 'Revenue Owner and Finance Controller' END AS escalation_path,
        CASE s.rule_name WHEN 'critical_deficit' THEN 'Same day' WHEN 'high_overhead' THEN 'Quarterly review'
            WHEN 'missing_revenue' THEN '2 working days' WHEN 'material_variance' THEN '3 working days'
            WHEN 'low_cost_recovery' THEN '10 working days' WHEN 'high_indirect_share' THEN '10 working days'
            ELSE '5 working days' END AS response_timeframe
    FROM marked s JOIN marked e USING (entity_type, entity_code, rule_name)
    WHERE s.starts AND e.ends AND (e.month >= s.month OR e.period_id = s.period_id)
    GROUP BY s.entity_type, s.entity_code, s.rule_name, s.period_id, s.month, s.severity
    """,
    marked=f"""
        SELECT *, (lag(month) OVER run = month - INTERVAL 1 MONTH) IS NOT TRUE AS starts,
            (lead(month) OVER run = month + INTERVAL 1 MONTH) IS NOT TRUE AS ends
        FROM (SELECT *, try_cast(period_id || '-01' AS DATE) AS month FROM ({_ALL_ALERTS}))
        WINDOW run AS (PARTITION BY entity_type, entity_code, rule_name ORDER BY month)
    """,
)

OVERRUN_CATEGORIES = with_ctes(
    """
    SELECT centre_code, period_id, category_code,
        row_number() OVER (centre ORDER BY actual - budget DESC, category_code NULLS LAST)::INT AS position,
        actual::DOUBLE AS actual, budget::DOUBLE AS budget, (actual - budget)::DOUBLE AS variance,
        100 * (actual - budget) / sum(actual - budget) OVER centre AS share_pct, largest_fact_id
    FROM sums SEMI JOIN (
        SELECT centre_code, period_id FROM sums GROUP BY ALL
        HAVING 10 * sum(actual - budget) * sign(sum(budget)) > abs(sum(budget))) USING (centre_code, period_id)
    WINDOW centre AS (PARTITION BY centre_code, period_id)
    """,
    sums="""
        SELECT centre_code, period_id, category_code, sum(if(fact_type = 'COST', amount, 0)) AS actual,
            sum(if(fact_type = 'COST', 0, amount)) AS budget,
            first(fact_id ORDER BY amount DESC, fact_id) FILTER (fact_type = 'COST') AS largest_fact_id
        FROM booked_facts JOIN cost_centres ON centre_code = entity_code AND tier = 'OCC'
        WHERE category_type = 'DIRECT_COST' AND fact_type IN ('COST', 'COST_BUDGET') GROUP BY ALL
    """,
)
