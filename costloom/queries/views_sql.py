"""DuckDB SQL statements for querying the pre-allocated views."""

from __future__ import annotations

import unicodedata

from costloom.queries.common_sql import (
    ANNUAL_AVERAGES,
    TREE_NODES,
    as_number,
    as_year,
    null_if_blank,
    with_ctes,
    strip,
)
from costloom.queries.indicators_sql import service_alerts_sql

_CURRENCY = f"coalesce(upper({null_if_blank('source_currency')}), 'XOF')"
_IS_OPEN_YEAR = "reporting_year BETWEEN 2020 AND 2026"

TYPED_ROWS = f"""
    SELECT *, reporting_year IS NOT NULL AND amount_source IS NOT NULL
        AND NOT (needs_centre AND source_centre IS NULL) AND NOT (needs_service AND source_service IS NULL) AS is_valid
    FROM (
        SELECT measure_type, measure_type IN ('COST_CENTRE_COST', 'DISTRIBUTED_COST') AS is_centre_cost,
            is_centre_cost OR measure_type = 'DIRECT_ALLOCATION' AS needs_centre, NOT is_centre_cost AS needs_service,
            {as_year("reporting_year")} AS reporting_year, {_CURRENCY} AS source_currency,
            if(needs_centre, {null_if_blank("source_centre")}, NULL) AS source_centre,
            if(is_centre_cost, {null_if_blank("source_centre_name")}, NULL) AS source_centre_name,
            if(needs_service, coalesce({null_if_blank("service_category")}, 'Uncategorised'), NULL) AS service_category,
            if(needs_service, {null_if_blank("source_service")}, NULL) AS source_service,
            if(measure_type = 'SERVICE_REVENUE', {null_if_blank("account")}, NULL) AS account,
            if(is_centre_cost, {null_if_blank("family")}, NULL) AS family,
            if(is_centre_cost, {null_if_blank("subfamily")}, NULL) AS subfamily,
            {as_number("amount_source")} AS amount_source
        FROM view_rows)
"""

AGGREGATED_ROWS = with_ctes(
    """
    SELECT measure_type, reporting_year, source_currency, source_centre, source_centre_name, service_category,
        source_service, account, family, subfamily,
        sum(if(measure_type = 'SERVICE_REVENUE', amount_source, abs(amount_source))) AS amount_source,
        count(*) AS valid_rows
    FROM typed WHERE is_valid GROUP BY ALL
    """,
    typed=TYPED_ROWS,
)

_EXACT_ROWS = with_ctes(
    "SELECT * EXCLUDE (valid_rows) FROM summed WHERE measure_type <> 'DISTRIBUTED_COST'",
    summed=AGGREGATED_ROWS,
)
_OPEN_ROWS = with_ctes(f"SELECT * FROM exact WHERE {_IS_OPEN_YEAR}", exact=_EXACT_ROWS)

NORMALISED_ROWS = with_ctes(
    "SELECT * REPLACE (amount_source::DOUBLE AS amount_source) FROM exact",
    exact=_EXACT_ROWS,
)

CREW_COSTS = f"""
    SELECT * FROM (
        SELECT {as_year("reporting_year")} AS reporting_year, {null_if_blank("source_centre")} AS source_centre,
            {null_if_blank("source_centre_name")} AS source_centre_name, family, {null_if_blank("subfamily")} AS subfamily,
            {as_number("amount_source")}::DOUBLE AS amount_source, {_CURRENCY} AS source_currency
        FROM view_rows WHERE measure_type = 'COST_CENTRE_COST' AND family = 'Équipages')
    WHERE reporting_year BETWEEN 2023 AND 2025
"""

COST_VIEW_RECONCILIATION = with_ctes(
    """
    SELECT * REPLACE (main_total::DOUBLE AS main_total, alternate_total::DOUBLE AS alternate_total),
        main_rows = alternate_rows AND abs(main_total - alternate_total) <= 0.01 AS agrees
    FROM (
        SELECT reporting_year, source_currency, count(*) FILTER (measure_type = 'COST_CENTRE_COST') AS main_rows,
            count(*) FILTER (measure_type = 'DISTRIBUTED_COST') AS alternate_rows,
            coalesce(sum(amount_source) FILTER (measure_type = 'COST_CENTRE_COST'), 0) AS main_total,
            coalesce(sum(amount_source) FILTER (measure_type = 'DISTRIBUTED_COST'), 0) AS alternate_total
        FROM typed WHERE is_centre_cost GROUP BY 1, 2)
    """,
    typed=TYPED_ROWS,
)

RATE_COVERAGE = with_ctes(
    f"""
    SELECT reporting_year, source_currency, count(*) AS fact_rows, coalesce(max(a.observations), 0) AS observations,
        source_currency = 'GBP' OR count(a.rate) > 0 AS covered, NOT covered AND {_IS_OPEN_YEAR} AS blocks_load
    FROM exact LEFT JOIN averages a
        ON a.from_currency = source_currency AND a.to_currency = 'GBP' AND a.rate_year = reporting_year
    GROUP BY 1, 2
    """,
    exact=_EXACT_ROWS,
    averages=ANNUAL_AVERAGES,
)

_IS_BLOCKED = "EXISTS (SELECT 1 FROM coverage WHERE blocks_load)"

LOAD_RUNS = with_ctes(
    f"""
    SELECT measure_type, counts.*, rows_extracted - rows_valid AS rows_rejected,
        (SELECT count(*) FROM open_rows o WHERE o.measure_type = m.measure_type AND NOT {_IS_BLOCKED}) AS facts_loaded,
        CASE WHEN {_IS_BLOCKED} THEN 'FAILED' WHEN rows_rejected = 0 THEN 'SUCCESS' ELSE 'PARTIAL_SUCCESS' END AS status
    FROM (VALUES ('DIRECT_ALLOCATION'), ('INDIRECT_ALLOCATION'), ('COST_CENTRE_COST'), ('SERVICE_REVENUE'))
        m(measure_type),
        LATERAL (
            SELECT count(*) AS rows_extracted, count(*) - count(reporting_year) AS missing_year,
                count(*) - count(amount_source) AS missing_amount,
                count(*) FILTER (needs_centre AND source_centre IS NULL) AS missing_centre,
                count(*) FILTER (needs_service AND source_service IS NULL) AS missing_service,
                count(*) FILTER (is_valid) AS rows_valid
            FROM typed WHERE typed.measure_type = m.measure_type AND ({_IS_OPEN_YEAR}) IS NOT FALSE) counts
    """,
    typed=TYPED_ROWS,
    open_rows=_OPEN_ROWS,
    coverage=RATE_COVERAGE,
)

# DuckDB lacks NFKD normalisation. Map Latin and full-width characters that decompose into one ASCII letter or digit.
_ASCII_FOLDING_MAP = {
    character: plain
    for character in map(chr, [*range(0xA0, 0x250), *range(0xFF01, 0xFF5F)])
    if len(
        plain := unicodedata.normalize("NFKD", character)
        .encode("ascii", "ignore")
        .decode()
    )
    == 1
    and (plain.isalnum() or plain == " ")
}

_LATEST_LABEL = f"""(
    SELECT * FROM label_mappings l
    WHERE l.label_kind = item.kind AND upper({strip("l.source_value")}) = upper(item.source_value)
        AND (item.kind <> 'SERVICE' OR upper({strip("l.source_category")}) = upper(item.source_category))
    ORDER BY l.line_no DESC LIMIT 1)"""

_OPEN_ROW_CODES = rf"""
    SELECT kind, source_category, source_value,
        coalesce(mapped, if(kind = 'CENTRE', 'OCC-', 'PSL-') || CASE WHEN slug = '' THEN 'UNMAPPED'
            WHEN length(slug) > 26 THEN slug[:19] || '-' || upper(sha1(spelling)[:6]) ELSE slug END) AS code,
        label_line
    FROM (
        SELECT item.*, label.line_no AS label_line, {null_if_blank("label.target_code")} AS mapped,
            if(kind = 'CENTRE', '', item.source_category || '-') || item.source_value AS spelling,
            translate(spelling, '{"".join(_ASCII_FOLDING_MAP)}', '{"".join(_ASCII_FOLDING_MAP.values())}') AS plain,
            trim(regexp_replace(upper(regexp_replace(plain, '[^\x00-\x7f]', '', 'g')), '[^A-Z0-9]+', '-', 'g'), '-')
                AS slug
        FROM (
            SELECT 'CENTRE' AS kind, '' AS source_category, source_centre AS source_value FROM open_rows
            UNION SELECT 'SERVICE', service_category, source_service FROM open_rows) item
        LEFT JOIN LATERAL {_LATEST_LABEL} label ON true
        WHERE item.source_value IS NOT NULL)
"""

ASSIGNED_CODES = with_ctes(_OPEN_ROW_CODES, open_rows=_OPEN_ROWS)

TRANSLATED_LABELS = with_ctes(
    f"""
    SELECT kind AS label_kind, item.source_value, fact_rows, label.line_no IS NOT NULL AS is_mapped,
        coalesce({null_if_blank("label.label_fr")}, {strip("label.source_value")}, item.source_value) AS label_fr,
        coalesce({null_if_blank("label.label_en")}, {strip("label.source_value")}, item.source_value) AS label_en
    FROM (
        SELECT kind, '' AS source_category, source_value, count(*) AS fact_rows
        FROM (SELECT 'FAMILY' AS kind, family AS source_value FROM open_rows
            UNION ALL SELECT 'SUBFAMILY', subfamily FROM open_rows UNION ALL SELECT 'ACCOUNT', account FROM open_rows)
        WHERE source_value IS NOT NULL GROUP BY ALL) item
    LEFT JOIN LATERAL {_LATEST_LABEL} label ON true
    """,
    open_rows=_OPEN_ROWS,
)

_FACTS = with_ctes(
    f"""
    SELECT o.* EXCLUDE (amount_source), reporting_year || '-ANNUAL' AS period_id, centre.code AS centre_code,
        service.code AS service_code, coalesce({null_if_blank("label.category_fr")}, service_category) AS category_name,
        o.amount_source::DOUBLE AS amount_source, coalesce(a.rate, 1) AS fx_rate,
        make_date(reporting_year, 12, 31) AS fx_rate_date, coalesce(a.provider, 'IDENTITY') AS fx_provider,
        o.amount_source * fx_rate AS amount_base,
        o.amount_source AS exact_amount, centre.label_line AS centre_line, service.label_line AS service_line
    FROM open_rows o
    LEFT JOIN codes centre ON centre.kind = 'CENTRE' AND centre.source_value = source_centre
    LEFT JOIN codes service
        ON service.kind = 'SERVICE' AND service.source_category = service_category
        AND service.source_value = source_service
    LEFT JOIN label_mappings label ON label.line_no = service.label_line
    LEFT JOIN averages a ON a.from_currency = source_currency AND a.to_currency = 'GBP' AND a.rate_year = reporting_year
    WHERE NOT {_IS_BLOCKED}
    """,
    open_rows=_OPEN_ROWS,
    codes=ASSIGNED_CODES,
    averages=ANNUAL_AVERAGES,
    coverage=RATE_COVERAGE,
)

VIEW_FACTS = with_ctes(
    "SELECT * EXCLUDE (exact_amount, centre_line, service_line) FROM facts",
    facts=_FACTS,
)

FINGERPRINTS = with_ctes(
    """
    SELECT sha256(concat(measure_type, '|', reporting_year, '|', source_centre, '|',
            coalesce(category_name, 'Uncategorised'), '|', source_service, '|', exact_amount::DECIMAL(38,8), '|',
            account, '|', family, '|', subfamily)) AS source_row_hash,
        measure_type, reporting_year, count(*) AS fact_rows
    FROM facts GROUP BY ALL
    """,
    facts=_FACTS,
)

CENTRE_MASTER = with_ctes(
    f"""
    WITH last_facts AS (
        SELECT * FROM facts WHERE centre_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY centre_code ORDER BY measure_type = 'COST_CENTRE_COST',
            reporting_year DESC, source_centre DESC, source_centre_name DESC NULLS LAST) = 1
    ), named AS (
        SELECT centre_code, {null_if_blank("label_en")} AS english, coalesce({null_if_blank("label_fr")},
            if(measure_type = 'COST_CENTRE_COST', source_centre_name, (
                SELECT c.source_centre_name FROM facts c
                WHERE c.measure_type = 'COST_CENTRE_COST' AND upper(c.source_centre) = upper(f.source_centre)
                ORDER BY c.reporting_year DESC, c.source_centre DESC, c.source_centre_name DESC NULLS LAST LIMIT 1)),
            source_centre) AS french
        FROM last_facts f LEFT JOIN label_mappings ON line_no = centre_line
    )
    SELECT centre_code, coalesce(french, pool_name, centre_name) AS centre_name,
        coalesce(english, french, pool_name, centre_name_en) AS centre_name_en,
        coalesce(tier, pool_type, 'OCC') AS tier, coalesce(centre_type, pool_type, 'OPERATIONAL') AS centre_type,
        parent_code
    FROM cost_centres FULL JOIN named USING (centre_code)
    FULL JOIN (VALUES ('POOL-INDIRECT', 'Indirect Cost Pool', 'POOL')) pool(centre_code, pool_name, pool_type)
        USING (centre_code)
    """,
    facts=_FACTS,
)

SERVICE_MASTER = with_ctes(
    f"""
    WITH last_facts AS (
        SELECT * FROM facts WHERE service_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY service_code ORDER BY measure_type DESC, reporting_year DESC,
            source_centre DESC, service_category DESC, source_service DESC) = 1
    )
    SELECT service_code, coalesce({null_if_blank("label_fr")}, source_service) AS service_name,
        coalesce({null_if_blank("label_en")}, {null_if_blank("label_fr")}, source_service) AS service_name_en,
        category_name AS service_category, coalesce({null_if_blank("category_en")}, category_name) AS service_category_en,
        coalesce(revenue_type, 'Source analytical view') AS revenue_type,
        coalesce(primary_driver, 'Pre-allocated in Oracle') AS primary_driver
    FROM last_facts LEFT JOIN label_mappings ON line_no = service_line LEFT JOIN service_lines USING (service_code)
    UNION ALL BY NAME
    SELECT * FROM service_lines WHERE service_code NOT IN (SELECT service_code FROM last_facts)
    """,
    facts=_FACTS,
)

CENTRE_INDICATORS = with_ctes(
    """
    SELECT centre_code, period_id, sum(amount_base) AS total_direct_cost, 0::DOUBLE AS allocated_ssc_cost,
        sum(amount_base) AS total_occ_cost, NULL::DOUBLE AS budget_direct, NULL::DOUBLE AS cost_variance_abs,
        NULL::DOUBLE AS overhead_share_pct
    FROM facts WHERE measure_type = 'COST_CENTRE_COST' GROUP BY 1, 2
    """,
    facts=_FACTS,
)

_ALLOCATED_COST_SUMS = """
    coalesce(sum(amount_base) FILTER (measure_type = 'DIRECT_ALLOCATION'), 0) AS direct_allocated_cost,
    coalesce(sum(amount_base) FILTER (measure_type = 'INDIRECT_ALLOCATION'), 0) AS indirect_allocated_cost"""

ALLOCATIONS = with_ctes(
    f"""
    SELECT if(measure_type = 'DIRECT_ALLOCATION', centre_code, 'POOL-INDIRECT') AS source_occ,
        service_code AS destination_psl, period_id, 'PREALLOCATED_VIEW' AS driver_code, 100::DOUBLE AS allocation_pct,
        {_ALLOCATED_COST_SUMS}, sum(amount_base) AS total_allocated_cost
    FROM facts WHERE measure_type LIKE '%ALLOCATION' GROUP BY 1, 2, 3
    """,
    facts=_FACTS,
)

SERVICE_INDICATORS = with_ctes(
    f"""
    SELECT service_code, period_id, {_ALLOCATED_COST_SUMS},
        direct_allocated_cost + indirect_allocated_cost AS total_attributed_cost,
        coalesce(sum(amount_base) FILTER (measure_type = 'SERVICE_REVENUE'), 0) AS actual_revenue,
        actual_revenue - total_attributed_cost AS service_net_position,
        100 * service_net_position / nullif(actual_revenue, 0) AS analytical_margin_pct,
        actual_revenue / nullif(total_attributed_cost, 0) AS cost_recovery_ratio
    FROM facts WHERE service_code IS NOT NULL GROUP BY 1, 2
    """,
    facts=_FACTS,
)

FAMILY_COSTS = with_ctes(
    """
    SELECT *, row_number() OVER (PARTITION BY reporting_year ORDER BY amount DESC, family, subfamily)::INT AS position
    FROM (
        SELECT reporting_year, f.label_en AS family, coalesce(s.label_en, 'Sub-family') AS subfamily,
            sum(amount_base) AS amount
        FROM facts JOIN labels f ON f.label_kind = 'FAMILY' AND f.source_value = facts.family
        LEFT JOIN labels s ON s.label_kind = 'SUBFAMILY' AND s.source_value = facts.subfamily
        GROUP BY 1, 2, 3)
    """,
    facts=_FACTS,
    labels=TRANSLATED_LABELS,
)

ALERTS = with_ctes(
    "SELECT * EXCLUDE (description) FROM alerts",
    alerts=service_alerts_sql(SERVICE_INDICATORS, shortfall="NULL"),
)

REVENUE_TREE = with_ctes(
    TREE_NODES,
    revenue=f"SELECT * FROM ({_FACTS}) WHERE measure_type = 'SERVICE_REVENUE' AND reporting_year = 2025",
    products=SERVICE_MASTER,
    translations=TRANSLATED_LABELS,
    leaves="""
        SELECT ['Revenue', products.service_category_en, products.service_name_en,
                coalesce(translations.label_en, 'Not specified')] AS path,
            amount_base AS amount
        FROM revenue JOIN products USING (service_code)
        LEFT JOIN translations ON translations.label_kind = 'ACCOUNT' AND translations.source_value = account
    """,
)

_RELOADED_ROWS = with_ctes(
    """
    SELECT loads.*, if(source_currency = 'GBP', 1, a.rate) AS fx_rate
    FROM (
        SELECT * REPLACE (replace(measure_type, 'DISTRIBUTED', 'COST_CENTRE') AS measure_type), 1 AS load_no
        FROM summed WHERE reporting_year BETWEEN 2020 AND 2025 AND summed.measure_type <> 'COST_CENTRE_COST'
        UNION ALL SELECT *, 2 FROM summed WHERE reporting_year = 2026 AND measure_type <> 'DISTRIBUTED_COST'
        UNION ALL SELECT *, 3 FROM summed
        WHERE reporting_year BETWEEN 2023 AND 2025 AND measure_type = 'COST_CENTRE_COST') loads
    LEFT JOIN averages a ON a.from_currency = source_currency AND a.to_currency = 'GBP' AND a.rate_year = reporting_year
    """,
    summed=AGGREGATED_ROWS,
    averages=ANNUAL_AVERAGES,
)

RELOADED_FACTS = with_ctes(
    """
    SELECT o.* EXCLUDE (amount_source, valid_rows, load_no, fx_rate), centre.code AS centre_code,
        service.code AS service_code, o.amount_source::DOUBLE AS amount_source,
        o.amount_source * fx_rate AS amount_base, load_no
    FROM open_rows o
    LEFT JOIN codes centre ON centre.kind = 'CENTRE' AND centre.source_value = source_centre
    LEFT JOIN codes service
        ON service.kind = 'SERVICE' AND service.source_category = service_category
        AND service.source_value = source_service
    WHERE load_no NOT IN (FROM failed)
        AND NOT (load_no = 1 AND measure_type = 'COST_CENTRE_COST' AND reporting_year >= 2023
            AND 3 NOT IN (FROM failed))
    """,
    open_rows=_RELOADED_ROWS,
    codes=_OPEN_ROW_CODES,
    failed="SELECT load_no FROM open_rows WHERE fx_rate IS NULL",
)
