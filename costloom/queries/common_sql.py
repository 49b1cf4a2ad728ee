"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour clarity over scalability. They share no expressions with the Spark
code, so a bug would have to occur in both implementations to go undetected.
"""

from __future__ import annotations


def with_ctes(body: str, **ctes: str) -> str:
    """Wrap ``body`` in a query that defines each keyword argument as a materialised CTE."""
    definitions = ", ".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions} SELECT * FROM ({body})"


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def null_if_blank(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def as_number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(try_cast({strip(expr)} AS DOUBLE)) < 1e15 THEN try_cast({strip(expr)} AS DECIMAL(38,16)) END"""


def as_year(expr: str) -> str:
    return f"CASE WHEN trunc({as_number(expr)}) BETWEEN 1 AND 9999 THEN trunc({as_number(expr)})::INT END"


def best_mapping(
    kind: str,
    exact_key: str,
    wildcard_keys: list[str],
    source_system: str,
    as_of_date: str,
) -> str:
    """Build a lateral subquery selecting the most specific ``mappings`` row for ``line`` on ``as_of_date``."""
    return f"""(
        SELECT * FROM mappings m
        WHERE m.mapping_kind = '{kind}' AND m.source_system = {source_system} AND m.{exact_key} = line.{exact_key}
          AND {" AND ".join(f"(m.{key} = '*' OR m.{key} = line.{key})" for key in wildcard_keys)}
          AND {as_of_date} BETWEEN coalesce(m.valid_from, {as_of_date}) AND coalesce(m.valid_to, {as_of_date})
        ORDER BY {", ".join(f"m.{key} = '*'" for key in wildcard_keys)}, m.valid_from DESC NULLS LAST LIMIT 1)"""


def mapping_joins(source_system: str, as_of_date: str) -> str:
    """Build lateral joins from ``line`` to its ``account``, ``centre`` and ``service`` mappings."""
    join_keys_by_kind = {
        "account": ("object_account", ["company_code", "subsidiary"]),
        "centre": ("business_unit", ["company_code"]),
        "service": ("object_account", ["company_code", "business_unit", "subsidiary"]),
    }
    return " ".join(
        f"LEFT JOIN LATERAL {best_mapping(kind.upper(), *join_keys, source_system, as_of_date)} {kind} ON true"
        for kind, join_keys in join_keys_by_kind.items()
    )


def latest_rate(currency: str, as_of_date: str, max_age_days: int | None = 400) -> str:
    """Build a lateral subquery selecting the latest ``rates`` row from ``currency`` to GBP as of a date."""
    max_age_filter = (
        ""
        if max_age_days is None
        else f"AND r.rate_date >= {as_of_date} - {max_age_days}"
    )
    return f"""(
        SELECT r.rate, r.rate_date, r.provider FROM rates r
        WHERE r.from_currency = {currency} AND r.to_currency = 'GBP' AND r.rate_date <= {as_of_date} {max_age_filter}
        ORDER BY r.rate_date DESC, r.line_no DESC LIMIT 1)"""


def _union_deliveries(first_table: str, second_table: str) -> str:
    """Build a union of two batches, renumbering the second batch's lines to follow the first's."""
    new_line_no = f"(SELECT coalesce(max(line_no), 0) FROM {first_table}) + row_number() OVER (ORDER BY line_no)"
    return f"(FROM {first_table} UNION ALL BY NAME SELECT * REPLACE ({new_line_no} AS line_no) FROM {second_table})"


def _current_rates_sql(quotes: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT rate_date, upper({null_if_blank("from_currency")}) AS from_currency,
            upper({null_if_blank("to_currency")}) AS to_currency, coalesce(nullif(provider, ''), 'MANUAL_CSV') AS provider,
            rate::DOUBLE AS rate, coalesce({strip("is_estimated")} IN ('1', 'true', 'TRUE'), false) AS is_estimated,
            line_no
        FROM {quotes})
    WHERE rate_date IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL AND rate > 0
    QUALIFY line_no = max(line_no) OVER (PARTITION BY rate_date, from_currency, to_currency, provider)
    """


RATE_TABLE = _current_rates_sql("fx_quotes")
LATER_RATE_TABLE = _current_rates_sql(_union_deliveries("fx_quotes", "late_fx_quotes"))

ANNUAL_AVERAGES = with_ctes(
    """
    SELECT from_currency, to_currency, year(rate_date)::INT AS rate_year, avg(rate) AS rate, count(*) AS observations,
        bool_or(is_estimated) AS is_estimated,
        'ANNUAL_AVERAGE[' || string_agg(DISTINCT provider, ',' ORDER BY provider) || ']' AS provider,
        make_date(year(max(rate_date)), 12, 31) AS rate_date
    FROM rates WHERE from_currency <> to_currency GROUP BY 1, 2, 3
    """,
    rates=RATE_TABLE,
)


def _current_mappings_sql(raw_mappings: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT line_no, mapping_kind, source_system, company_code,
            CASE mapping_kind WHEN 'CENTRE' THEN business_unit
                WHEN 'SERVICE' THEN coalesce({null_if_blank("business_unit")}, '*') END AS business_unit,
            CASE WHEN mapping_kind <> 'CENTRE' THEN object_account END AS object_account,
            CASE WHEN mapping_kind <> 'CENTRE' THEN coalesce({null_if_blank("subsidiary")}, '*') END AS subsidiary,
            valid_from, valid_to, target_code,
            CASE WHEN mapping_kind = 'ACCOUNT' THEN upper(target_nature) END AS target_nature,
            CASE WHEN mapping_kind = 'ACCOUNT' THEN category_type END AS category_type,
            CASE WHEN mapping_kind = 'ACCOUNT' THEN coalesce(sign_multiplier, 1)::DOUBLE END AS sign_multiplier
        FROM {raw_mappings})
    WHERE {strip("source_system")} <> '' AND {strip("company_code")} <> '' AND {strip("target_code")} <> ''
        AND {strip("if(mapping_kind = 'CENTRE', business_unit, object_account)")} <> ''
        AND (mapping_kind <> 'ACCOUNT' OR target_nature IN ('COST', 'REVENUE'))
    QUALIFY line_no = max(line_no) OVER (
        PARTITION BY mapping_kind, source_system, company_code, business_unit, object_account, subsidiary, valid_from)
    """


MAPPING_TABLE = _current_mappings_sql("ledger_mappings")
LATER_MAPPING_TABLE = _current_mappings_sql(
    _union_deliveries("ledger_mappings", "late_mappings")
)

# Build revenue tree nodes from ``leaves``, where each leaf has a four-label path and an amount.
TREE_NODES = """
    WITH RECURSIVE nodes AS (
        SELECT ['Revenue'] AS path, false AS is_other, coalesce(sum(amount), 0) AS amount FROM leaves
        UNION ALL
        SELECT list_append(parent, if(place > 5, 'Others', child)), place > 5, sum(amount)
        FROM (
            SELECT nodes.path AS parent, leaves.path[len(nodes.path) + 1] AS child, sum(leaves.amount) AS amount,
                row_number() OVER (PARTITION BY nodes.path ORDER BY sum(leaves.amount) DESC, child) AS place
            FROM nodes JOIN leaves ON leaves.path[:len(nodes.path)] = nodes.path
            WHERE NOT is_other AND len(nodes.path) < 4 GROUP BY 1, 2)
        GROUP BY 1, 2
    )
    SELECT array_to_string(path, ' / ') AS node_id,
        coalesce(array_to_string(path[:len(path) - 1], ' / '), '') AS parent_id, coalesce(path[2], '') AS branch,
        path[-1] AS label, (len(path) - 1)::INT AS depth, is_other, greatest(amount, 0)::DOUBLE AS value,
        amount::DOUBLE AS signed_value
    FROM nodes
"""
