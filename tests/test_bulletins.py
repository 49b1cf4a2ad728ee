from __future__ import annotations

import math
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from costloom.queries.currencies import fx_bulletin_load
from tests.support import assert_same_rows, collect_sorted


def make_day_xml(rate_date: str, *quotes: tuple[str, object]) -> str:
    quotes_xml = "".join(
        f"<r:Cube currency='{currency}' rate='{rate}'/>" for currency, rate in quotes
    )
    return f'<r:Cube time="{rate_date}">{quotes_xml}</r:Cube>'


def make_bulletin_xml(*days: str) -> str:
    cubes = f"<r:Cube>{''.join(days)}</r:Cube>"
    return f'<?xml version="1.0"?><m:Envelope xmlns:m="urn:m" xmlns:r="urn:r">{cubes}</m:Envelope>'


def test_bulletin_load_matches_reference_xml_parser(spark, tables):
    def parse_rates(body: str) -> dict[tuple, float]:
        gbp_rates = {}
        for cube in minidom.parseString(body).getElementsByTagNameNS("*", "Cube"):
            if cube.hasAttribute("time"):
                quotes = cube.getElementsByTagNameNS("*", "Cube")
                raw_rates = {
                    quote.getAttribute("currency").upper(): quote.getAttribute("rate")
                    for quote in quotes
                }
                units_per_eur = {
                    currency: float(rate)
                    for currency, rate in ({"EUR": 1} | raw_rates).items()
                }
                if not all(0 < value < math.inf for value in units_per_eur.values()):
                    raise ValueError(units_per_eur)
                rate_date = date.fromisoformat(cube.getAttribute("time"))
                gbp_rates |= {
                    (rate_date, currency): units_per_eur["GBP"] / value
                    for currency, value in units_per_eur.items()
                }
        return gbp_rates

    expected = {}
    for bulletin_no, body in collect_sorted(
        tables["fx_bulletins"], "bulletin_no", "coalesce(body, '')"
    ):
        try:
            expected |= {
                key: (*key, "GBP", rate, "ECB", False, bulletin_no)
                for key, rate in parse_rates(body).items()
            }
        except (ExpatError, KeyError, ValueError):
            continue
    assert_same_rows(
        fx_bulletin_load(spark, tables.folder).collect(), expected.values()
    )
