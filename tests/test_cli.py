"""End-to-end CLI tests, from loading an empty store to generating reports."""

from __future__ import annotations

import json

import pytest

from costloom.cli import main
from costloom.plans.serving import REPORTS, Selection, build_report
from costloom.queries import indicators_sql, reports_sql
from costloom.sources.store import Store
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    collect_sorted,
    run_sql,
    write_text,
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("cli") / "store")
    assert main(["run-all", get_data_dir("sf0.001"), "--store", path]) == 0
    return path


@pytest.mark.parametrize(
    "name", sorted(set(REPORTS) - {"cost-families", "variance-drivers"})
)
def test_ledger_reports_return_rows_from_store(spark, root, name):
    assert build_report(
        name, Selection(Store(spark, root), 2025, currency="EUR")
    ).collect()


def test_report_applies_filters_converts_currency_and_exports(spark, root, tmp_path):
    options = [
        "--period",
        "2025-03",
        "--language",
        "fr",
        "--category",
        "Froid",
        "--currency",
        "USD",
    ]
    assert (
        main(
            [
                "report",
                "result-matrix",
                "2025",
                *options,
                "--store",
                root,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    total_df = spark.read.parquet(str(tmp_path / "out")).filter("level = 'TOTAL'")
    _, [(net,)] = run_sql(
        f"""SELECT sum(service_net_position) FROM ({indicators_sql.INDICATORS_FROM_SOURCES})
        JOIN service_lines USING (service_code) WHERE period_id = '2025-03' AND service_category = 'Froid'""",
        get_data_dir("sf0.001"),
    )
    expected = [("USD", True, pytest.approx(net))]
    assert (
        collect_sorted(
            total_df, "display_currency", "display_rate <> 1", "net / display_rate"
        )
        == expected
    )


def test_report_reads_booked_facts_from_external_folder(spark, root, tmp_path):
    folder = get_data_dir("sf0.001")
    output_path = str(tmp_path / "out")
    options = ["--period", "2025-06", "--folder", folder]
    assert (
        main(
            [
                "report",
                "budget-vs-actual",
                "2025",
                *options,
                "--store",
                root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), reports_sql.BUDGET_VARIANCES, folder
    )


def test_trailing_periods_end_at_selected_period_and_alerts_include_response_timeframe(
    spark, root
):
    store = Store(spark, root)
    periods = collect_sorted(
        build_report("trailing-periods", Selection(store, 2022, "2022-03")).filter(
            "scope = 'ALL'"
        ),
        "period_id",
    )
    assert (periods[0], periods[-1]) == (("2021-04",), ("2022-03",))
    critical_alerts_df = build_report("alerts", Selection(store, 2022)).filter(
        "rule_name = 'critical_deficit'"
    )
    assert set(collect_sorted(critical_alerts_df, "response_timeframe")) == {
        ("Same day",)
    }


def test_variance_drivers_match_sql_for_selected_year(spark, root, tables):
    report_df = build_report(
        "variance-drivers",
        Selection(Store(spark, root), 2025, booked_facts=tables["booked_facts"]),
    )
    assert_matches_sql(
        report_df,
        f"FROM ({indicators_sql.OVERRUN_CATEGORIES}) WHERE period_id ^@ '2025'",
        tables.folder,
    )


def test_show_view_applies_filters_and_limit(spark, tmp_path):
    options = [
        "--filters",
        '{"family": "Équipages"}',
        "--limit",
        "2",
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(
            [
                "show-view",
                get_data_dir("sf0.01"),
                "cout_par_fcc",
                "2024",
                "2024",
                *options,
            ]
        )
        == 0
    )
    assert (
        collect_sorted(
            spark.read.parquet(str(tmp_path / "out")), "reporting_year", "family"
        )
        == [(2024, "Équipages")] * 2
    )


def test_run_indicators_applies_alert_settings_and_prints_counts(
    root, tmp_path, capsys
):
    settings_path = write_text(tmp_path / "quiet.toml", "[thresholds]\n")
    arguments = [
        "--folder",
        get_data_dir("sf0.001"),
        "--store",
        str(tmp_path / "store"),
        "--settings",
        settings_path,
    ]
    assert main(["run-indicators", *arguments]) == 0
    counts = json.loads(capsys.readouterr().out)
    assert counts["alerts"] == 0 and counts["service_indicators"] > 0


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["init"], "{}"),
        (["recent-loads"], "|ISSUE|100 "),
        (["list-issues", "--rows", "100000"], "ACTIVITY"),
        (["refresh-indicators", "2999-01-01T00:00:00+00:00"], "[]"),
        (["recoded-lines"], "current_entity_code"),
        (["retired-folders"], "ledger_staging/"),
        (["table", "reporting_periods", "--rows", "100"], "Feb 2024"),
    ],
)
def test_store_commands_print_results(root, capsys, arguments, shown):
    assert main([*arguments, "--store", root]) == 0
    assert shown in capsys.readouterr().out


def test_missing_store_option_prints_error_and_sets_exit_code(spark, capsys):
    assert main(["run-indicators"]) == 1
    assert "needs --store" in capsys.readouterr().err
    assert main(["query", "allocation_rule_check", get_data_dir("sf0.001")]) == 0
    assert "DRAFT" in capsys.readouterr().out


def test_missing_input_file_prints_error_and_sets_exit_code(root, tmp_path, capsys):
    assert main(["load-budgets", str(tmp_path / "absent.csv"), "--store", root]) == 1
    assert "absent.csv" in capsys.readouterr().err
