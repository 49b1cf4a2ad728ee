"""Command-line interface with one subcommand per job, run via ``python -m costloom`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from costloom.errors import ConfigurationError, CostloomError, get_error_summary
from costloom.operators.views import extract_view, substitute_distributed_costs
from costloom.plans import (
    audit,
    corrections,
    extraction,
    full_run,
    indicators,
    ledger,
    lookups,
    maintenance,
    serving,
    uploads,
    views,
)
from costloom.quality.integrity import check_store
from costloom.quality.profiles import profile_views
from costloom.quality.schemas import publish_findings
from costloom.queries.catalogue import QUERIES
from costloom.queries.quality import source_schema_report
from costloom.reports.loads import find_stale_facts
from costloom.session import build_session
from costloom.settings import DEFAULTS, Settings
from costloom.sources.database import Database
from costloom.sources.inputs import COST_CENTRES, Delivery
from costloom.sources.outputs import ALL_TABLES
from costloom.sources.store import Store
from costloom.sources.uploads import LABEL_HEADERS, read_label_files, read_view_exports
from costloom.streaming.budget_alerts import start_budget_alert_stream
from costloom.streaming.feed import Feed
from costloom.streaming.ledger import follow_ledger, follow_posting_days

_TABLES = {table.name: table for table in ALL_TABLES}
_CREDENTIAL_ENV_VARS = {"user": "COSTLOOM_DB_USER", "password": "COSTLOOM_DB_PASSWORD"}

_FOLDER_ARGS = {"folder": {"help": "folder of input tables in Parquet"}}
_TABLE_ARGS = {
    "name": {"choices": _TABLES, "metavar": "name", "help": ", ".join(_TABLES)}
}
_FILE_ARGS = {"files": {"nargs": "+", "help": "files, folders or globs"}}
_DATE_RANGE_ARGS = {
    "--start": {"type": date.fromisoformat},
    "--end": {"type": date.fromisoformat},
}
_MAPPING_FILE_ARGS = {
    "--accounts": {},
    "--centres": {},
    "--services": {},
    "--categories": {"help": "the category master"},
}
_VIEW_SOURCE_ARGS = {
    "folder": {"help": "folder of input tables, or of CSV exports with --encoding"},
    "--encoding": {"help": "read CSV exports in this encoding"},
    "--single-line": {
        "action": "store_true",
        "help": "no value holds a line break, so large exports can be split",
    },
}
_VIEW_LOAD_ARGS = {
    "--labels": {
        "help": "folder with any of centre.csv, service.csv, family.csv, subfamily.csv, account.csv"
    },
    "--measure": {},
}
_YEAR_RANGE_ARGS = {"first_year": {"type": int}, "last_year": {"type": int}}
_FACT_SOURCE_ARGS = {
    "--folder": {
        "help": "take booked facts, centres and rules from here instead of the store"
    }
}
_DATABASE_ARGS = {
    "url": {"help": "JDBC URL"},
    "schema": {},
    "--query-timeout": {"default": "120", "help": "seconds; 0 for none"},
    "--probe-query": {"default": Database.probe_query},
    "--ledger-table": {"default": Database.ledger_table},
    "--ledger-columns": {
        "type": json.loads,
        "default": {},
        "help": "JSON object of the ledger's own column names",
    },
    "--view-tables": {
        "type": json.loads,
        "default": {},
        "help": "JSON object of the views' own names by measure",
    },
    "--view-columns": {
        "type": json.loads,
        "default": {},
        "help": "JSON object of the views' own column names",
    },
}


@dataclass
class Call:
    """Arguments and settings for one CLI invocation, with lazy access to its Spark session and inputs."""

    args: argparse.Namespace
    settings: Settings

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def store(self) -> Store:
        if not self.args.store:
            raise ConfigurationError(f"{self.args.command} needs --store")
        return Store(self.spark, self.args.store)

    @property
    def delivery(self) -> Delivery:
        return Delivery(self.spark, self.args.folder)

    @property
    def booked(self) -> list[DataFrame]:
        return [
            self.delivery[name]
            for name in ("booked_facts", "cost_centres", "allocation_rules")
        ]

    def view_rows(self) -> DataFrame:
        args = self.args
        if not args.encoding:
            return self.delivery["view_rows"]
        return read_view_exports(
            self.spark,
            args.folder,
            None,
            args.encoding,
            self.settings,
            not args.single_line,
        )

    def label_lines(self) -> DataFrame:
        """Read label mappings from ``--labels``, falling back to the input label table, then to no labels."""
        if not self.args.labels and self.delivery.has("label_mappings"):
            return self.delivery["label_mappings"]
        files = {
            kind: f"{self.args.labels}/{kind.lower()}.csv"
            for kind in LABEL_HEADERS
            if self.args.labels
        }
        return read_label_files(self.spark, files)

    def database(self) -> Database:
        args = self.args
        credentials = {
            option: os.environ[name]
            for option, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return Database(
            self.spark,
            args.url,
            args.schema,
            options={**credentials, "queryTimeout": args.query_timeout},
            ledger_table=args.ledger_table,
            ledger_columns=args.ledger_columns,
            view_tables=args.view_tables,
            renamed_in_views=args.view_columns,
            probe_query=args.probe_query,
        )


_COMMANDS: dict[Callable[[Call], object], dict[str, dict]] = {}


def _command(arguments: dict[str, dict] | None = None) -> Callable:
    """Register a function as a subcommand of the same name, with the given argparse arguments."""

    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        _COMMANDS[handler] = arguments or {}
        return handler

    return register


@_command()
def init(call: Call) -> dict:
    """Create the store's tables, or add missing columns to an existing store."""
    return {
        table: len(columns)
        for table, columns in maintenance.prepare_store(
            call.store, call.settings
        ).items()
    }


@_command(_FOLDER_ARGS)
def load_masters(call: Call) -> dict:
    """Overwrite the cost centre, service and allocation rule master data."""
    return lookups.load_masters(call.store, call.delivery)


@_command(_FILE_ARGS)
def load_rates(call: Call) -> dict:
    """Upsert exchange rates from CSV files."""
    return lookups.load_rate_files(call.store, call.args.files)


@_command(_FILE_ARGS)
def load_bulletins(call: Call) -> dict:
    """Upsert exchange rates from the central bank's XML documents."""
    return lookups.load_bulletin_files(call.store, call.args.files, call.settings)


@_command(_FILE_ARGS)
def load_categories(call: Call) -> dict:
    """Upsert the account-category master from CSV files and use it to set account mapping types."""
    return lookups.load_category_files(call.store, call.args.files)


@_command(_MAPPING_FILE_ARGS)
def load_mappings(call: Call) -> dict:
    """Upsert mappings from CSV files, loading the category master first if provided."""
    args = call.args
    counts = (
        lookups.load_category_files(call.store, args.categories)
        if args.categories
        else {}
    )
    paths_by_kind = {
        "ACCOUNT": args.accounts,
        "CENTRE": args.centres,
        "SERVICE": args.services,
    }
    files = {kind: path for kind, path in paths_by_kind.items() if path}
    return counts | (lookups.load_mapping_files(call.store, files) if files else {})


@_command({**_MAPPING_FILE_ARGS, "--rates": {"nargs": "+"}})
def replay_rejects(call: Call) -> dict:
    """Load updated mapping and rate files, then post the rejected ledger lines that now pass validation."""
    load_mappings(call)
    if call.args.rates:
        lookups.load_rate_files(call.store, call.args.rates)
    return corrections.replay_rejects(call.store, call.settings)


@_command(_MAPPING_FILE_ARGS)
def remap_journal(call: Call) -> dict:
    """Load updated mapping files, then write the journal that reclassifies the affected facts."""
    load_mappings(call)
    return corrections.write_remap_journal(call.store)


@_command(
    {
        **_FOLDER_ARGS,
        **_DATE_RANGE_ARGS,
        "--reload": {"action": "store_true", "help": "load completed batches again"},
    }
)
def load_ledger(call: Call) -> dict:
    """Load ledger batches after any mappings and rates in the same folder, or resume an interrupted load."""
    args = call.args
    return ledger.load_delivered_ledger(
        call.store, call.delivery, args.start, args.end, call.settings, args.reload
    )


@_command(_FILE_ARGS)
def load_budgets(call: Call) -> dict:
    """Upsert cost and revenue budgets from CSV files."""
    return uploads.load_budget_files(call.store, call.args.files, call.settings)


@_command(_FILE_ARGS)
def load_activity(call: Call) -> dict:
    """Upsert activity volumes from CSV files."""
    return uploads.load_activity_files(call.store, call.args.files, call.settings)


@_command(_FACT_SOURCE_ARGS)
def run_indicators(call: Call) -> dict:
    """Run allocations, compute indicators and generate alerts."""
    if call.args.folder:
        return indicators.run_indicators(call.store, *call.booked, call.settings)
    return indicators.run_stored_indicators(call.store, call.settings)


@_command(
    {
        "since": {
            "type": datetime.fromisoformat,
            "help": "instant of the last run, with its offset",
        },
        **_FACT_SOURCE_ARGS,
    }
)
def refresh_indicators(call: Call) -> dict:
    """Validate the allocation rules, then recompute results for years whose facts have changed."""
    if not call.args.folder:
        return {
            "years": indicators.refresh_stored_indicators(
                call.store, call.args.since, call.settings
            )
        }
    indicators.require_balanced_rules(call.delivery["allocation_rules"])
    return {
        "years": indicators.refresh_indicators(
            call.store, *call.booked, call.args.since, call.settings
        )
    }


@_command(_FOLDER_ARGS)
def run_all(call: Call) -> dict:
    """Load master data, rates, mappings, ledger, budgets and volumes, then compute the results."""
    return full_run.run_from_sources(call.store, call.delivery, call.settings)


@_command(
    {
        **_VIEW_SOURCE_ARGS,
        **_VIEW_LOAD_ARGS,
        "--first-year": {"type": int},
        "--last-year": {"type": int},
    }
)
def run_views(call: Call) -> dict:
    """Overwrite all stored facts with pre-allocated views, then compute indicators and alerts."""
    scope = (call.args.first_year, call.args.last_year, call.args.measure)
    return views.run_view_analytics(
        call.store, call.view_rows(), call.label_lines(), *scope, call.settings
    )


@_command(
    {
        **_VIEW_SOURCE_ARGS,
        **_YEAR_RANGE_ARGS,
        **_VIEW_LOAD_ARGS,
        "--distributed-costs": {
            "action": "store_true",
            "help": "take centre costs from their second source",
        },
    }
)
def reload_views(call: Call) -> dict:
    """Overwrite only the given years' view facts, optionally for a single measure, and recompute their results."""
    views_df = (
        substitute_distributed_costs(call.view_rows())
        if call.args.distributed_costs
        else call.view_rows()
    )
    scope = (call.args.first_year, call.args.last_year, call.args.measure)
    return views.reload_views(
        call.store, views_df, call.label_lines(), *scope, call.settings
    )


@_command(
    {
        **_VIEW_SOURCE_ARGS,
        "view": {"help": "measure or source name"},
        **_YEAR_RANGE_ARGS,
        "--filters": {
            "type": json.loads,
            "help": "JSON object of dimensions and the values that they must have",
        },
        "--limit": {"type": int},
    }
)
def show_view(call: Call) -> DataFrame:
    """Show or export the rows of one source view for a range of years."""
    args = call.args
    scope = (args.view, args.first_year, args.last_year, args.filters, args.limit)
    return extract_view(call.view_rows(), *scope, call.settings)


@_command(
    {
        "stream": {"choices": ["ledger", "posting-days", "budget-alerts"]},
        "path": {"help": "folder in which Parquet files arrive"},
        "--files-per-batch": {"type": int},
        "--interval": {
            "help": "such as '1 minute'; without it the stream stops when it has caught up"
        },
    }
)
def follow(call: Call) -> dict:
    """Run a streaming query that updates a table as new files arrive."""
    source = Feed(call.args.path, call.args.files_per_batch, call.args.interval)
    if call.args.stream == "budget-alerts":
        streaming_query = start_budget_alert_stream(
            call.store, source, call.store.read(COST_CENTRES), call.settings
        )
    else:
        start_stream = (
            follow_ledger if call.args.stream == "ledger" else follow_posting_days
        )
        streaming_query = start_stream(call.store, source, call.settings)
    streaming_query.awaitTermination()
    call.store.refresh()
    return {"store_version": call.store.version}


@_command(_DATABASE_ARGS)
def check_connection(call: Call) -> dict:
    """Test the connection to the accounting database."""
    call.database().check_connection()
    return {"connected": True}


@_command({**_DATABASE_ARGS, "report_path": {"help": "new JSON file"}})
def inspect_database(call: Call) -> DataFrame:
    """Check the database's ledger table and views for the columns required for extraction."""
    return publish_findings(
        call.spark, call.database().inspect(), call.args.report_path
    )


@_command(
    {
        **_DATABASE_ARGS,
        "folder": {"help": "new folder for the extract"},
        **_DATE_RANGE_ARGS,
        "--connections": {"type": int, "default": 8},
        "--batch-no": {
            "type": int,
            "help": "for a ledger table without batch and arrival numbers",
        },
        "--all-ledger-types": {
            "action": "store_true",
            "help": "pull budgets and other ledger types too",
        },
    }
)
def extract_database(call: Call) -> DataFrame:
    """Extract the ledger and views to a folder of input tables and show their control totals."""
    args = call.args
    extract_args = (
        args.start,
        args.end,
        args.connections,
        args.batch_no,
        call.settings,
        not args.all_ledger_types,
    )
    return extraction.delivery_totals(
        extraction.extract_database(call.database(), args.folder, *extract_args)
    )


@_command({**_FOLDER_ARGS, "report_path": {"help": "new JSON file"}})
def check_schemas(call: Call) -> DataFrame:
    """Validate the input tables against their expected schemas."""
    return source_schema_report(call.spark, call.args.folder, call.args.report_path)


@_command(
    {**_FOLDER_ARGS, "year": {"type": int}, "--limit": {"type": int, "default": 20}}
)
def probe(call: Call) -> DataFrame:
    """Profile the source views for one year."""
    return profile_views(call.delivery["view_rows"], call.args.year, call.args.limit)


@_command()
def check_integrity(call: Call) -> DataFrame:
    """Validate keys, codes and totals in the store's tables."""
    return check_store(call.store).orderBy("table_name", "check_name")


@_command()
def recent_loads(call: Call) -> DataFrame:
    """Show the latest 20 batches and files and the latest 100 open issues across all sources."""
    return audit.recent_loads(call.store)


@_command()
def list_issues(call: Call) -> DataFrame:
    """Show or export open issues across all sources."""
    return audit.issue_log(call.store)


@_command(_FOLDER_ARGS)
def audit_delivery(call: Call) -> dict:
    """Record all issues in an input dataset to a dedicated store, without loading any facts."""
    return audit.audit_delivery(call.store, call.delivery, call.settings)


@_command()
def recoded_lines(call: Call) -> DataFrame:
    """List stale facts that are double-counted because a later batch recoded their ledger line."""
    return find_stale_facts(ledger.stored_ledger_facts(call.store))


@_command()
def retired_folders(call: Call) -> dict:
    """List store folders no longer referenced by any table, for a retention job to remove."""
    return {"folders": call.store.retired_folders()}


@_command({**_TABLE_ARGS, "--year": {"type": int}})
def compact(call: Call) -> dict:
    """Compact a store table, or one year of it, into a few large files."""
    return maintenance.compact_table(
        call.store, _TABLES[call.args.name], call.args.year
    )


@_command(_TABLE_ARGS)
def table(call: Call) -> DataFrame:
    """Show or export a table from the store."""
    return call.store.read(_TABLES[call.args.name])


@_command(
    {
        "name": {
            "choices": serving.REPORTS,
            "metavar": "name",
            "help": ", ".join(serving.REPORTS),
        },
        "year": {"type": int},
        "--period": {},
        "--language": {"choices": ["en", "fr"], "default": "en"},
        "--category": {},
        "--service": {},
        "--currency": {},
        "--folder": {
            "help": "the folder of booked facts, if run-indicators was given one"
        },
    }
)
def report(call: Call) -> DataFrame:
    """Show or export a management report from the store."""
    args = call.args
    options = (
        args.year,
        args.period,
        args.language,
        args.category,
        args.service,
        args.currency,
    )
    booked_facts = call.delivery["booked_facts"] if args.folder else None
    return serving.build_report(
        args.name, serving.Selection(call.store, *options, call.settings, booked_facts)
    )


@_command()
def list_queries(_: Call) -> dict:
    """List the built-in queries and their descriptions."""
    return {name: query_fn.__doc__ for name, query_fn in QUERIES.items()}


@_command({"name": {"choices": QUERIES, "metavar": "name"}, **_FOLDER_ARGS})
def query(call: Call) -> DataFrame:
    """Run a built-in query directly on the input tables, using the default settings."""
    return QUERIES[call.args.name](call.spark, call.args.folder)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--store", help="root folder of the analytical store")
    common.add_argument("--settings", help="TOML file with settings")
    common.add_argument(
        "--output",
        help="write a resulting table to this new Parquet folder instead of showing it",
    )
    common.add_argument("--rows", type=int, default=120, help="number of rows to show")
    parser = argparse.ArgumentParser(
        prog="costloom", description="Cost and revenue analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, printing counts as JSON. Return 1 on a library or analysis error, such as a missing input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    try:
        settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
        result = args.run(Call(args, settings))
    except (CostloomError, AnalysisException) as error:
        print(f"costloom: {get_error_summary(error)}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
