"""Load, validate and repair an event warehouse. Each command maps to one scheduler task."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from daybook import schemas
from daybook.catalog import QUERIES
from daybook.functions.times import date_range
from daybook.plans import erasure, loads, maintenance, steps, wide_tables
from daybook.plans.compaction import compact_responses
from daybook.plans.repair import repair_quarantine
from daybook.plans.statements import run_statements
from daybook.quality import gates
from daybook.session import build_session
from daybook.sources.records import union_sources
from daybook.sources.responses import read_response_files
from daybook.sources.warehouse import Warehouse

Args = argparse.Namespace

_DATE_ARG = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_WAREHOUSE_OPTIONS = {
    "--root": {"required": True, "help": "the warehouse's folder"},
    "--database": {"default": "daybook", "help": "its name in the catalog"},
}
_SOURCE_OPTIONS = {
    "--app-events": {"required": True, "help": "the app's source table, as Parquet"},
    "--web-events": {"required": True, "help": "the web's source table, as Parquet"},
}
_MIDNIGHT_OPTIONS = {
    "--keep-midnight": {
        "action": "store_true",
        "help": "also load events at exactly 00:00:00",
    }
}
_DATE_RANGE_OPTIONS = {"--first": _DATE_ARG, "--last": _DATE_ARG}
_LANDING_OPTIONS = {
    "--first": {**_DATE_ARG, "required": False, "help": "by default, every landed day"},
    "--last": {**_DATE_ARG, "required": False, "help": "by default, the first"},
    "--responses": {"help": "a folder of dt=<day>/<source>*.json files to land first"},
}
_REJECT_THRESHOLD_ARG = {
    "type": float,
    "metavar": "PERCENT",
    "help": "the share of unloadable records that a day may have",
}


def _load(args: Args) -> None:
    """Load the day before the run date, from the source tables through to the sequence table."""
    loads.run_daily_load(
        _build_warehouse(args),
        _read_source_records(args),
        args.run_date,
        args.keep_midnight,
        args.max_rejected,
    )


def _backfill(args: Args) -> None:
    """Backfill a range of daily runs in a single pass."""
    loads.backfill(
        _build_warehouse(args),
        _read_source_records(args),
        args.first_run,
        args.last_run,
        args.keep_midnight,
    )


def _gated(args: Args) -> None:
    """Load the days in a range that are within the rejection threshold; fail if any day exceeds it."""
    days = date_range(args.first, args.last)
    loads.run_gated_load(
        _build_warehouse(args),
        _read_source_records(args),
        days,
        args.max_rejected,
        True,
        args.keep_midnight,
    )


def _late(args: Args) -> None:
    """Reload the days in a range that received late-arriving records since this command last ran."""
    warehouse = _build_warehouse(args)
    days = date_range(args.first, args.last)
    report = loads.load_late_arrivals(
        warehouse,
        _read_source_records(args),
        days,
        args.until,
        keep_midnight=args.keep_midnight,
    )
    steps.rebuild_sequence(warehouse)
    report.orderBy("day").show(len(days))


def _replay(args: Args) -> None:
    """Reload days using only their landed files, skipping incomplete days."""
    warehouse = _build_warehouse(args)
    for day, reason in sorted(
        loads.replay(
            warehouse, _land_selected_days(warehouse, args), args.strict
        ).items()
    ):
        print(f"{day} is held: {reason}")


def _compact(args: Args) -> None:
    """Compact each day's landed response pages into fewer files and deduplicate their records."""
    warehouse = _build_warehouse(args)
    compact_responses(
        warehouse,
        _land_selected_days(warehouse, args) or warehouse.raw_responses.days(),
    )


def _wide(args: Args) -> None:
    """Process landed days into a wide table with one column per metadata key."""
    warehouse = _build_warehouse(args)
    wide_tables.process_with_open_metadata(
        warehouse,
        _land_selected_days(warehouse, args) or warehouse.raw_responses.days(),
    )


def _reload(args: Args) -> None:
    """Overwrite a date range with data from the processed zone."""
    warehouse = _build_warehouse(args)
    loads.reload_days(warehouse, date_range(args.first, args.last))
    steps.rebuild_sequence(warehouse)


def _resume(args: Args) -> None:
    """Load the processed zone day by day, skipping days that the named load has already completed."""
    loads.load_day_by_day(_build_warehouse(args), args.name)


def _import(args: Args) -> None:
    """Create the tables and import historical events."""
    warehouse = _build_warehouse(args)
    history = warehouse.spark.read.schema(
        schemas.to_ddl(schemas.STORED_EVENT_SCHEMA)
    ).parquet(args.events)
    maintenance.import_history(warehouse, history)
    steps.rebuild_sequence(warehouse, may_be_empty=True)


def _delete(args: Args) -> None:
    """Delete the events in a date range."""
    warehouse = _build_warehouse(args)
    maintenance.delete_days(warehouse.events, args.first, args.last)
    steps.rebuild_sequence(warehouse, may_be_empty=True)


def _dedupe(args: Args) -> None:
    """Deduplicate events by event ID."""
    warehouse = _build_warehouse(args)
    maintenance.deduplicate(warehouse)
    steps.rebuild_sequence(warehouse, may_be_empty=True)


def _erase(args: Args) -> None:
    """Erase users with the given email domain from every zone and table."""
    erasure.erase_everywhere(_build_warehouse(args), args.domain)


def _repair(args: Args) -> None:
    """Apply corrections to quarantined records and load those that now pass validation."""
    warehouse = _build_warehouse(args)
    corrections = warehouse.spark.read.schema(
        schemas.to_ddl(schemas.CORRECTION_SCHEMA)
    ).parquet(args.corrections)
    repair_quarantine(warehouse, corrections).groupBy("outcome").count().show()


def _check(args: Args) -> None:
    """Check that the given tables and queries are non-empty, or run the standard checks if none are given."""
    warehouse = _build_warehouse(args)
    spark = warehouse.spark
    tables = _table_names(warehouse)
    checks = gates.build_non_empty_checks(spark, args.table)
    for index, query in enumerate(args.query, start=1):
        checks.append(gates.build_query_check(spark, f"query_{index}", query, tables))
    if not checks:
        checks = gates.build_post_load_checks(
            warehouse.staging.read(), warehouse.events.read(), warehouse.sequence.read()
        )
    gates.enforce_checks(*checks)


def _sql(args: Args) -> None:
    """Run one SQL statement per file, with :run_date, :staging, :events and :sequence bound."""
    warehouse = _build_warehouse(args)
    statements = [path.read_text(encoding="utf-8") for path in args.files]
    run_statements(warehouse.spark, statements, args.run_date, _table_names(warehouse))


def _query(args: Args) -> None:
    """Run a named query on a snapshot, and show or save its result."""
    result = QUERIES[args.name](build_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list(args: Args) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:33}{inspect.getdoc(query)}")


_COMMANDS: dict[Callable[[Args], None], dict[str, dict]] = {
    _load: {
        **_WAREHOUSE_OPTIONS,
        **_SOURCE_OPTIONS,
        "--run-date": _DATE_ARG,
        **_MIDNIGHT_OPTIONS,
        "--max-rejected": _REJECT_THRESHOLD_ARG,
    },
    _gated: {
        **_WAREHOUSE_OPTIONS,
        **_SOURCE_OPTIONS,
        **_DATE_RANGE_OPTIONS,
        **_MIDNIGHT_OPTIONS,
        "--max-rejected": {**_REJECT_THRESHOLD_ARG, "required": True},
    },
    _backfill: {
        **_WAREHOUSE_OPTIONS,
        **_SOURCE_OPTIONS,
        "--first-run": _DATE_ARG,
        "--last-run": _DATE_ARG,
        **_MIDNIGHT_OPTIONS,
    },
    _late: {
        **_WAREHOUSE_OPTIONS,
        **_SOURCE_OPTIONS,
        **_DATE_RANGE_OPTIONS,
        **_MIDNIGHT_OPTIONS,
        "--until": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the arrival time to stop at",
        },
    },
    _replay: {
        **_WAREHOUSE_OPTIONS,
        **_LANDING_OPTIONS,
        "--strict": {"action": "store_true", "help": "fail on a refused file"},
    },
    _compact: {**_WAREHOUSE_OPTIONS, **_LANDING_OPTIONS},
    _wide: {**_WAREHOUSE_OPTIONS, **_LANDING_OPTIONS},
    _reload: {**_WAREHOUSE_OPTIONS, **_DATE_RANGE_OPTIONS},
    _resume: {
        **_WAREHOUSE_OPTIONS,
        "--name": {"required": True, "help": "under which the load's progress is kept"},
    },
    _import: {
        **_WAREHOUSE_OPTIONS,
        "--events": {"required": True, "help": "an event table, as Parquet"},
    },
    _delete: {**_WAREHOUSE_OPTIONS, **_DATE_RANGE_OPTIONS},
    _dedupe: _WAREHOUSE_OPTIONS,
    _erase: {**_WAREHOUSE_OPTIONS, "--domain": {"required": True}},
    _repair: {
        **_WAREHOUSE_OPTIONS,
        "--corrections": {"required": True, "help": "corrected records, as Parquet"},
    },
    _check: {
        **_WAREHOUSE_OPTIONS,
        **dict.fromkeys(("--table", "--query"), {"action": "append", "default": []}),
    },
    _sql: {
        **_WAREHOUSE_OPTIONS,
        "--run-date": _DATE_ARG,
        "files": {"type": Path, "nargs": "+"},
    },
    _query: {
        "name": {"choices": QUERIES, "metavar": "name"},
        "snapshot": {"help": "a folder with one Parquet file per table"},
        "--output": {"help": "a new folder for the result, as Parquet"},
    },
    _list: {},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a data quality check failed."""
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options.items():
            subparser.add_argument(option, **kwargs)
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except gates.CheckFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_warehouse(args: Args) -> Warehouse:
    return Warehouse(build_session(), args.root, args.database)


def _read_source_records(args: Args) -> DataFrame:
    reader = build_session().read
    return union_sources(
        *(
            reader.schema(schemas.to_ddl(schema)).parquet(getattr(args, source))
            for source, schema in schemas.SOURCE_TABLE_SCHEMAS.items()
        )
    )


def _land_selected_days(warehouse: Warehouse, args: Args) -> list[date] | None:
    """Land any response files given for the selected days. Return those days, or None if none were selected."""
    days = (
        date_range(args.first or args.last, args.last or args.first)
        if args.first or args.last
        else None
    )
    if args.responses:
        steps.land_responses(
            warehouse, read_response_files(warehouse.spark, args.responses, days)
        )
    return days


def _table_names(warehouse: Warehouse) -> dict[str, str]:
    return {
        "staging": warehouse.staging.name,
        "events": warehouse.events.name,
        "sequence": warehouse.sequence.name,
    }
