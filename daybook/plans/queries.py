"""Entry points that run each load and repair job against a snapshot.

Every function takes a Spark session and a `Snapshot` directory, restores the job's inputs into a
sandbox warehouse, runs the production job there and returns its output. The default dates match
the sample warehouse (spring 2021).
"""

from contextlib import suppress
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.rows import literal
from daybook.functions.times import date_range
from daybook.operators.conform import (
    MALFORMED_RULES,
    PAYLOAD,
    conform,
    select_conformed_events,
    rejected_records,
)
from daybook.operators.flatten import unpivot_non_null_cells
from daybook.plans import erasure, loads, maintenance, steps, wide_tables
from daybook.plans.repair import repair_quarantine
from daybook.plans.statements import REBUILD_SEQUENCE_STATEMENTS, run_statements
from daybook.quality.source_records import reconcile_load_counts
from daybook.schemas import APP_TABLE, EVENT_COLUMNS, SEQUENCE_COLUMNS, WEB_TABLE
from daybook.session import materialize
from daybook.sources.records import align_to_record_schema, from_api_records
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import Warehouse

STAGED_DAY = date(2021, 4, 30)
_CORE_EVENT_COLUMNS = (
    "id",
    "created_at",
    "device_id",
    "user_id",
    "event_type",
    "event_source",
)


def daily_event_load(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 5, 3)
) -> DataFrame:
    """Run the daily load end to end and return the rebuilt sequence."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(events=True)
    loads.run_daily_load(warehouse, snapshot.records, run_date)
    return _read_sequence(warehouse)


def backfill_event_load(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2021, 5, 2),
    last_run: date = date(2021, 6, 1),
) -> DataFrame:
    """Backfill a range of runs and return the event table with new rows flagged as `reloaded`."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(events=True)
    started_at = datetime.now(UTC)
    loads.backfill(warehouse, snapshot.records, first_run, last_run)
    return _read_events_with_load_flag(warehouse, "reloaded", started_at).select(
        *_CORE_EVENT_COLUMNS, "reloaded"
    )


def gated_event_load(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 5, 1),
    last: date = date(2021, 5, 31),
    max_rejected_percent: float = 3,
) -> DataFrame:
    """Load a date range, skipping days above the rejection threshold, and return a per-day report."""
    snapshot = Snapshot(spark, data_dir)
    days = date_range(first, last)
    return loads.run_gated_load(
        snapshot.sandbox(events=True), snapshot.records, days, max_rejected_percent
    )


def backfill_record_ledger(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2021, 5, 2),
    last_run: date = date(2021, 6, 1),
) -> DataFrame:
    """Backfill an empty warehouse and reconcile source record counts against the stored tables."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    days = loads.backfill(warehouse, snapshot.records, first_run, last_run)
    return reconcile_load_counts(snapshot.records, warehouse, days)


def replay_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from only the raw responses and return its sequence."""
    warehouse = Snapshot(spark, data_dir).sandbox(responses=True)
    loads.replay(warehouse, whole_days=False)
    return _read_sequence(warehouse)


def replay_landed_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 4, 30),
    last: date = date(2021, 5, 5),
) -> DataFrame:
    """Replay a date range from raw files, skipping incomplete days, and return all events with a `reloaded` flag."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True, responses=True)
    started_at = datetime.now(UTC)
    loads.replay(warehouse, date_range(first, last))
    return _read_events_with_load_flag(warehouse, "reloaded", started_at).select(
        *_CORE_EVENT_COLUMNS, "reloaded"
    )


def extract_to_raw_zone(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 5, 1),
    last: date = date(2021, 5, 31),
) -> DataFrame:
    """Extract a date range of source records to the raw zone and return them as read back from the files."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    steps.extract(warehouse, snapshot.records, date_range(first, last))
    return from_api_records(warehouse.raw_records.read()).selectExpr(
        "source_table",
        "record_id",
        "dt",
        "id",
        "created_at",
        "user_id",
        "event_type",
        f"{PAYLOAD} AS payload",
    )


def process_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all raw responses and return the processed zone."""
    warehouse = Snapshot(spark, data_dir).sandbox(responses=True)
    steps.process_responses(warehouse, warehouse.raw_responses.days(), MALFORMED_RULES)
    return warehouse.processed.read().select(*EVENT_COLUMNS, "dt")


def process_with_open_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw responses with one column per metadata key and return each event's non-null metadata."""
    warehouse = Snapshot(spark, data_dir).sandbox(responses=True)
    wide_tables.process_with_open_metadata(warehouse, warehouse.raw_responses.days())
    events = wide_tables.read_with_open_metadata(warehouse)
    meta_names = sorted(name for name in events.columns if name.startswith("meta_"))
    meta_values = F.array(*map(schemas.quoted, meta_names))
    populated_names = F.zip_with(
        F.lit(meta_names),
        meta_values,
        lambda name, value: F.when(value.isNotNull(), name),
    )
    meta_arrays = F.array_compact(populated_names).alias("meta_names"), F.array_compact(
        meta_values
    ).alias("meta_values")
    return events.select("dt", "event_source", "id", "created_at", *meta_arrays)


def strict_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform only files with no malformed records and return the validation result for each usable file."""
    warehouse = Snapshot(spark, data_dir).sandbox(responses=True)
    results = steps.process_responses_strictly(
        warehouse, warehouse.raw_responses.days(), MALFORMED_RULES
    )
    return results.drop("dt", "source_table")


def conform_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app records as typed rows with their five properties, quarantining malformed records."""
    return _conform_source(Snapshot(spark, data_dir), APP_TABLE, "ep_")


def conform_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web records as typed rows with their six metadata values, quarantining malformed records."""
    return _conform_source(Snapshot(spark, data_dir), WEB_TABLE, "meta_")


def flatten_open_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of all web metadata keys and return its non-null cells, unpivoted."""
    snapshot = Snapshot(spark, data_dir)
    wide_dfs = wide_tables.publish_wide_metadata(
        snapshot.sandbox(), snapshot.table(WEB_TABLE)
    )
    return reduce(
        DataFrame.union,
        (unpivot_non_null_cells(df, wide_tables.METADATA_KEYS) for df in wide_dfs),
    )


def flatten_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of all raw response fields and return its non-null cells, unpivoted."""
    wide_dfs = wide_tables.publish_wide_records(
        Snapshot(spark, data_dir).sandbox(responses=True)
    )
    return reduce(
        DataFrame.union,
        (unpivot_non_null_cells(df, wide_tables.RAW_RECORD_KEYS) for df in wide_dfs),
    ).drop("dt")


def load_staging_table(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 4, 28)
) -> DataFrame:
    """Overwrite the staging table with one day of the processed zone and return it."""
    warehouse = Snapshot(spark, data_dir).sandbox(staging=True, processed=True)
    steps.stage(warehouse, [loads.get_load_date(run_date)])
    return warehouse.staging.read()


def load_increment_to_target(
    spark: SparkSession, data_dir: str, day: date = STAGED_DAY
) -> DataFrame:
    """Load the staged day and return the event table with new rows flagged as `from_increment`."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True, staging=True)
    started_at = datetime.now(UTC)
    steps.load_increment(warehouse, day)
    return _read_events_with_load_flag(warehouse, "from_increment", started_at)


def rebuild_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sequence table from the snapshot's events and return it."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    steps.rebuild_sequence(warehouse, snapshot.events)
    return _read_sequence(warehouse)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a day-by-day load between a write and its checkpoint, resume it, and return per-day counts."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True, processed=True)
    days = sorted(warehouse.processed.days())

    def interrupt_at_midpoint(day: date) -> None:
        if day == days[len(days) // 2]:
            raise InterruptedError(f"Stopped after writing {day} and before noting it.")

    with suppress(InterruptedError):
        loads.load_day_by_day(warehouse, "drill", after_write=interrupt_at_midpoint)
    loads.load_day_by_day(Warehouse(spark, warehouse.root, warehouse.database), "drill")
    return _count_events_by_day(warehouse, "count(user_id) AS sequence_rows")


def reload_processed_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 4, 20),
    last: date = date(2021, 4, 29),
) -> DataFrame:
    """Reload a date range from the processed zone and return the event table with new rows flagged as `reloaded`."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True, processed=True)
    started_at = datetime.now(UTC)
    loads.reload_days(warehouse, date_range(first, last))
    return _read_events_with_load_flag(warehouse, "reloaded", started_at)


def reload_days_with_late_rows(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 5, 1),
    since: datetime = datetime(2021, 5, 4, 0, 15),
    until: datetime = datetime(2021, 5, 5, 0, 15),
) -> DataFrame:
    """Reload completed days from `first` onward that have late-arriving records, and return their counts."""
    snapshot = Snapshot(spark, data_dir)
    days = date_range(first, loads.get_load_date(until.date()))
    return loads.load_late_arrivals(
        snapshot.sandbox(events=True), snapshot.records, days, until, since
    )


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, import historical events, rerun table creation, and return per-day statistics."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    warehouse.create_tables()
    maintenance.import_history(warehouse, snapshot.events)
    warehouse.create_tables()
    return _count_events_by_day(
        warehouse,
        "min(created_at) AS first_created_at",
        "max(created_at) AS last_created_at",
        "max(insert_dtime) AS last_insert_dtime",
    )


def run_dated_statements(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 4, 15)
) -> DataFrame:
    """Rebuild the sequence as of `run_date` using two SQL statements, and return it."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True)
    tables = {"events": warehouse.events.name, "sequence": warehouse.sequence.name}
    run_statements(spark, REBUILD_SEQUENCE_STATEMENTS, run_date, tables)
    return _read_sequence(warehouse)


def delete_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 4, 5),
    last: date = date(2021, 4, 10),
) -> DataFrame:
    """Delete a date range from the event table and return the remaining rows."""
    table = Snapshot(spark, data_dir).sandbox(events=True).events
    maintenance.delete_days(table, first, last)
    return table.read().select(*schemas.STORED_EVENT_SCHEMA)


def upsert_increment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged increment by id and return the event table with each row's `outcome`."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(events=True)
    outcomes = maintenance.upsert_by_id(warehouse, snapshot.staging)
    return (
        warehouse.events.read()
        .select(*EVENT_COLUMNS)
        .join(outcomes, "id", "left")
        .fillna({"outcome": "kept"})
    )


def append_unseen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the processed events that are not yet in the event table."""
    snapshot = Snapshot(spark, data_dir)
    return maintenance.append_new_events(
        snapshot.sandbox(events=True), snapshot.processed
    )


def dedupe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event table by id and return it with each row's `removed_count`."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True)
    removed_counts = maintenance.deduplicate(warehouse)
    events = warehouse.events.read().select(*schemas.STORED_EVENT_SCHEMA)
    return events.join(removed_counts, "id", "left").fillna({"removed_count": 0})


def widen_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the referrer and browser language columns to the event table, and return their values per row."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(events=True)
    new_columns = list(schemas.EXTRA_METADATA_SCHEMA)
    maintenance.add_event_columns(warehouse, snapshot.processed, new_columns)
    return warehouse.events.read().select(
        "id", "created_at", "event_source", "insert_dtime", *new_columns
    )


def erase_users(
    spark: SparkSession, data_dir: str, domain: str = "staff.example"
) -> DataFrame:
    """Erase the users of an email domain and return the remaining events."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True)
    erasure.erase_from_events(warehouse, domain)
    return warehouse.events.read().select(
        "id", "created_at", "device_id", "user_id", "event_source", "user_email"
    )


def erase_users_from_zones(
    spark: SparkSession, data_dir: str, domain: str = "staff.example"
) -> DataFrame:
    """Erase the users of an email domain from every zone and return the remaining rows in each zone."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(
        events=True, staging=True, processed=True, responses=True, quarantine=True
    )
    erasure.erase_everywhere(warehouse, domain)
    id_columns = ("id", "user_id", "user_email")
    raw = erasure.extract_user_identifiers(warehouse.raw_responses.read())
    raw = raw.selectExpr(
        "IF(position IS NULL, 'raw_other', 'raw') AS zone", "file_name", *id_columns
    )
    zones = {
        "processed": warehouse.processed,
        "staging": warehouse.staging,
        "quarantine": warehouse.rejected_records,
        "target": warehouse.events,
    }
    zone_dfs = (
        table.read().selectExpr(literal(zone), "string(NULL)", *id_columns)
        for zone, table in zones.items()
    )
    return reduce(DataFrame.union, zone_dfs, raw)


def repair_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to quarantined records, load the valid ones, and return every record's outcome."""
    snapshot = Snapshot(spark, data_dir)
    return repair_quarantine(
        snapshot.sandbox(events=True, quarantine=True),
        snapshot.table("record_corrections"),
    )


def incremental_sequence_update(
    spark: SparkSession, data_dir: str, day: date = STAGED_DAY
) -> DataFrame:
    """Load the staged day, update the sequence for the affected users, and return the sequence changes."""
    warehouse = Snapshot(spark, data_dir).sandbox(events=True, staging=True)
    steps.rebuild_sequence(warehouse, may_be_empty=True)
    return maintenance.load_and_update_sequence(warehouse, day)


def _read_sequence(warehouse: Warehouse) -> DataFrame:
    return warehouse.sequence.read().select(*SEQUENCE_COLUMNS)


def _read_events_with_load_flag(
    warehouse: Warehouse, flag_column: str, started_at: datetime
) -> DataFrame:
    """Read the event table with a boolean `flag_column` marking rows inserted since `started_at`."""
    is_new = (
        f"insert_dtime BETWEEN {literal(started_at)} AND {literal(datetime.now(UTC))}"
    )
    return warehouse.events.read().selectExpr(
        *EVENT_COLUMNS, f"{is_new} AS {flag_column}"
    )


def _count_events_by_day(warehouse: Warehouse, *agg_exprs: str) -> DataFrame:
    count_exprs = ("count(*) AS row_count", "count(DISTINCT id) AS id_count")
    return (
        warehouse.events.read()
        .groupBy("event_date")
        .agg(*map(F.expr, count_exprs + agg_exprs))
    )


def _conform_source(snapshot: Snapshot, source_table: str, prefix: str) -> DataFrame:
    conformed = materialize(
        conform(align_to_record_schema(snapshot.table(source_table), source_table))
    )
    snapshot.sandbox().rejected_records.append(rejected_records(conformed))
    base_columns = {*schemas.SOURCE_FIELDS[source_table], "event_source"}
    columns = (
        name
        for name in EVENT_COLUMNS
        if name in base_columns or name.startswith(prefix)
    )
    return select_conformed_events(conformed, "record_id").select("record_id", *columns)
