"""Entry points that run each data quality report on a snapshot.

Every function takes a Spark session and a `Snapshot` directory. The default dates match the
sample warehouse (spring 2021).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.quality import (
    clients,
    comparisons,
    drift,
    event_table,
    gates,
    raw_files,
    source_records,
)
from daybook.schemas import WEB_TABLE
from daybook.sources.snapshot import Snapshot


def load_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each check on the staging, event and sequence tables."""
    snapshot = Snapshot(spark, data_dir)
    events = snapshot.events
    # Snapshots have no sequence table. Use the events with a user instead, as each has one sequence row.
    return gates.report_checks(
        gates.build_post_load_checks(
            snapshot.staging, events, events.filter("user_id IS NOT NULL")
        )
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every response in the raw zone."""
    return raw_files.audit_files(
        Snapshot(spark, data_dir).sandbox(responses=True).raw_responses.read()
    )


def raw_paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all pages of the extract were fetched, per day and source."""
    return raw_files.find_paging_gaps(Snapshot(spark, data_dir).responses)


def quarantine_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every source record that cannot be loaded, and return one row per record and reason."""
    snapshot = Snapshot(spark, data_dir)
    quarantine = snapshot.sandbox().rejected_records
    quarantine.replace(source_records.find_unloadable_records(snapshot.records))
    return quarantine.read().selectExpr(
        "source_table", "record_id", "explode(reasons) AS reason", "id", "stored_at"
    )


def midnight_boundary_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped for occurring exactly at midnight, per source and day."""
    return source_records.count_midnight_losses(Snapshot(spark, data_dir).records)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that reached the source after the 00:15 run for their day, per source and day."""
    return source_records.count_late_arrivals(Snapshot(spark, data_dir).records)


def discover_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path and value type in the sources' JSON columns."""
    return drift.profile_json_keys(Snapshot(spark, data_dir).records)


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently spelled metadata keys that flatten to the same column name."""
    return drift.find_name_collisions(Snapshot(spark, data_dir).table(WEB_TABLE))


def increment_presence_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged id exists in the event table, and its row count there."""
    snapshot = Snapshot(spark, data_dir)
    return comparisons.check_presence_in_target(snapshot.staging, snapshot.events)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating the not-null, uniqueness, length and date constraints per processed day."""
    return comparisons.count_rule_violations(Snapshot(spark, data_dir).processed)


def increment_change_feed(
    spark: SparkSession, data_dir: str, day: date = date(2021, 4, 30)
) -> DataFrame:
    """Return the per-event changes that loading the staged increment would make."""
    snapshot = Snapshot(spark, data_dir)
    return comparisons.build_change_feed(snapshot.staging, snapshot.events, day)


def reconcile_processed_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processed zone with the event table, per day."""
    snapshot = Snapshot(spark, data_dir)
    return comparisons.reconcile(snapshot.processed, snapshot.events)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that violate the event table's primary key."""
    return event_table.duplicate_ids(Snapshot(spark, data_dir).events)


def sequence_order_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamp ties in each user's event order."""
    return event_table.find_order_ties(Snapshot(spark, data_dir).events)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event column, per source."""
    return event_table.profile_columns(Snapshot(spark, data_dir).events)


def load_coverage_calendar(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 3, 1),
    last: date = date(2021, 5, 31),
) -> DataFrame:
    """Report which days and sources are loaded, missing or duplicated in the event table."""
    return event_table.coverage_calendar(Snapshot(spark, data_dir).events, first, last)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily volume with the previous seven days."""
    return event_table.detect_volume_anomalies(Snapshot(spark, data_dir).events)


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that a client fired twice within a second, with different ids."""
    return clients.find_double_fires(Snapshot(spark, data_dir).events)


def device_bursts(
    spark: SparkSession, data_dir: str, min_events_per_minute: int = 30
) -> DataFrame:
    """Find devices that sent at least `min_events_per_minute` events in any 60-second window."""
    return clients.compute_peak_rates(Snapshot(spark, data_dir).events).filter(
        F.col("peak_count") >= min_events_per_minute
    )
