"""Run each streaming job against a snapshot's historical data.

Every function takes a session and a `Snapshot` directory, replays the snapshot's rows through the
production job in a sandbox warehouse, restarting it halfway, and returns the job's output table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.journeys import STEP_COLUMNS
from daybook.schemas import APP_TABLE, EVENT_COLUMNS, WEB_TABLE
from daybook.sources.records import union_sources
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import Warehouse
from daybook.streaming import ingest, journeys, monitors
from daybook.streaming.replay import replay_as_stream
from daybook.streaming.sinks import StreamJob

JobFactory = Callable[[Warehouse, DataFrame], StreamJob]


def stream_raw_files_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the events from all landed responses as their files arrive."""
    snapshot = Snapshot(spark, data_dir)
    start_job = partial(ingest.process_responses, snapshot.sandbox())
    return replay_as_stream(
        [snapshot.responses], "landed_at", start_job, file_format="json"
    ).select(
        "file_name",
        "dt",
        "event_source",
        "id",
        "created_at",
        "user_id",
        "device_id",
        "event_type",
    )


def stream_source_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every loadable record from both sources exactly once."""
    return _replay_records(spark, data_dir, ingest.load_records).select(
        "event_source",
        "record_id",
        "id",
        "created_at",
        "event_date",
        "user_id",
        "event_type",
        "ep_session_id",
    )


def stream_upsert_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event id across both sources."""
    return _replay_records(spark, data_dir, ingest.keep_latest_versions).select(
        "id",
        "event_source",
        "record_id",
        "stored_at",
        "created_at",
        "user_id",
        "ip_address",
        "event_type",
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, source and type, excluding those that arrived more than a day late."""
    return _replay_records(spark, data_dir, monitors.count_hourly).drop("day")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid record counts and alerts per source and arrival date."""
    return _replay_records(spark, data_dir, monitors.watch_quality)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, returning one row per distinct event."""
    return _replay_events(spark, data_dir, ingest.drop_repeats, EVENT_COLUMNS).select(
        *EVENT_COLUMNS
    )


def stream_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each user's events, including late arrivals, to the previous and next event in event-time order."""
    return _replay_events(spark, data_dir, journeys.keep_sequence, STEP_COLUMNS).drop(
        "day"
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, merging sessions that a late event connects."""
    return _replay_events(spark, data_dir, journeys.keep_sessions, STEP_COLUMNS).drop(
        "day"
    )


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts that were not followed by a purchase within an hour."""
    return _replay_events(
        spark, data_dir, journeys.keep_abandoned_checkouts, STEP_COLUMNS
    ).drop("event_date")


def _replay_records(
    spark: SparkSession, data_dir: str, start_job: JobFactory
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    sources = [snapshot.table(APP_TABLE), snapshot.table(WEB_TABLE)]
    return replay_as_stream(
        sources,
        "stored_at",
        lambda app_df, web_df: start_job(warehouse, union_sources(app_df, web_df)),
    )


def _replay_events(
    spark: SparkSession, data_dir: str, start_job: JobFactory, columns: Sequence[str]
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    events = snapshot.events.select(*columns, "insert_dtime")
    return replay_as_stream(
        [events], "insert_dtime", partial(start_job, snapshot.sandbox())
    )
