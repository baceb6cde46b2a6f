"""Streaming event ingestion, using the same rules as the daily batch loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.conform import (
    MALFORMED_RULES,
    UNLOADABLE_RULES,
    conform,
    select_conformed_events,
    rejected_records,
)
from daybook.plans.steps import select_event_table_columns, select_quarantine_records
from daybook.session import MaterializeFn, cached, scratch_tables
from daybook.sources.records import to_api_records, with_event_time
from daybook.sources.responses import (
    HAS_RECORD,
    parse_responses,
    refused_files,
    response_records,
)
from daybook.sources.warehouse import REJECTED_RECORD_SCHEMA, Warehouse
from daybook.streaming.sinks import (
    AVAILABLE_NOW,
    AppendSink,
    DeduplicatingSink,
    MergeSink,
    SharedTableSink,
    StreamJob,
    Trigger,
    partition_by_bucket,
    for_each_batch,
    stopped_cleanly,
)

# Broadcast the duplicate ids if their estimated hash table fits in this size; otherwise use a shuffle join.
_MAX_BROADCAST_BYTES = 64 << 20
_KEY_OVERHEAD_BYTES = 80
_TIME_BYTES = 8


def process_responses(
    warehouse: Warehouse, responses: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Conform incoming API responses, append valid events to the processed zone and quarantine the rest."""
    query_name = "process_responses"
    tables = warehouse.refused_files, warehouse.rejected_records, warehouse.processed
    rejected_files_sink, quarantine_sink, processed_sink = (
        SharedTableSink(table, query_name) for table in tables
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_files_sink.write(refused_files(batch_df), batch_id)
        records = batch_df.filter(HAS_RECORD)
        quarantine_sink.write(select_quarantine_records(records), batch_id)
        processed_sink.write(
            select_conformed_events(records, "file_name", "dt"), batch_id
        )

    conformed_df = conform(
        response_records(parse_responses(responses)), MALFORMED_RULES
    )
    return StreamJob(
        warehouse.processed,
        [for_each_batch(warehouse, query_name, conformed_df, write_batch, trigger)],
    )


def load_records(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Append valid source records to the event table, however late they arrive, and quarantine the rest.

    Adds a `record_id` column to the event table. Records are also written to the raw and processed
    zones, so they are preserved when their day is reloaded or replayed.
    """
    query_name = "load_records"
    warehouse.events.add_columns({"record_id": "STRING"})
    tables = (
        warehouse.raw_records,
        warehouse.rejected_records,
        warehouse.processed,
        warehouse.events,
    )
    may_replay = not stopped_cleanly(warehouse, query_name)
    raw_sink, quarantine_sink, processed_sink, event_sink = (
        SharedTableSink(table, query_name, may_replay) for table in tables
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = with_event_time(batch_df).selectExpr(
            *schemas.RECORD_SCHEMA, "CAST(event_time AS DATE) AS dt"
        )
        raw_sink.write(
            to_api_records(dated_df.filter("year(dt) BETWEEN 1 AND 9999")), batch_id
        )
        with cached(conform(dated_df, UNLOADABLE_RULES)) as conformed_df:
            quarantine_sink.write(rejected_records(conformed_df), batch_id)
            processed_sink.write(select_conformed_events(conformed_df, "dt"), batch_id)
            event_sink.write(
                select_event_table_columns(
                    warehouse,
                    select_conformed_events(conformed_df, "record_id"),
                    "record_id",
                ),
                batch_id,
            )

    return StreamJob(
        warehouse.events,
        [for_each_batch(warehouse, query_name, records, write_batch, trigger)],
    )


def keep_latest_versions(
    warehouse: Warehouse,
    records: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    buckets: int = 16,
) -> StreamJob:
    """Upsert the latest version of each event id, by `stored_at`, into `latest_events`.

    Only records without an id are quarantined; unparseable values become null. Each micro-batch reads and
    rewrites only the buckets containing its ids, so choose `buckets` based on the table's expected size.
    """
    columns = {
        "record_id": "STRING",
        "stored_at": "TIMESTAMP_NTZ",
        **schemas.EVENT_SCHEMA,
    }
    latest_sink = MergeSink(
        warehouse,
        "latest_events",
        columns,
        ["id"],
        partition_by_bucket(warehouse, "latest_events", "id", buckets),
    )
    quarantine_sink = AppendSink(
        warehouse, "latest_events_rejects", REJECTED_RECORD_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_sink.write(rejected_records(batch_df), batch_id)
        incoming_df = select_conformed_events(
            batch_df, "record_id", "stored_at"
        ).select(*columns)
        with scratch_tables(warehouse.spark) as materialize:
            latest_sink.fold(
                incoming_df, partial(_latest_of, hold=materialize), batch_id
            )

    conformed_df = conform(records, {"null_id": UNLOADABLE_RULES["null_id"]})
    return StreamJob(
        latest_sink.table,
        [
            for_each_batch(
                warehouse, "keep_latest_versions", conformed_df, write_batch, trigger
            )
        ],
    )


def drop_repeats(
    warehouse: Warehouse, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Deduplicate on all event columns and append the first occurrence of each event to `distinct_events`."""
    sink = DeduplicatingSink(warehouse, "distinct_events", schemas.EVENT_SCHEMA)
    incoming_df = events.select(*schemas.EVENT_COLUMNS)
    return StreamJob(
        sink.table,
        [for_each_batch(warehouse, "drop_repeats", incoming_df, sink.write, trigger)],
    )


def _latest_of(
    existing_df: DataFrame, incoming_df: DataFrame, hold: MaterializeFn
) -> DataFrame:
    """Return the latest version of each id, preferring the existing row in a tie.

    Duplicate ids are found first, so rows with a unique id are neither sorted nor compared. Timestamps
    determine whether an existing version is kept, so existing rows are read for comparison only on a timestamp tie.
    """
    combined_df = existing_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("is_stored", F.lit(False))
    )
    duplicate_ids_df = hold(_find_duplicate_ids(combined_df))
    entry_bytes = F.octet_length("repeated_id") + _KEY_OVERHEAD_BYTES + _TIME_BYTES
    estimated_bytes, has_ties = duplicate_ids_df.agg(
        F.sum(entry_bytes), F.bool_or("is_tied")
    ).first()
    if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES:
        duplicate_ids_df = F.broadcast(duplicate_ids_df)
    # Both join conditions reference `kept_at`, so the two joins reuse the same broadcast.
    is_candidate = F.expr(
        "id = repeated_id AND (kept_at IS NULL OR stored_at > kept_at)"
    )
    may_be_superseded = F.expr("id = repeated_id AND (stored_at = kept_at) IS NOT TRUE")
    candidates_df = combined_df if has_ties else combined_df.filter("NOT is_stored")
    latest_row = F.expr(
        "max_by(struct(*), struct(stored_at, record_id, event_source, is_stored)) AS row"
    )
    latest_df = (
        candidates_df.join(duplicate_ids_df, is_candidate, "left_semi")
        .groupBy("id")
        .agg(latest_row)
        .select("row.*")
    )
    return (
        combined_df.join(duplicate_ids_df, may_be_superseded, "left_anti")
        .unionByName(latest_df)
        .drop("is_stored")
    )


def _find_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Find ids with multiple versions and compare their existing and incoming timestamps. Nulls count as oldest.

    `kept_at` is the existing timestamp if all incoming ones are older; `is_tied` is true if the latest one equals it.
    """
    version_stats_df = rows.groupBy("id").agg(
        F.expr("count(*) AS count"),
        F.expr("max(stored_at) FILTER (WHERE is_stored) AS old_at"),
        F.expr("max(stored_at) FILTER (WHERE NOT is_stored) AS new_at"),
    )
    return version_stats_df.filter("count > 1").selectExpr(
        "id AS repeated_id",
        "IF(new_at IS NULL OR old_at > new_at, old_at, NULL) AS kept_at",
        "old_at <=> new_at AS is_tied",
    )
