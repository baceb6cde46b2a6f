"""Streaming jobs match the batch result for any arrival order and are idempotent when a micro-batch is replayed."""

import itertools
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from daybook import Snapshot, schemas
from daybook.plain_sql import plain_sql
from daybook.plans import loads
from daybook.session import materialize
from daybook.sources.table import Table
from daybook.streaming import ingest, journeys, monitors, queries
from tests.odd_snapshot import write_snapshot
from tests.support import (
    assert_matches_sql,
    at,
    day,
    connect_duckdb,
    event,
    events,
    make_df,
    make_response_body,
    record,
    records,
    make_response,
    collect_rows,
    collect_values,
    with_read_counter,
)

JOBS = [
    (ingest.process_responses, "responses", queries.stream_raw_files_to_processed),
    (ingest.load_records, "records", queries.stream_source_to_target),
    (ingest.keep_latest_versions, "records", queries.stream_upsert_target),
    (ingest.drop_repeats, "events", queries.stream_dedupe_events),
    (monitors.count_hourly, "records", queries.stream_hourly_counts),
    (monitors.watch_quality, "records", queries.stream_quality_monitor),
    (journeys.keep_sequence, "events", queries.stream_event_sequence),
    (journeys.keep_sessions, "events", queries.stream_user_sessions),
    (journeys.keep_abandoned_checkouts, "events", queries.stream_abandoned_checkouts),
]
VERSION_SCHEMA = {
    "id": "STRING",
    "stored_at": "TIMESTAMP_NTZ",
    "record_id": "STRING",
    "event_source": "STRING",
}


@pytest.fixture
def deliver(spark, open_warehouse, tmp_path):
    """Return a function that appends rows to the input directory, runs a job over it and reads the job's table."""

    def run_job(job, df):
        input_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(input_dir)
        running_job = job(
            open_warehouse(), spark.readStream.schema(df.schema).parquet(input_dir)
        )
        running_job.wait()
        return running_job.table.read()

    return run_job


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just before the commit."""
    commits = list(tmp_path.glob(f"warehouse/_streams/*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize(
    ("job", "source", "query"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_matches_sql_with_out_of_order_input_and_replayed_batch(
    spark, odd_dir, tmp_path, deliver, job, source, query
):
    source_df = getattr(Snapshot(spark, odd_dir), source)
    rows = source_df.collect()
    random.Random(2).shuffle(rows)
    split_index = len(rows) * 9 // 10
    for batch_rows in (rows[:split_index], rows[split_index:]):
        deliver(job, spark.createDataFrame(batch_rows, source_df.schema).coalesce(2))
    delete_checkpoint_commit(tmp_path, 1)
    result_df = deliver(job, source_df.limit(0))
    sql = plain_sql(query)
    assert_matches_sql(
        result_df.select(connect_duckdb(odd_dir).sql(sql).columns), sql, odd_dir
    )


def test_session_merge_recovers_from_crash_during_overwrite(
    spark, deliver, monkeypatch
):
    deliver(
        journeys.keep_sessions,
        events(spark, event("a", at(0, 23.5)), event("b", at(1, 0.5))),
    )
    original_replace = Table.replace

    def fail_after_delete(table, df, **partition_filter):
        if not partition_filter:
            return original_replace(table, df)
        table.delete(**partition_filter)
        raise OSError(
            "stopped between removing the old days and moving the new ones in"
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", fail_after_delete)
        deliver(journeys.keep_sessions, events(spark, event("bridge", at(1, 0))))
    sessions_df = deliver(journeys.keep_sessions, events(spark))
    assert collect_rows(sessions_df, "started_at", "ended_at", "event_count") == [
        (at(0, 23.5), at(1, 0.5), 3)
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_recovers_from_crash_without_journaling_batch(
    spark, deliver, tmp_path, monkeypatch, setting, broadcast
):
    def make_versions(*names):
        return records(
            spark,
            *(record(name, id=name[0], stored_at=at(int(name[1]))) for name in names),
        )

    def fail_after_delete(table, df, **partition_filter):
        if not partition_filter:
            return original_replace(table, df)
        table.delete(**partition_filter)
        raise OSError(
            "stopped between removing the old buckets and moving the new ones in"
        )

    if not broadcast:
        monkeypatch.setattr(ingest, "_MAX_BROADCAST_BYTES", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    job = ingest.keep_latest_versions
    original_replace = Table.replace
    deliver(job, make_versions("a1", "b2"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", fail_after_delete)
        deliver(job, make_versions("a2", "a2", "b1", "c1"))
    assert collect_rows(deliver(job, make_versions()), "id", "record_id") == [
        ("a", "a2"),
        ("b", "b2"),
        ("c", "c1"),
    ]
    journal_df = spark.read.parquet(
        str(tmp_path / "warehouse/latest_events_journal_rows")
    )
    assert collect_values(journal_df, "record_id") == ["a1", "b2"]


def test_upsert_skips_tiebreak_scan_when_timestamps_differ(spark):
    def make_versions(*names):
        rows = (
            {"id": name[0], "stored_at": at(int(name[1])), "record_id": name}
            for name in names
        )
        return make_df(spark, VERSION_SCHEMA, rows)

    existing_df, rows_read = with_read_counter(make_versions("a1", "b2", "c1"))
    latest_df = ingest._latest_of(
        existing_df, make_versions("a2", "a2", "b1", "d1", "d2"), materialize
    )
    assert collect_values(latest_df, "record_id") == ["a2", "b2", "c1", "d2"]
    # Existing rows are scanned twice: once for their IDs and timestamps, and once for the output.
    assert rows_read.value == 2 * 3


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("ties", [True, False])
def test_upsert_handles_tied_and_null_timestamps(
    spark, monkeypatch, setting, broadcast, ties
):
    def sort_key(row):
        return (
            row["stored_at"] or datetime.min,
            row["record_id"] or "",
            row["event_source"],
            row["origin"],
        )

    def make_versions(event_id, origin, keys):
        return [
            dict(zip(VERSION_SCHEMA, (event_id, *key)), origin=origin)
            for key in keys
            if key
        ]

    if not broadcast:
        monkeypatch.setattr(ingest, "_MAX_BROADCAST_BYTES", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = [
        None,
        *itertools.product([None, at(1), at(2)], [None, "r"], schemas.EVENT_SOURCES),
    ]
    existing, incoming, expected = [], [], []
    for i, (old_key, *new_keys) in enumerate(itertools.product(keys, repeat=3)):
        old, new = make_versions(str(i), "table", [old_key]), make_versions(
            str(i), "batch", new_keys
        )
        old_ts, new_ts = (
            max(rows, key=sort_key)["stored_at"] if rows else None
            for rows in (old, new)
        )
        if old + new and (ties or old_ts != new_ts):
            existing += old
            incoming += new
            expected.append(max(old + new, key=sort_key))
    schema = {**VERSION_SCHEMA, "origin": "STRING"}
    latest_df = ingest._latest_of(
        make_df(spark, schema, existing), make_df(spark, schema, incoming), materialize
    )
    assert collect_rows(latest_df) == collect_rows(make_df(spark, schema, expected))


def test_late_purchase_retracts_previous_day_abandoned_checkout(spark, deliver):
    job = journeys.keep_abandoned_checkouts
    assert collect_values(
        deliver(
            job, events(spark, event("c", at(0, 23.5), event_type="checkout_start"))
        ),
        "id",
    ) == ["c"]
    assert deliver(
        job, events(spark, event("p", at(1, 0.5), event_type="purchase"))
    ).isEmpty()


def test_hourly_counts_quarantine_late_and_invalid_records(
    spark, deliver, open_warehouse
):
    input_df = records(
        spark,
        record("in time", stored_at=at(1)),
        record("late", stored_at=at(1, microseconds=1)),
        record("timeless", None),
    )
    assert collect_values(deliver(monitors.count_hourly, input_df), "event_count") == [
        1
    ]
    uncounted_df = spark.read.parquet(f"{open_warehouse().root}/uncounted_records")
    assert collect_rows(uncounted_df, "id", "reason") == [
        ("late", "too_late"),
        ("timeless", "bad_time"),
    ]


def test_batch_reload_and_replay_include_streamed_records(
    spark, deliver, open_warehouse
):
    deliver(
        ingest.load_records,
        records(spark, record("a"), record("b"), record("timeless", None)),
    )
    warehouse = open_warehouse()
    assert collect_values(warehouse.events.read(), "id") == ["a", "b"]
    assert collect_rows(warehouse.rejected_records.read(), "id", "reasons") == [
        ("timeless", ["bad_time"])
    ]
    loads.reload_days(warehouse, [day(0)])
    assert collect_values(warehouse.events.read(), "id") == ["a", "b"]
    loads.replay(warehouse)
    assert collect_rows(warehouse.sequence.read(), "event_id", "event_next_id") == [
        ("a", "b"),
        ("b", None),
    ]


def loaded_record_counts(warehouse):
    tables = (
        warehouse.raw_records,
        warehouse.rejected_records,
        warehouse.processed,
        warehouse.events,
    )
    return [table.read().count() for table in tables]


@pytest.fixture
def odd_records(spark):
    return records(
        spark,
        record("twice"),
        record("twice"),
        record(""),
        record("r", id=None),
        record("timeless", None),
    )


def test_load_skips_partial_write_check_for_empty_tables_or_after_clean_shutdown(
    deliver, open_warehouse, odd_records, monkeypatch
):
    checked_tables = []
    original_partitions_of = Table.partitions_of

    def spy_partitions_of(table, df):
        checked_tables.append(table.name)
        return original_partitions_of(table, df)

    monkeypatch.setattr(Table, "partitions_of", spy_partitions_of)
    deliver(ingest.load_records, odd_records)
    deliver(ingest.load_records, odd_records)
    assert loaded_record_counts(open_warehouse()) == [8, 4, 6, 6]
    assert not checked_tables


@pytest.mark.parametrize("batches", [1, 2])
def test_load_completes_batch_after_crash_between_table_writes(
    deliver, open_warehouse, odd_records, monkeypatch, batches
):
    def fail_after_partial_append(table, df):
        if not table.name.endswith(".processed_events"):
            return original_append(table, df)
        original_append(table, df.filter("id = 'twice'").limit(1))
        raise OSError("stopped with a part of the batch stored")

    original_append = Table.append
    for _ in range(batches - 1):
        deliver(ingest.load_records, odd_records)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_after_partial_append)
        deliver(ingest.load_records, odd_records)
    target_df = deliver(ingest.load_records, odd_records.limit(0))
    assert collect_values(target_df, "id") == sorted(["", "twice", "twice"] * batches)
    assert loaded_record_counts(open_warehouse()) == [
        count * batches for count in (4, 2, 3, 3)
    ]


@pytest.fixture(scope="module")
def calendar_ends_dir(tmp_path_factory):
    timestamps = [datetime.min, datetime(9999, 12, 31, 22, 59, 59)]
    iso_strings = [ts.isoformat() for ts in timestamps]
    bodies = [
        make_response_body({"ID": text, "CREATED_AT": text}) for text in iso_strings
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("ends"),
        {
            "app_events": [
                record(text, text, stored_at=ts)
                for text, ts in zip(iso_strings, timestamps)
            ],
            "raw_responses": [
                make_response(f"{ts.year}.json", body, dt=ts.date())
                for body, ts in zip(bodies, timestamps)
            ],
            "event_target": [
                event(str(ts.year), ts, event_type="checkout_start")
                for ts in timestamps
            ],
        },
    )


@pytest.mark.parametrize(
    ("job", "source", "query"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_handles_min_and_max_dates(
    spark, calendar_ends_dir, deliver, job, source, query
):
    result_df = deliver(job, getattr(Snapshot(spark, calendar_ends_dir), source))
    sql = plain_sql(query)
    relation = connect_duckdb(calendar_ends_dir).sql(sql)
    # Collect via Arrow because Row conversion goes through local time, which cannot represent year 1.
    actual = result_df.select(relation.columns).toArrow().to_pylist()
    assert len(actual) == 2 and {tuple(row.values()) for row in actual} == set(
        relation.fetchall()
    )


@pytest.mark.parametrize(
    ("job", "table", "most_read"),
    [
        (journeys.keep_sequence, "live_sequence", 3),
        (journeys.keep_sessions, "live_sessions", 1),
        (ingest.keep_latest_versions, "latest_events", 1),
    ],
)
def test_single_row_batch_reads_and_rewrites_few_files(
    spark, tmp_path, deliver, monkeypatch, job, table, most_read
):
    def make_batch(*timestamps):
        if job is ingest.keep_latest_versions:
            return records(
                spark,
                *(record(str(ts.day), stored_at=ts) for ts in timestamps),
                record("r", id=None),
            )
        return events(spark, *(event(str(ts), ts) for ts in timestamps))

    def list_data_files():
        return {
            path.name + str(path.parent)
            for path in (tmp_path / "warehouse" / table).rglob("*.parquet")
        }

    deliver(job, make_batch(*map(at, range(20))))
    files_before = list_data_files()
    read_filters = []
    original_read = Table.read

    def spy_read(self, **partition_filter):
        if self.name.endswith(f".{table}"):
            read_filters.append(partition_filter)
        return original_read(self, **partition_filter)

    monkeypatch.setattr(Table, "read", spy_read)
    deliver(job, make_batch(at(10, minutes=1)))
    # Exclude the last read, which comes from the deliver fixture.
    assert all(
        read_filter and len(*read_filter.values()) <= most_read
        for read_filter in read_filters[:-1]
    )
    assert (
        len(files_before) >= 10
        and 1 <= len(files_before - list_data_files()) <= most_read
    )
    if job is ingest.keep_latest_versions:
        rejected_df = spark.read.parquet(
            str(tmp_path / "warehouse/latest_events_rejects")
        )
        assert collect_values(rejected_df, "record_id") == ["r", "r"]
