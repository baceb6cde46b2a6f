import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.sequence import event_sequence
from daybook.plans import erasure, loads, maintenance, steps
from tests.support import (
    DAY,
    LOADED_AT,
    at,
    day,
    event,
    events,
    make_df,
    collect_rows,
    collect_values,
)


def list_partition_files(tmp_path, event_date, table="event"):
    return set(
        (tmp_path / f"warehouse/{table}/event_date={event_date}").glob("*.parquet")
    )


def test_upsert_moves_event_across_days_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    warehouse.events.append(
        events(
            spark, event("moved", at(0)), event("moved", None), event("other", at(5))
        )
    )
    unaffected_files = list_partition_files(tmp_path, day(5))
    increment_df = events(
        spark,
        event("moved", at(1)),
        event("moved", at(2)),
        event("new", at(2)),
        event(None, at()),
    )
    assert collect_rows(maintenance.upsert_by_id(warehouse, increment_df)) == [
        ("moved", "updated"),
        ("new", "inserted"),
    ]
    maintenance.upsert_by_id(warehouse, increment_df)

    stored_rows = collect_rows(
        warehouse.events.read(), "id", "event_date", "insert_dtime"
    )
    assert [
        (event_id, event_date, inserted_at > LOADED_AT)
        for event_id, event_date, inserted_at in stored_rows
    ] == [
        ("moved", day(2), True),
        ("new", day(2), True),
        ("other", day(5), False),
    ]
    assert list_partition_files(tmp_path, day(5)) == unaffected_files
    assert collect_values(warehouse.rejected_events.read(), "reasons") == [["null_id"]]


def test_append_new_events_is_idempotent(spark, warehouse):
    processed_df = make_df(
        spark, schemas.PROCESSED_EVENT_SCHEMA, [{**event("a", None), "dt": DAY}] * 2
    )
    assert [
        maintenance.append_new_events(warehouse, processed_df).count() for _ in range(2)
    ] == [1, 0]
    assert collect_values(warehouse.events.read(), "id") == ["a"]


def test_deduplicate_is_idempotent(spark, warehouse):
    warehouse.events.append(
        events(spark, event("a", at(0)), event("a", at(1), insert_dtime=at(99)))
    )
    assert [collect_rows(maintenance.deduplicate(warehouse)) for _ in range(2)] == [
        [("a", 1)],
        [],
    ]
    assert collect_values(warehouse.events.read(), "event_date") == [day(1)]


def test_erasing_the_only_user_deletes_all_data_files(spark, warehouse, tmp_path):
    # The email address is synthetic test data.
    warehouse.events.append(
        events(
            spark, event("a", at(0), user_email=" X@Staff.Example"), event("b", None)
        )
    )
    for _ in range(2):
        erasure.erase_from_events(warehouse, "staff.example")
    assert not list((tmp_path / "warehouse/event").rglob("*.parquet"))
    assert warehouse.sequence.read().isEmpty()


def test_incremental_sequence_update_matches_rebuild_and_preserves_unaffected_users(
    spark, warehouse
):
    unchanged_event = event("same", at(0), user_id="unaffected")
    warehouse.events.append(
        events(
            spark,
            unchanged_event,
            event("before", at(-1)),
            event("gone", at(0)),
            event("after", None),
        )
    )
    warehouse.staging.append(
        events(spark, unchanged_event, event("new", at(0))).drop("insert_dtime")
    )
    steps.rebuild_sequence(warehouse)
    unaffected_rows = collect_rows(
        warehouse.sequence.read().filter("user_id = 'unaffected'")
    )

    maintenance.load_and_update_sequence(warehouse, DAY)
    sequence_df = warehouse.sequence.read()
    assert collect_rows(sequence_df, *schemas.SEQUENCE_COLUMNS) == collect_rows(
        event_sequence(warehouse.events.read())
    )
    assert collect_values(sequence_df, "event_id") == ["after", "before", "new", "same"]
    assert collect_rows(sequence_df.filter("user_id = 'unaffected'")) == unaffected_rows


def test_failed_sequence_write_preserves_table_and_retry_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    unaffected_events = event("early", at(-9)), event("other", at(0), user_id="v")
    warehouse.events.append(
        events(spark, *unaffected_events, event("before", at(-1)), event("gone", at(0)))
    )
    warehouse.staging.append(
        events(spark, unaffected_events[1], event("new", at(0))).drop("insert_dtime")
    )
    steps.rebuild_sequence(warehouse)
    original_rows = collect_rows(warehouse.sequence.read())
    unaffected_files = list_partition_files(tmp_path, day(-9), "event_sequence")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            steps,
            "stamped",
            lambda df: df.withColumn("insert_dtime", F.raise_error("disk full")),
        )
        maintenance.load_and_update_sequence(warehouse, DAY)
    with pytest.raises(Exception, match="null_id"):
        steps.rebuild_sequence(warehouse, events(spark, event(None, at())))
    assert collect_rows(warehouse.sequence.read()) == original_rows

    maintenance.load_and_update_sequence(warehouse, DAY)
    assert collect_rows(
        warehouse.sequence.read(), "event_id", "event_previous_id", "event_next_id"
    ) == [
        ("before", "early", "new"),
        ("early", None, "before"),
        ("new", "before", None),
        ("other", None, None),
    ]
    assert (
        unaffected_files
        and list_partition_files(tmp_path, day(-9), "event_sequence")
        == unaffected_files
    )


def test_added_columns_are_preserved_by_reload_and_staged_load(spark, warehouse):
    extra_fields = {"meta_page_referrer": "search", "meta_browser_language": "x" * 257}
    warehouse.processed.append(
        make_df(
            spark,
            schemas.PROCESSED_EVENT_SCHEMA,
            [{**event("a", at(), **extra_fields), "dt": DAY}],
        )
    )
    maintenance.add_event_columns(
        warehouse, warehouse.processed.read(), list(extra_fields)
    )
    loads.reload_days(warehouse, [DAY])
    assert collect_rows(warehouse.events.read(), *extra_fields) == [("search", None)]
    steps.stage(warehouse, [DAY])
    steps.load_increment(warehouse, DAY)
    assert collect_rows(warehouse.events.read(), *extra_fields) == [("search", None)]


def test_every_step_quarantines_rejected_rows(spark, warehouse):
    processed_df = make_df(
        spark,
        schemas.PROCESSED_EVENT_SCHEMA,
        [{**event(event_id, at()), "dt": DAY} for event_id in ("a", None)],
    )
    warehouse.processed.append(processed_df)
    steps.stage(warehouse, [DAY])
    maintenance.append_new_events(warehouse, processed_df)
    maintenance.import_history(
        warehouse, events(spark, event("long", at(), ep_label="x" * 257))
    )
    assert collect_rows(warehouse.rejected_events.read(), "step", "reasons") == [
        ("append", ["null_id"]),
        ("import", ["too_long"]),
        ("stage", ["null_id"]),
    ]
