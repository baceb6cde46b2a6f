import pytest
from pyspark.errors import PySparkException

from daybook import schemas
from daybook.operators.conform import MALFORMED_RULES
from daybook.plans import loads, steps
from daybook.plans.statements import (
    REBUILD_SEQUENCE_STATEMENTS,
    build_sequence_insert_sql,
    run_statements,
)
from daybook.quality import gates
from daybook.quality.source_records import reconcile_load_counts
from daybook.sources.table import Table
from tests.support import (
    DAY,
    LOADED_AT,
    at,
    day,
    event,
    events,
    make_df,
    make_response_body,
    record,
    records,
    make_response,
    responses,
    collect_rows,
    collect_values,
)


@pytest.fixture
def source(spark):
    return records(
        spark,
        record("a", "2021-05-01T10:00:00Z"),
        record("b", "2021-05-01T11:00:00Z", source_table=schemas.WEB_TABLE),
        record("broken", "2021-05-01T12:00:00Z", event_properties="{"),
        record("c", "2021-05-02T10:00:00Z"),
    )


def test_daily_load_is_idempotent_and_preserves_next_day(spark, warehouse, source):
    warehouse.events.append(
        events(spark, event("outdated", at(0)), event("next day", at(1)))
    )
    for _ in range(2):
        loads.run_daily_load(warehouse, source, run_date=day(1))
    assert collect_rows(warehouse.sequence.read(), "event_id", "event_next_id") == [
        ("a", "b"),
        ("b", "next day"),
        ("next day", None),
    ]
    assert collect_values(
        warehouse.events.read(event_date=[day(1)]), "insert_dtime"
    ) == [LOADED_AT]
    assert collect_rows(
        warehouse.rejected_records.read(), "record_id", "stored_at", "reasons"
    ) == [("broken", at(), ["bad_json"])]


def test_daily_load_without_valid_records_fails_and_preserves_table(
    spark, warehouse, source
):
    warehouse.events.append(events(spark, event("old", at())))
    with pytest.raises(gates.CheckFailed, match="staging_not_empty"):
        loads.run_daily_load(warehouse, source.filter("id = 'broken'"), run_date=day(1))
    assert collect_values(warehouse.events.read(), "id") == ["old"]


def test_increment_for_wrong_day_is_quarantined_and_fails_load(spark, warehouse):
    warehouse.staging.append(events(spark, event("stray", at(1))).drop("insert_dtime"))
    with pytest.raises(gates.CheckFailed, match="increment_not_empty"):
        steps.load_increment(warehouse, DAY)
    assert collect_rows(warehouse.rejected_events.read(), "id", "reasons", "step") == [
        ("stray", ["off_day"], "load")
    ]


def test_extract_rerun_overwrites_raw_partition_even_if_a_source_is_empty(
    warehouse, source, tmp_path
):
    steps.extract(warehouse, source, [day(0), day(1)])
    steps.extract(warehouse, source.filter("id = 'a'"), [day(0)])
    assert collect_values(warehouse.raw_records.read(), "id") == ["a", "c"]
    (raw_file,) = (tmp_path / "warehouse/raw_events/dt=2021-05-01").rglob("*.json")
    assert (
        '"fields":{"ID":"a","CREATED_AT":"2021-05-01T10:00:00Z","USER_ID":"u"}'
        in raw_file.read_text()
    )


def test_backfill_clears_empty_days_and_reconciliation_detects_missing_rows(
    spark, warehouse, source
):
    warehouse.events.append(
        events(spark, event("outdated", at(2)), event("undated", None))
    )
    days = loads.backfill(warehouse, source, day(1), day(3))
    assert collect_values(warehouse.events.read(), "id") == ["a", "b", "c", "undated"]
    warehouse.events.delete(event_date=[day(1)])
    assert collect_rows(
        reconcile_load_counts(source, warehouse, days),
        "day",
        "event_source",
        "quarantined",
        "balanced",
    ) == [
        (day(0), "APP", 1, True),
        (day(0), "WEB", 0, True),
        (day(1), "APP", 0, False),
    ]


def test_resumed_load_skips_completed_days(spark, warehouse, open_warehouse):
    rows = [
        {**event(event_id, at(n)), "dt": day(n)}
        for n, event_id in enumerate(["0", "1", "2", None])
    ]
    warehouse.processed.append(make_df(spark, schemas.PROCESSED_EVENT_SCHEMA, rows))
    warehouse.events.append(
        events(spark, event("on a day with nothing loadable", at(3)))
    )

    def interrupt_load(written_day):
        if written_day == day(1):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        loads.load_day_by_day(warehouse, "catch_up", after_write=interrupt_load)
    first_day_rows = collect_rows(warehouse.events.read(event_date=[day(0)]))

    reopened_warehouse = open_warehouse()
    assert loads.load_day_by_day(reopened_warehouse, "catch_up") == [
        day(1),
        day(2),
        day(3),
    ]
    assert (
        collect_rows(reopened_warehouse.events.read(event_date=[day(0)]))
        == first_day_rows
    )
    assert collect_values(reopened_warehouse.sequence.read(), "event_id") == [
        "0",
        "1",
        "2",
    ]


def test_late_arrival_load_resumes_from_watermark(spark, warehouse, open_warehouse):
    source_df = records(
        spark,
        record("prompt", "2021-05-01T10:00:00Z", stored_at=at(0)),
        record("other day", "2021-05-02T10:00:00Z", stored_at=at(1)),
        record("late", "2021-05-01T11:00:00Z", stored_at=at(2)),
    )
    days = [day(0), day(1)]
    assert collect_rows(
        loads.load_late_arrivals(warehouse, source_df, days, at(2))
    ) == [(day(0), 1, 0, 1), (day(1), 1, 0, 1)]
    reopened_warehouse = open_warehouse()
    assert collect_rows(
        loads.load_late_arrivals(reopened_warehouse, source_df, days, at(3))
    ) == [(day(0), 1, 1, 2)]

    loads.reload_days(reopened_warehouse, days)
    assert collect_values(reopened_warehouse.events.read(), "id") == [
        "late",
        "other day",
        "prompt",
    ]
    on_time_body = '{"records": [{"id": "prompt", "fields": {"ID": "prompt", "CREATED_AT": "2021-05-01T10:00:00Z"}}]}'
    steps.land_responses(
        reopened_warehouse,
        responses(
            spark, make_response("landed before the late row.json", on_time_body)
        ),
    )
    loads.replay(reopened_warehouse)
    assert collect_values(reopened_warehouse.events.read(), "id") == [
        "late",
        "other day",
        "prompt",
    ]


def test_strict_processing_rejects_entire_file(spark, warehouse):
    invalid_body = make_response_body({"ID": "b"}, {"ID": "c", "CREATED_AT": "n/a"})
    responses_df = responses(
        spark,
        make_response("good.json", make_response_body({"ID": "a"})),
        make_response("spoiled.json", invalid_body),
    )
    steps.land_responses(warehouse, responses_df)
    with pytest.raises(gates.CheckFailed, match="spoiled.json"):
        steps.process_responses_strictly(warehouse, [DAY], MALFORMED_RULES, fail=True)
    assert warehouse.processed.read().isEmpty()
    steps.process_responses_strictly(warehouse, [DAY], MALFORMED_RULES)
    assert collect_values(warehouse.processed.read(), "id") == ["a"]


def test_sequence_sql_overwrites_output_of_another_run_date(spark, warehouse):
    warehouse.events.append(
        events(spark, event("a", at(0)), event("b", at(1, hours=0)))
    )
    tables = {"events": warehouse.events.name, "sequence": warehouse.sequence.name}
    for run_date in (day(2), day(1)):
        run_statements(spark, REBUILD_SEQUENCE_STATEMENTS, run_date, tables)
    assert collect_rows(warehouse.sequence.read(), "event_id", "event_next_id") == [
        ("a", None)
    ]

    failing_sql = "SELECT assert_true(count(*) > 9, 'too few') FROM IDENTIFIER(:events)"
    with pytest.raises(PySparkException, match="too few"):
        run_statements(
            spark, [failing_sql, REBUILD_SEQUENCE_STATEMENTS[0]], DAY, tables
        )
    assert warehouse.sequence.read().count() == 1


def test_sequence_sql_runs_with_default_shuffle_partitions(spark, warehouse):
    warehouse.events.append(
        events(spark, event("a", at(0)), event("b", at(0, minutes=1)))
    )
    tables = {"events": warehouse.events.name, "sequence": warehouse.sequence.name}
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.shuffle.partitions")
    run_statements(new_session, REBUILD_SEQUENCE_STATEMENTS, day(1), tables)
    assert collect_rows(
        new_session.table(tables["sequence"]), "event_id", "event_next_id"
    ) == [("a", "b"), ("b", None)]


def test_sequence_sql_preserves_heavily_duplicated_rows(spark, warehouse):
    warehouse.events.append(
        spark.range(250_002).selectExpr(
            "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'z' ELSE 'm' END AS id",
            "'u' AS user_id",
            "TIMESTAMP_NTZ '2021-05-01' AS created_at",
        )
    )
    tables = {"events": warehouse.events.name, "sequence": warehouse.sequence.name}
    run_statements(spark, REBUILD_SEQUENCE_STATEMENTS, day(1), tables)
    link_counts_df = (
        warehouse.sequence.read()
        .filter("event_id = 'm'")
        .groupBy("event_previous_id", "event_next_id")
        .count()
    )
    assert collect_rows(link_counts_df) == [
        ("a", "m", 1),
        ("m", "m", 249_998),
        ("m", "z", 1),
    ]


def test_enforce_checks_reports_first_failed_check(spark, warehouse):
    passing_check = gates.build_query_check(
        spark, "some", "SELECT 1 WHERE :limit > 0", {"limit": 1}
    )
    (non_empty_check,) = gates.build_non_empty_checks(spark, [warehouse.staging.name])
    unique_ids_check = gates.build_unique_ids_check(
        "unique", events(spark, event("a", at()), event("a", at()))
    )
    assert collect_rows(gates.report_checks([passing_check, unique_ids_check])) == [
        ("some", 1, True),
        ("unique", 1, False),
    ]
    with pytest.raises(gates.CheckFailed) as exc_info:
        gates.enforce_checks(passing_check, non_empty_check, unique_ids_check)
    assert exc_info.value.check == f"{warehouse.staging.name}_not_empty"


def test_sequence_sql_links_events_across_slices_of_skewed_hour(spark, warehouse):
    ids = [f"e{n:03}" for n in range(200)]
    warehouse.events.append(
        events(
            spark,
            *(event(event_id, at(seconds=n // 50)) for n, event_id in enumerate(ids)),
        )
    )
    tables = {"events": warehouse.events.name, "sequence": warehouse.sequence.name}
    run_statements(spark, [build_sequence_insert_sql(slice_rows=5)], day(1), tables)
    links = collect_rows(
        warehouse.sequence.read(), "event_id", "event_previous_id", "event_next_id"
    )
    assert links == list(zip(ids, [None, *ids], [*ids[1:], None]))


def test_strict_load_fails_before_writing_processed_zone_or_event_table(
    spark, warehouse, source
):
    warehouse.events.append(events(spark, event("old", at())))
    with pytest.raises(gates.CheckFailed, match=r"2021-05-01 is stopped \(1 of 3"):
        loads.run_daily_load(warehouse, source, run_date=day(1), max_rejected_percent=0)
    assert collect_values(warehouse.events.read(), "id") == ["old"]
    assert warehouse.processed.read().isEmpty()
    assert collect_values(warehouse.rejected_records.read(), "id") == ["broken"]


def test_gated_load_accepts_day_at_reject_threshold_and_reports_skipped_days(
    spark, warehouse
):
    warehouse.events.append(
        events(spark, *(event(f"old {n}", at(n)) for n in range(3)))
    )
    source_df = records(
        spark,
        record("all broken", "2021-05-01T10:00:00Z", id=None),
        record("half broken", "2021-05-02T10:00:00Z", id=None),
        record("sound", "2021-05-02T10:00:00Z", user_id=None),
    )
    days = [day(0), day(1), day(2)]
    with pytest.raises(
        gates.CheckFailed, match="2021-05-01 is stopped.*; 2021-05-03 is empty"
    ):
        loads.run_gated_load(warehouse, source_df, days, 50, fail=True)
    assert collect_values(warehouse.events.read(), "id") == ["old 0", "old 2", "sound"]
    assert collect_rows(loads.run_gated_load(warehouse, source_df, days, 50)) == [
        (day(0), 1, 1, "stopped", 1, 1),
        (day(1), 2, 1, "loaded", 1, 0),
        (day(2), 0, 0, "empty", 1, 1),
    ]


def test_gated_load_does_not_read_back_processed_zone(warehouse, source, monkeypatch):
    tables_read, original_read = [], Table.read

    def spy_read(table, **partition_filters):
        tables_read.append(table.name)
        return original_read(table, **partition_filters)

    monkeypatch.setattr(Table, "read", spy_read)
    loads.run_gated_load(warehouse, source, [day(0), day(1)], 50)
    assert (
        warehouse.processed.name not in tables_read
        and tables_read.count(warehouse.raw_records.name) == 1
    )


def test_gated_load_writes_same_edge_case_rows_to_processed_zone_and_event_table(
    spark, warehouse
):
    warehouse.events.add_columns({"meta_page_referrer": "STRING"})
    source_df = records(
        spark,
        record("twice"),
        record("twice"),
        record("blank", id="", user_id=""),
        record(
            "anonymous",
            user_id=None,
            source_table=schemas.WEB_TABLE,
            metadata='{"page_referrer": "r"}',
        ),
        record("no id", id=None),
        record("timeless", None),
        record("sound on a stopped day", "2021-05-02T10:00:00Z"),
        record("broken on a stopped day", "2021-05-02T10:00:00Z", id=None),
    )
    report_df = loads.run_gated_load(warehouse, source_df, [day(0), day(1)], 20)
    assert collect_rows(report_df) == [
        (day(0), 5, 1, "loaded", 4, 3),
        (day(1), 2, 1, "stopped", 0, 0),
    ]
    stored_df = warehouse.events.read().select(
        *schemas.EVENT_COLUMNS, "meta_page_referrer"
    )
    assert collect_rows(stored_df) == collect_rows(
        warehouse.processed.read(), *stored_df.columns
    )
    assert collect_rows(stored_df, "id", "meta_page_referrer") == [
        ("", None),
        ("anonymous", "r"),
        *[("twice", None)] * 2,
    ]


def test_replay_respects_date_range_and_skips_incomplete_days(spark, warehouse):
    def make_app_response(day_offset):
        body = make_response_body(
            {"ID": f"new {day_offset}", "CREATED_AT": f"{day(day_offset)}T10:00:00Z"}
        )
        return make_response(f"app {day_offset}.json", body, dt=day(day_offset))

    warehouse.events.append(
        events(spark, *(event(f"old {n}", at(n)) for n in range(4)))
    )
    error_response = make_response(
        "web.json", '{"error": "NOT_FOUND"}', dt=day(1), source_table=schemas.WEB_TABLE
    )
    steps.land_responses(
        warehouse,
        responses(
            spark,
            make_app_response(0),
            make_app_response(1),
            error_response,
            make_app_response(3),
        ),
    )
    days = [day(0), day(1), day(2)]
    with pytest.raises(gates.CheckFailed, match="web.json is refused"):
        loads.replay(warehouse, days, fail=True)
    assert warehouse.processed.read().isEmpty()

    skip_reasons = loads.replay(warehouse, days)
    assert skip_reasons == {
        day(1): "source_without_usable_file",
        day(2): "no_loadable_record",
    }
    assert dict(collect_rows(warehouse.held_days.read(), "dt", "cause")) == skip_reasons
    assert collect_values(warehouse.events.read(), "id") == [
        "new 0",
        "old 1",
        "old 2",
        "old 3",
    ]
    assert warehouse.processed.days() == {day(0)}


@pytest.mark.parametrize(
    ("lost", "check"),
    [("event", "increment_complete"), ("event_sequence", "sequence_not_empty")],
)
def test_daily_load_detects_silent_write_failure(
    warehouse, source, monkeypatch, lost, check
):
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df, **partition_filters: table.name.endswith(f".{lost}")
        or original_replace(table, df, **partition_filters),
    )
    with pytest.raises(gates.CheckFailed, match=check):
        loads.run_daily_load(warehouse, source, run_date=day(1))
