"""Test analytics and data quality reports against hand-calculated expected rows."""

from functools import partial

import pytest

from daybook import Snapshot, schemas
from daybook.analytics import (
    attribution,
    audience,
    identity,
    journeys,
    navigation,
    sessions,
)
from daybook.plans import queries
from daybook.quality import (
    clients,
    comparisons,
    drift,
    event_table,
    raw_files,
    source_records,
)
from tests.odd_snapshot import write_snapshot
from tests.support import (
    DAY,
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
)

MICROS_PER_MINUTE = 60_000_000
FUNNEL_STEPS = ["quote_start", "quote_view", "checkout_start", "purchase"]


@pytest.fixture(scope="module")
def history(spark):
    """Yield events where Ann moves from web to app and buys after a long gap, and Bob views a quote after 8 days."""
    ann_event = partial(event, user_id="ann", device_id="d1")
    bob_event = partial(event, user_id="bob", device_id="d2")
    home_page_fields = {"event_source": "WEB", "meta_page_path": "/"}
    events_df = events(
        spark,
        ann_event(
            "a1",
            at(),
            event_type=FUNNEL_STEPS[0],
            meta_page_search="?utm_source=Mail",
            **home_page_fields,
        ),
        *[
            ann_event(
                "a2",
                at(minutes=10),
                event_type=FUNNEL_STEPS[1],
                ep_session_id=1,
                ep_screen="price",
            )
        ]
        * 2,
        ann_event(
            "a3",
            at(minutes=40),
            event_type=FUNNEL_STEPS[2],
            ep_session_id=1,
            ep_screen="pay",
        ),
        ann_event(
            "a4",
            at(minutes=120),
            event_type=FUNNEL_STEPS[3],
            ep_session_id=1,
            ep_screen="done",
        ),
        bob_event("b0", at(minutes=-60), user_id=None, **home_page_fields),
        bob_event(
            "b1",
            at(),
            event_type=FUNNEL_STEPS[0],
            ep_session_id=2,
            ep_screen="form",
            ep_questiontype="age",
        ),
        bob_event(
            "b2", at(8), event_type=FUNNEL_STEPS[1], ep_session_id=3, ep_screen="price"
        ),
    )
    yield events_df.cache()
    events_df.unpersist()


HISTORY_REPORT_CASES = {
    "positions": (
        journeys.enriched_sequence,
        "id position",
        [("a1", 1), ("a2", 2), ("a3", 3), ("a4", 4), ("b1", 1), ("b2", 2)],
    ),
    "transitions": (
        journeys.type_transitions,
        "from_type pair_count mean_gap_seconds",
        [
            ("checkout_start", 1, 4_800),
            ("quote_start", 2, 345_900),
            ("quote_view", 1, 1_800),
        ],
    ),
    "paths": (
        partial(journeys.top_paths, length=3),
        "",
        [(1, *FUNNEL_STEPS[:3], 1, 1)],
    ),
    "handoffs": (
        journeys.source_handoffs,
        "",
        [("ann", at(minutes=10), "a2", "APP", "a1", "WEB", 10 * MICROS_PER_MINUTE)],
    ),
    "funnel": (
        partial(journeys.funnel, step_types=FUNNEL_STEPS),
        "step_number user_count mean_seconds_from_start",
        [(1, 2, 0), (2, 1, 600), (3, 1, 2_400), (4, 1, 7_200)],
    ),
    "user_sessions": (
        sessions.user_sessions,
        "first_event_id last_event_id event_count",
        [("a1", "a3", 3), ("a4", "a4", 1), ("b1", "b1", 1), ("b2", "b2", 1)],
    ),
    "app_sessions": (
        sessions.app_sessions,
        "user_id event_count entry_screen exit_screen",
        [
            ("ann", 3, "price", "done"),
            ("bob", 1, "form", "form"),
            ("bob", 1, "price", "price"),
        ],
    ),
    "dwell_times": (
        sessions.dwell_times,
        "ep_screen median_micros",
        [("pay", 80 * MICROS_PER_MINUTE), ("price", 30 * MICROS_PER_MINUTE)],
    ),
    "dropoff": (sessions.question_dropoff, "", [("age", 1, 1, 1)]),
    "entries_and_exits": (navigation.entries_and_exits, "", [("/", 2, 2, 2, 2)]),
    "anonymous": (
        attribution.anonymous_events_by_user,
        "id user_id offset_micros",
        [("b0", "bob", 60 * MICROS_PER_MINUTE)],
    ),
    "last_touch": (
        attribution.purchases_by_last_touch,
        "id channel touched_at",
        [("a4", "mail", at())],
    ),
    "abandoned": (
        attribution.abandoned_checkouts,
        "id deadline",
        [("a3", at(minutes=100))],
    ),
    "identities": (
        identity.identities,
        "node identity",
        [
            ("device:d1", "device:d1"),
            ("device:d2", "device:d2"),
            ("user:ann", "device:d1"),
            ("user:bob", "device:d2"),
        ],
    ),
    "rollup": (
        lambda df: audience.build_daily_rollup(df).filter("level IN ('all', 'day')"),
        "event_date row_count event_count user_count",
        [(day(0), 7, 6, 2), (day(8), 1, 1, 1), (None, 8, 7, 2)],
    ),
    "active_users": (
        lambda df: audience.rolling_active_users(df).filter(f"day >= '{day(6)}'"),
        "",
        [(day(6), 0, 2, 2, 0), (day(7), 0, 0, 2, 0), (day(8), 1, 1, 2, 0)],
    ),
    "retention": (
        audience.weekly_retention,
        "",
        [(day(-5), 0, 2, 2, 1), (day(-5), 1, 2, 1, 0.5)],
    ),
    "profiles": (
        audience.user_profiles,
        "user_id event_count active_days sources",
        [("ann", 4, 1, ["APP", "WEB"]), ("bob", 2, 2, ["APP"])],
    ),
    "duplicate_ids": (
        event_table.duplicate_ids,
        "id row_count version_count load_count",
        [("a2", 2, 1, 1)],
    ),
    "column_profile": (
        lambda df: event_table.profile_columns(df).filter("column_name = 'user_id'"),
        "",
        [("APP", "user_id", 6, 0, 2, 0, 3), ("WEB", "user_id", 2, 1, 1, 0, 3)],
    ),
    "coverage": (
        partial(event_table.coverage_calendar, first=day(0), last=day(1)),
        "day event_source row_count repeated_rows",
        [
            (day(0), "APP", 5, 1),
            (day(0), "WEB", 2, 0),
            (day(1), "APP", 0, 0),
            (day(1), "WEB", 0, 0),
        ],
    ),
    "anomalies": (
        lambda df: event_table.detect_volume_anomalies(df).filter(
            "verdict != 'normal'"
        ),
        "",
        [(day(8), "APP", 1, 0, "high")],
    ),
}


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    HISTORY_REPORT_CASES.values(),
    ids=list(HISTORY_REPORT_CASES),
)
def test_report_returns_expected_rows_for_two_user_history(
    history, report, columns, expected
):
    assert collect_rows(report(history), *columns.split()) == expected


def test_detects_timestamp_ties_double_fires_and_bursts(spark):
    events_df = events(
        spark,
        *(
            event(event_id, at(seconds=second))
            for event_id, second in zip("abcde", (0, 0, 1, 59, 60))
        ),
    )
    assert collect_rows(event_table.find_order_ties(events_df)) == [
        ("u", at(), 2, 2, "a", "b")
    ]
    assert collect_rows(clients.find_double_fires(events_df), "id", "previous_id") == [
        ("b", "a"),
        ("c", "b"),
        ("e", "d"),
    ]
    assert collect_rows(clients.compute_peak_rates(events_df)) == [
        ("d", 4, at(seconds=59), 5)
    ]


def test_reconciles_increment_with_event_table(spark):
    target_df = events(
        spark, event("same", at()), event("changed", at()), event("gone", at())
    )
    incoming_rows = [
        event("same", at()),
        event("changed", at(), platform="ios"),
        event("new", at()),
        event("new", at()),
    ]
    increment_df = make_df(
        spark,
        schemas.PROCESSED_EVENT_SCHEMA,
        [{**row, "dt": DAY} for row in incoming_rows],
    )
    assert collect_rows(
        comparisons.build_change_feed(increment_df, target_df, DAY),
        "id",
        "change",
        "changed_columns",
    ) == [
        ("changed", "changed", ["platform"]),
        ("gone", "removed", []),
        ("new", "added", []),
        ("same", "same", []),
    ]
    assert collect_rows(
        comparisons.check_presence_in_target(increment_df, target_df).filter(
            "NOT present"
        )
    ) == [("new", 2, 0, False)]
    assert collect_rows(comparisons.reconcile(increment_df, target_df)) == [
        (DAY, 4, 3, 1, 3, 2, False)
    ]
    assert collect_rows(comparisons.count_rule_violations(increment_df)) == [
        (DAY, "unique", "id", 1)
    ]


def test_source_reports_detect_timing_issues_and_schema_drift(spark):
    web_record = partial(record, source_table=schemas.WEB_TABLE)
    records_df = records(
        spark,
        web_record(
            "midnight",
            "2021-05-01T00:00:00Z",
            metadata='{"a": {"b": "1"}, "A.b": -1e3, "n1": null}',
        ),
        web_record(
            "late", stored_at=at(2), metadata=r'{"a": {"b" : "x\": 2"}, "n1": {}}'
        ),
    )
    assert collect_rows(
        source_records.count_midnight_losses(records_df), "open_count", "lost_count"
    ) == [(1, 1)]
    assert collect_rows(
        source_records.count_late_arrivals(records_df), "late_count", "max_delay_micros"
    ) == [(1, 2_880 * MICROS_PER_MINUTE)]
    assert collect_rows(drift.find_name_collisions(records_df)) == [
        ("meta_a_b", ["A.b", "a.b"], 2, 1)
    ]
    assert collect_rows(
        drift.profile_json_keys(records_df),
        "key_path",
        "json_type",
        "record_count",
        "last_day",
    ) == [
        ("A.b", "number", 1, day(0)),
        ("a/b", "string", 2, day(2)),
        ("n1", "null", 1, day(0)),
        ("n1", "object", 1, day(2)),
    ]


def test_page_token_without_successful_response_is_reported_as_gap(spark):
    responses_df = responses(
        spark,
        make_response("first", make_response_body({"ID": "a"}, offset="t1")),
        make_response(
            "second",
            make_response_body({"ID": "a"}, {"ID": "b"}, offset="t2"),
            request_offset="t1",
        ),
        make_response("third", '{"error": "BUSY"}', request_offset="t2"),
    )
    assert collect_rows(raw_files.find_paging_gaps(responses_df)) == [
        (DAY, schemas.APP_TABLE, 3, 2, 2, 1, False)
    ]


def test_conform_app_events_quarantines_malformed_records(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Snapshot, "sandbox", lambda snapshot: warehouse)
    snapshot_dir = write_snapshot(
        tmp_path, {schemas.APP_TABLE: [record("sound"), record("timeless", "soon")]}
    )
    assert collect_rows(
        queries.conform_app_events(spark, snapshot_dir), "record_id"
    ) == [("sound",)]
    assert collect_rows(warehouse.rejected_records.read(), "record_id", "reasons") == [
        ("timeless", ["bad_time"])
    ]
