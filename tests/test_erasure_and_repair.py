"""Tests for user erasure and quarantine repair. Email addresses and truncated payloads are synthetic."""

import pyarrow.parquet as pq
import pytest

from daybook import schemas
from daybook.plans import erasure, loads, steps, wide_tables
from daybook.plans.repair import repair_quarantine
from daybook.quality.gates import CheckFailed
from daybook.sources.table import Table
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
    collect_values,
)


def read_stored_text(root_dir):
    """Return the contents of all Parquet and JSON files under `root_dir` as one string."""
    tables = (
        str(pq.ParquetFile(path).read().to_pylist())
        for path in root_dir.rglob("*.parquet")
    )
    return "".join([*tables, *(path.read_text() for path in root_dir.rglob("*.json"))])


def test_erased_user_is_absent_from_all_files_after_replay(
    spark, warehouse, open_warehouse, tmp_path
):
    def make_fields(event_id, user_id):
        return {
            "ID": event_id,
            "CREATED_AT": "2021-05-01T10:00:00Z",
            "USER_ID": user_id,
        }

    retained_record = '{"id": "r", "fields": {"ID": "kept", "CREATED_AT": "2021-05-01T10:00:00Z", "USER_ID": "v", "N": 1.50}}'
    mixed_body = (
        '{"n": 1e3, "records": [{"fields": {"USER_ID": "leaver"}},%s], "offset": "t"}'
        % retained_record
    )
    steps.land_responses(
        warehouse,
        responses(
            spark,
            make_response("mixed.json", mixed_body),
            make_response(
                "beside an error.json",
                make_response_body(make_fields("e", "leaver"), error="BUSY"),
            ),
            make_response(
                "cut user.json", make_response_body(make_fields("c", "leaver"))[:-3]
            ),
            make_response("cut address.json", '{"records": [{"x": "b@STAFF.example'),
            make_response(
                "cut harmless.json", make_response_body(make_fields("h", "v"))[:-3]
            ),
        ),
    )
    steps.extract(
        warehouse,
        records(spark, record("x", "2021-05-02T10:00:00Z", user_id="leaver")),
        [day(1)],
    )
    wide_tables.publish_wide_records(warehouse)
    warehouse.events.append(
        events(
            spark,
            event("t", at(5), user_id="leaver"),
            event("stays", at(5), user_id=""),
        )
    )
    warehouse.table("team_notes", schemas.STORED_EVENT_SCHEMA).append(
        warehouse.events.read().drop("event_date")
    )
    staff_email_records = record(
        "q", user_id="leaver", user_email=" A@Staff.Example "
    ), record("n", user_id="", user_email="c@staff.example")
    warehouse.rejected_records.append(records(spark, *staff_email_records))

    reopened_warehouse = open_warehouse()
    erasure.erase_everywhere(reopened_warehouse, "staff.example")
    loads.replay(reopened_warehouse)
    stored_text = read_stored_text(tmp_path).lower()
    assert "leaver" not in stored_text and "staff.example" not in stored_text
    assert collect_values(reopened_warehouse.sequence.read(), "event_id") == [
        "kept",
        "stays",
    ]
    assert collect_values(reopened_warehouse.erased_files.read(), "file_name") == [
        "cut address.json",
        "cut user.json",
    ]
    bodies = dict(
        collect_rows(reopened_warehouse.raw_responses.read(), "file_name", "body")
    )
    assert bodies.keys() == {"mixed.json", "beside an error.json", "cut harmless.json"}
    assert (
        bodies["mixed.json"]
        == '{"n": 1e3, "records": [%s], "offset": "t"}' % retained_record
    )


def test_retry_completes_partial_erasure_after_email_rows_are_deleted(
    spark, warehouse, monkeypatch
):
    warehouse.staging.append(
        events(spark, event("a", at(), user_email="a@staff.example")).drop(
            "insert_dtime"
        )
    )
    warehouse.events.append(
        events(spark, event("b", at()), event("c", at(), user_id="v"))
    )
    original_replace = Table.replace
    with monkeypatch.context() as patch, pytest.raises(
        CheckFailed, match="users_erased"
    ):
        patch.setattr(
            Table,
            "replace",
            lambda table, df, **scope: scope or original_replace(table, df),
        )
        erasure.erase_everywhere(warehouse, "staff.example")
    assert warehouse.staging.read().isEmpty()
    erasure.erase_everywhere(warehouse, "staff.example")
    assert collect_values(warehouse.events.read(), "id") == ["c"]


def test_corrected_record_loads_once_leaves_quarantine_and_persists_after_reload(
    spark, warehouse
):
    source_df = records(
        spark,
        record("a", "2021-05-01T10:00:00Z"),
        *(
            record(record_id, event_properties="{")
            for record_id in ("mended", "known", "still broken")
        ),
    )
    loads.run_daily_load(warehouse, source_df, run_date=day(1))
    quarantine_ids = dict(
        collect_rows(warehouse.rejected_records.read(), "record_id", "quarantine_id")
    )

    def make_correction(correction_id, record_id, **fields):
        defaults = {
            "corrected_at": at(),
            "id": record_id,
            "created_at": "2021-05-01T00:00:00Z",
            "user_id": "u",
        }
        return {
            "correction_id": correction_id,
            "quarantine_id": quarantine_ids[record_id],
            **defaults,
            **fields,
        }

    corrections_df = make_df(
        spark,
        schemas.CORRECTION_SCHEMA,
        [
            make_correction(1, "mended", corrected_at=at(1)),
            make_correction(2, "mended", payload="["),
            make_correction(3, "known", id="a"),
            make_correction(4, "still broken", id=None, created_at="soon"),
        ],
    )
    assert collect_rows(
        repair_quarantine(warehouse, corrections_df),
        "correction_id",
        "outcome",
        "reasons",
    ) == [
        (1, "loaded", []),
        (3, "duplicate", []),
        (4, "broken", ["bad_time", "null_id"]),
    ]
    assert collect_values(repair_quarantine(warehouse, corrections_df), "outcome") == [
        "broken"
    ]
    assert collect_rows(warehouse.rejected_records.read(), "record_id", "reasons") == [
        ("still broken", ["bad_time", "null_id"]),
    ]
    assert collect_rows(warehouse.sequence.read(), "event_id", "event_next_id") == [
        ("a", None),
        ("mended", "a"),
    ]
    loads.reload_days(warehouse, [DAY])
    assert collect_values(warehouse.events.read(), "id") == ["a", "mended"]
