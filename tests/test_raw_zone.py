"""Test large, edge-case and re-ingested raw files. Truncated payloads are synthetic and deliberately corrupted."""

import pyarrow.parquet as pq
import pytest

from daybook import schemas
from daybook.catalog import QUERIES
from daybook.plans import steps, wide_tables
from daybook.quality.raw_files import audit_files
from tests.odd_snapshot import write_snapshot
from tests.support import (
    at,
    day,
    make_response_body,
    record,
    records,
    make_response,
    responses,
    collect_rows,
    collect_values,
)


@pytest.fixture(scope="module")
def large_file_dir(tmp_path_factory):
    fields = {
        "CREATED_AT": "2021-05-01T10:00:00Z",
        "USER_ID": "u",
        "NOTE": "x" * 12_500,
    }
    body = make_response_body(*({"ID": str(n), **fields} for n in range(2_000)))
    assert len(body) > 25_000_000
    return write_snapshot(
        tmp_path_factory.mktemp("large"),
        {"raw_responses": [make_response("large.json", body)]},
    )


@pytest.mark.parametrize(
    ("name", "condition", "count"),
    [
        (
            "raw_file_audit",
            "file_name = 'large.json' AND status = 'ok' AND record_count = 2000",
            1,
        ),
        (
            "strict_file_validation",
            "file_name = 'large.json' AND record_count = 2000",
            1,
        ),
        ("process_raw_zone", "user_id = 'u'", 2_000),
        ("replay_raw_zone", "user_id = 'u'", 2_000),
        ("flatten_raw_records", "file_name = 'large.json'", 8_000),
        ("stream_raw_files_to_processed", "file_name = 'large.json'", 2_000),
    ],
)
def test_25_mb_file_retains_file_name_and_all_records(
    spark, large_file_dir, name, condition, count
):
    assert QUERIES[name](spark, large_file_dir).filter(condition).count() == count


def test_file_audit_tolerates_deep_nesting_long_values_and_malformed_records(spark):
    nested_json = '{"k":' * 1_100 + "1" + "}" * 1_100
    bodies = {
        "deep": '{"records": [{"fields": {"GEO": %s}}, {}]}' % nested_json,
        "long": make_response_body({"ID": "x" * 20_000_001}, {}),
        "odd": '{"records": [7, {"fields": []}], "offset": "next"}',
    }
    audit_df = audit_files(
        responses(spark, *(make_response(*item) for item in bodies.items()))
    )
    assert collect_rows(audit_df, "file_name", "status", "record_count") == [
        (name, "ok", 2) for name in bodies
    ]


def test_each_partition_has_own_metadata_columns_and_is_overwritten_independently(
    spark, warehouse, tmp_path
):
    def ingest_day(day_offset, *metadata):
        body = make_response_body(
            *(
                {"ID": str(day_offset), "METADATA": metadata_json}
                for metadata_json in metadata
            )
        )
        web_response = make_response(
            "web.json", body, dt=day(day_offset), source_table=schemas.WEB_TABLE
        )
        steps.land_responses(warehouse, responses(spark, web_response))
        wide_tables.process_with_open_metadata(warehouse, [day(day_offset)])

    def get_extra_columns(day_offset):
        (parquet_file,) = (
            tmp_path / f"warehouse/processed_open_events/dt={day(day_offset)}"
        ).glob("*.parquet")
        column_names = pq.read_schema(parquet_file).names
        assert tuple(column_names[:22]) == schemas.EVENT_COLUMNS
        return column_names[22:]

    ingest_day(0, '{"Page": {"url": "/"}, "a.b": 1.50}', "{")
    ingest_day(1, '{"consent": [true]}')
    assert [get_extra_columns(0), get_extra_columns(1)] == [
        ["meta_a_b"],
        ["meta_consent"],
    ]
    stored_df = wide_tables.read_with_open_metadata(warehouse)
    assert collect_rows(
        stored_df, "dt", "meta_page_url", "meta_a_b", "meta_consent"
    ) == [
        (day(0), "/", "1.50", None),
        (day(1), None, None, "[true]"),
    ]
    assert collect_values(warehouse.rejected_records.read(), "reasons") == [
        ["bad_json"]
    ]
    ingest_day(0)
    assert collect_values(wide_tables.read_with_open_metadata(warehouse), "id") == ["1"]


def test_wide_table_quarantines_non_object_metadata(spark, warehouse):
    records_df = records(
        spark,
        record("sound", metadata='{"a": 1}'),
        record("list", metadata="[]"),
        record("none"),
    )
    (wide_df,) = wide_tables.publish_wide_metadata(warehouse, records_df)
    assert collect_rows(wide_df) == [("sound", "1")]
    assert collect_values(
        spark.table(f"{warehouse.database}.wide_metadata_rejects"), "record_id"
    ) == ["list"]
