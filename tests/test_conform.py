"""Tests for timestamp and JSON parsing. Malformed inputs are synthetic and deliberately corrupted."""

from collections import ChainMap
from datetime import datetime

import pytest

from daybook.functions.json_leaves import flatten_json
from daybook.operators import flatten
from daybook.operators.conform import (
    MALFORMED_RULES,
    UNLOADABLE_RULES,
    conform,
    rejected_records,
)
from daybook.quality.drift import profile_json_keys
from daybook.schemas import RECORD_SCHEMA, WEB_TABLE
from daybook.sources.records import filter_records_by_day
from tests.support import DAY, record, records, collect_rows, collect_values


def conform_outcomes(
    spark, field, raw_values, column, rules=MALFORMED_RULES, **common_fields
):
    """Map each raw value of a source field to its conformed column value or its rejection reasons."""
    records_df = records(
        spark,
        *(
            record(str(n), **{field: value}, **common_fields)
            for n, value in enumerate(raw_values)
        ),
    )
    rows = conform(records_df, rules).collect()
    return {
        list(raw_values)[int(row.record_id)]: row.reasons or row.event[column]
        for row in rows
    }


def test_parses_timestamps_to_utc_and_rejects_invalid_values(spark):
    expected = {
        None: None,
        "2021-05-02T00:00:00+02:00": datetime(2021, 5, 1, 22),
        "2021-05-01T23:45:00.000001-00:30": datetime(2021, 5, 2, 0, 15, 0, 1),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-11-07T05:30:00Z": datetime(2021, 11, 7, 5, 30),
        "2021-11-07T06:30:00.5Z": datetime(2021, 11, 7, 6, 30, 0, 500_000),
        "1500-01-01T00:00:00Z": datetime(1500, 1, 1),
    }
    invalid_timestamps = [
        "",
        "nope",
        "2021-05-01",
        "2021-05-01 10:00:00",
        "2021-02-29T10:00:00Z",
        "2021-05-01T24:00:00Z",
    ]
    invalid_timestamps += [
        f"2021-05-01T10:00:00{suffix}"
        for suffix in (".1234567Z", "Z\n", "+02", "+02:60", "z", ".")
    ]
    expected |= dict.fromkeys(invalid_timestamps, ["bad_time"])
    assert conform_outcomes(spark, "created_at", expected, "created_at") == expected


def test_payload_must_be_a_single_json_object(spark):
    invalid_payloads = [
        "",
        "{bad",
        "[]",
        "42",
        "null",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = {
        None: None,
        "{}": None,
        ' \n{"screen": "s"}\t': "s",
        **dict.fromkeys(invalid_payloads, ["bad_json"]),
    }
    assert (
        conform_outcomes(spark, "event_properties", expected, "ep_screen") == expected
    )


def test_session_id_must_be_a_64_bit_integer(spark):
    valid_ids = {
        "9223372036854775807": 2**63 - 1,
        '"-9223372036854775808"': -(2**63),
        '"12"': 12,
        "null": None,
    }
    invalid_ids = [
        "9223372036854775808",
        "1.5",
        "1.0",
        "1e3",
        '"abc"',
        '""',
        '" 12"',
        '"1.5"',
        "true",
        "[1]",
    ]
    cases = valid_ids | dict.fromkeys(invalid_ids, ["bad_session_id"])
    expected = {f'{{"session_id": {text}}}': outcome for text, outcome in cases.items()}
    assert (
        conform_outcomes(spark, "event_properties", expected, "ep_session_id")
        == expected
    )


def test_from_background_must_be_a_json_boolean(spark):
    cases = {"true": True, "false": False, "null": None} | dict.fromkeys(
        ['"true"', "1"], ["bad_from_background"]
    )
    expected = {
        f'{{"from_background": {text}}}': outcome for text, outcome in cases.items()
    }
    assert (
        conform_outcomes(spark, "event_properties", expected, "ep_from_background")
        == expected
    )


def test_extracts_scalar_properties_as_strings(spark):
    expected = {
        r'{"label": "a\n\"b\" é"}': 'a\n"b" é',
        '{"label": ""}': "",
        '{"label": "[1]"}': "[1]",
        '{"label": "007"}': "007",
        '{"label": 3}': "3",
        '{"price": 1.500, "label": 1.50}': "1.50",
        '{"label": 1e3}': "1e3",
        '{"label":1.50,"network":{"label":2}}': "1.50",
        '{"label":1.0,"network":{"label":1}}': "1.0",
        '{"label":1e3,"network":{"label":1000}}': "1e3",
        r'{"note": "\"label\": 1.5 \\", "label": -0}': "-0",
        '{"label": false}': "false",
        '{"label": [1]}': None,
        '{"label": {"label": 1.5}}': None,
        '{"LABEL": "other case"}': None,
        '{"label": "first", "label": "last"}': "last",
    }
    assert conform_outcomes(spark, "event_properties", expected, "ep_label") == expected


def test_resolves_metadata_key_variants_by_precedence(spark):
    expected = {
        '{"page_url": "flat", "page.url": "dotted", "page": {"url": "nested"}}': "nested",
        '{"page_url": "flat", "page.url": "dotted", "page": {"url": null}}': "dotted",
        '{"page_url": "flat", "page": "not an object"}': "flat",
        '{"page_url": "flat", "page": {"url": ""}}': "",
        '{"page": {"url": "lower"}, "Page": {"URL": "upper"}}': "upper",
        '{"PAGE_URL": "flat", "page.url": "dotted"}': "dotted",
        r'{"\u0050age": {"url": "escaped"}}': "escaped",
        '{"page": {"url": "first", "url": "last"}}': "last",
        '{"Page": {"Url": 2.50}}': "2.50",
        '{"page":{"url":2.50},"x":{"url":1}}': "2.50",
        '{"page": {"url": ["list"]}}': None,
        '{"page": {"url": "{braces}"}}': "{braces}",
    }
    assert (
        conform_outcomes(
            spark, "metadata", expected, "meta_page_url", source_table=WEB_TABLE
        )
        == expected
    )


def test_length_limit_counts_bytes_and_ignores_dropped_properties(spark):
    at_limit, over_limit = "é" * 128, "é" * 129
    expected = {
        f'{{"label": "{at_limit}", "dropped": "{over_limit}"}}': at_limit,
        f'{{"label": "{over_limit}"}}': ["too_long"],
    }
    assert (
        conform_outcomes(
            spark, "event_properties", expected, "ep_label", UNLOADABLE_RULES
        )
        == expected
    )


def test_rejected_record_retains_source_fields_and_all_reasons(spark):
    records_df = records(
        spark, record("r", None, id=None, event_properties='{"session_id": "x"}')
    )
    rejected_df = rejected_records(conform(records_df, UNLOADABLE_RULES))
    assert collect_rows(rejected_df, *RECORD_SCHEMA, "reasons") == [
        (*collect_rows(records_df)[0], ["null_id", "bad_time", "bad_session_id"])
    ]


@pytest.mark.parametrize(
    ("keep_midnight", "ids"),
    [(False, ["first", "last"]), (True, ["first", "last", "start"])],
)
def test_day_filter_uses_utc_midnight_boundaries(spark, keep_midnight, ids):
    records_df = records(
        spark,
        record("start", "2021-05-01T02:00:00+02:00"),
        record("first", "2021-04-30T00:01:00.000001-23:59"),
        record("last", "2021-05-02T23:58:59.999999+23:59"),
        record("end", "2021-05-02T00:00:00Z"),
        record("unreadable", "n/a"),
    )
    assert (
        collect_values(filter_records_by_day(records_df, [DAY], keep_midnight), "id")
        == ids
    )


def test_wide_table_supports_arbitrary_keys_and_deep_nesting(spark, warehouse):
    nested_json = '{"k": ' * 40 + "1.0" + "}" * 40
    documents = [
        (1, nested_json),
        (
            2,
            r'{"": "a", "Key": "b", "o`d d": [1.50, {"z": 1, "a": "é"}], "half": "\ud83d"}',
        ),
    ]
    cells_df = spark.createDataFrame(documents, "key INT, text STRING").withColumn(
        "cells", flatten_json("text")
    )
    wide_df = warehouse.publish("wide", flatten.pivot_cells(cells_df, ["key"]))
    assert collect_rows(flatten.unpivot_non_null_cells(wide_df, ["key"])) == [
        (1, "_".join("k" * 40), "1.0"),
        (2, "", "a"),
        (2, "half", "?"),
        (2, "key", "b"),
        (2, "o`d d", '[1.50,{"z":1,"a":"é"}]'),
    ]


def test_pivot_splits_many_keys_into_column_groups(spark):
    cells_df = spark.range(1, numPartitions=1).selectExpr(
        "id",
        "map_from_entries(transform(sequence(1, 5001), n -> struct('k' || n, string(n)))) AS cells",
    )
    groups = [
        group_df.first().asDict()
        for group_df in flatten.pivot_in_column_groups(cells_df, ["id"])
    ]
    assert max(map(len, groups)) < 600
    assert dict(ChainMap(*groups)) == {
        "id": 0,
        **{f"k{n}": str(n) for n in range(1, 5002)},
    }


@pytest.mark.parametrize("levels", [1_100, 30_000])
def test_deeply_nested_json_is_flattened_and_profiled(spark, levels):
    nested_array = "[" * levels + "1.50" + "]" * levels
    nested_json = '{"k":' * levels + nested_array + "}" * levels
    records_df = records(
        spark, record("deep", source_table=WEB_TABLE, metadata=nested_json)
    )
    assert records_df.select(flatten_json("metadata")).first()[0] == {
        "_".join("k" * levels): nested_array
    }
    assert collect_rows(profile_json_keys(records_df), "key_path", "json_type") == [
        ("/".join("k" * levels), "array")
    ]
    assert collect_values(conform(records_df), "reasons") == [["beyond_json_limits"]]
