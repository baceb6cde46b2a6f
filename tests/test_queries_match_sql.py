"""Compare every exact query with its reference SQL run in DuckDB."""

import pytest

from daybook.catalog import QUERIES
from daybook.plain_sql import plain_sql
from tests.support import assert_matches_sql

EXACT_QUERIES = [name for name, query in QUERIES.items() if plain_sql(query)]
TIMELINE_QUERIES = [
    "attribute_anonymous_events",
    "conversion_funnel",
    "cross_source_handoffs",
    "device_bursts",
    "double_fired_events",
    "enriched_event_sequence",
    "last_touch_attribution",
    "page_entries_and_exits",
    "rebuild_event_sequence",
    "screen_dwell_times",
    "top_event_paths",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_snapshot(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), plain_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), plain_sql(QUERIES[name]), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_matches_sql_when_hot_keys_are_split_into_slices(
    spark, odd_dir, tiny_slices, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), plain_sql(QUERIES[name]), odd_dir)
