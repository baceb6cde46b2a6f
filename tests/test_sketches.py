"""Compare sketch-based estimates with exact results."""

import math

import pytest

from daybook.analytics import queries, sketches
from daybook.plain_sql import plain_sql
from tests.support import connect_duckdb, sort_rows, collect_rows


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_close_to_exact_counts(spark, folder):
    exact_rows = connect_duckdb(folder).sql("""
        SELECT grain, date_trunc(grain, created_at)::DATE, source, count(DISTINCT user_id), count(DISTINCT device_id)
        FROM event_target, unnest(['day', 'week', 'month']) AS g(grain), unnest([event_source, 'ALL']) AS s(source)
        WHERE created_at IS NOT NULL GROUP BY ALL
    """).fetchall()
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.03) for count in row[3:]))
        for row in sort_rows(exact_rows)
    ]
    assert collect_rows(queries.approx_active_users(spark, folder)) == expected


def test_sketches_are_accurate_at_high_cardinality_and_ignore_nulls(spark):
    events_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "string(NULL) AS device_id",
        "'APP' AS event_source",
        "TIMESTAMP_NTZ '2021-05-03' + INTERVAL 1 SECOND * id AS created_at",
    )
    estimates_df = sketches.estimate_audience(
        sketches.build_daily_audience_sketches(events_df)
    )
    monthly_total_df = estimates_df.filter("grain = 'month' AND event_source = 'ALL'")
    assert collect_rows(monthly_total_df, "user_estimate", "device_estimate") == [
        (pytest.approx(300_000, rel=0.03), 0)
    ]


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_gaps = connect_duckdb(folder).sql(f"""
        SELECT event_type, list(micros_to_next ORDER BY micros_to_next)
        FROM ({plain_sql(queries.enriched_event_sequence)}) WHERE micros_to_next IS NOT NULL GROUP BY ALL
    """).fetchall()
    result = collect_rows(queries.approx_gap_quantiles(spark, folder))
    assert [row[:2] for row in result] == [
        (event_type, len(values)) for event_type, values in sort_rows(exact_gaps)
    ]
    for (_, count, *estimates), (_, values) in zip(result, sort_rows(exact_gaps)):
        for per_mille, estimate in zip((500, 900, 990), estimates):
            low, high = (
                values[math.ceil((per_mille + rank_error) * count / 1000) - 1]
                for rank_error in (-5, 5)
            )
            assert low <= estimate <= high


def test_hot_keys_match_exact_results_at_one_percent_threshold(spark, folder):
    exact_rows = connect_duckdb(folder).sql("""
        SELECT name, value, count(*) AS own, sum(count(*)) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT (SELECT user_id, device_id, ip_address FROM event_target) ON *)
        GROUP BY name, value QUALIFY own * 100 >= total
    """).fetchall()
    assert collect_rows(queries.approx_hot_keys(spark, folder)) == sort_rows(exact_rows)


def test_finds_hot_key_at_exactly_one_percent_among_nulls_and_unique_values(spark):
    keys_df = spark.range(50_000).selectExpr(
        "CASE WHEN id < 100 THEN '' WHEN id < 10000 THEN string(id) END AS key"
    )
    assert collect_rows(sketches.find_hot_keys(keys_df, ["key"])) == [
        ("key", "", 100, 10_000)
    ]
