"""Evaluate models against baselines on held-out data and check for temporal data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook import Snapshot
from daybook.analytics.journeys import get_step_pairs
from daybook.catalog import QUERIES
from daybook.learning import (
    automated_traffic,
    churn,
    device_linking,
    next_event,
    segments,
    volume_forecast,
)
from daybook.plain_sql import plain_sql
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    event,
    events,
    collect_rows,
    collect_values,
)

CUTOFF = datetime(2021, 4, 17)
BEFORE_CUTOFF = f"created_at < TIMESTAMP_NTZ '{CUTOFF}'"

GROUND_TRUTH_SQL = {
    "predict_next_event": f"""
        SELECT user_id, created_at, id, event_type, next_type AS actual_type
        FROM ({plain_sql(QUERIES["enriched_event_sequence"])})
        WHERE created_at >= '{CUTOFF}' AND next_type IS NOT NULL""",
    "predict_user_churn": f"""
        SELECT user_id, max(created_at) < '{CUTOFF}' AS churned FROM event_target
        WHERE user_id IS NOT NULL AND created_at >= '2021-03-20' AND created_at < '2021-05-01'
        GROUP BY user_id HAVING min(created_at) < '{CUTOFF}'""",
    "segment_users": """
        SELECT user_id, count_if(event_source = 'WEB') / count(*) AS web_share,
               count(*) FILTER (event_type IN ('quote_start', 'quote_view', 'checkout_start', 'purchase'))
                   / count(*) AS quote_share
        FROM (SELECT DISTINCT user_id, id, event_source, event_type FROM event_target)
        WHERE user_id IS NOT NULL GROUP BY user_id""",
}


@pytest.fixture
def sample(spark, data_dir):
    return Snapshot(spark, data_dir).events


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("name", GROUND_TRUTH_SQL)
def test_observed_columns_match_ground_truth_sql(spark, odd_dir, name):
    columns = connect_duckdb(odd_dir).sql(GROUND_TRUTH_SQL[name]).columns
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_dir).select(columns),
            GROUND_TRUTH_SQL[name],
            odd_dir,
        )
        > 0
    )


def test_next_event_accuracy_is_comparable_to_most_frequent_successor_baseline(sample):
    predictions_pdf = next_event.predict_next_types(sample, CUTOFF).toPandas()
    training_pdf = (
        get_step_pairs(sample.where(BEFORE_CUTOFF))
        .select("event_type", "next_type")
        .toPandas()
    )
    baseline = predictions_pdf.event_type.map(
        training_pdf.groupby("event_type").next_type.agg(lambda types: types.mode()[0])
    )
    assert (predictions_pdf.predicted_type == predictions_pdf.actual_type).mean() >= (
        baseline == predictions_pdf.actual_type
    ).mean() - 0.01
    assert predictions_pdf.confidence.between(0, 1).all()


def test_next_event_trains_only_on_events_before_cutoff(spark):
    events_df = events(
        spark,
        event("1", at(-1), event_type="known"),
        *(event(str(n), at(n), event_type="new") for n in range(3)),
    )
    assert collect_values(
        next_event.predict_next_types(events_df, at(0)), "predicted_type"
    ) == ["known", "known"]


def test_churn_auc_is_comparable_to_recency_baseline_without_leakage(sample):
    def score_users(events_df):
        return (
            churn.predict_churn(events_df, CUTOFF.date())
            .toPandas()
            .set_index("user_id")
            .sort_index()
        )

    scores_pdf = score_users(sample)
    last_seen = pd.Series(
        dict(
            sample.where(BEFORE_CUTOFF)
            .groupBy("user_id")
            .agg(F.max("created_at"))
            .collect()
        )
    )
    recency_auc = area_under_curve(
        scores_pdf.churned, CUTOFF - last_seen[scores_pdf.index]
    )
    assert (
        area_under_curve(scores_pdf.churned, scores_pdf.churn_probability)
        >= recency_auc - 0.03
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.1
    )
    assert score_users(
        sample.where(BEFORE_CUTOFF).repartition(3)
    ).churn_probability.equals(scores_pdf.churn_probability)


def test_segments_are_compact_and_independent_of_partitioning(sample):
    segments_df = segments.segment_users(sample)
    segments_pdf = segments_df.toPandas()
    features = segments_pdf[["web_share", "quote_share", "claim_share"]]
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert collect_rows(segments.segment_users(sample.repartition(5))) == collect_rows(
        segments_df
    )


def test_forecast_error_is_comparable_to_same_weekday_median_baseline(sample, data_dir):
    volume_sql = "SELECT (created_at::DATE, event_source), count(DISTINCT id) FROM event_target GROUP BY ALL"
    volumes = dict(connect_duckdb(data_dir).sql(volume_sql).fetchall())
    forecast_rows = collect_rows(
        volume_forecast.forecast_week(sample, date(2021, 4, 24))
    )
    forecast_error = baseline_error = 0
    for day, source, actual, forecast in forecast_rows:
        assert actual == volumes.get((day, source), 0)
        forecast_error += abs(forecast - actual)
        same_weekday_volumes = [
            volumes.get((day - timedelta(weeks=weeks), source), 0)
            for weeks in range(1, 5)
        ]
        baseline_error += abs(np.median(same_weekday_volumes) - actual)
    assert len(forecast_rows) == 14
    assert forecast_error <= 1.1 * baseline_error


def test_forecast_captures_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    def expected_volume(offset):
        return (12 + offset // 7) * (1 if offset % 7 < 2 else 2)

    volumes = {offset: expected_volume(offset) for offset in range(-42, 0)} | {
        -3: 500,
        -11: 0,
        2: 300,
    }
    events_df = events(
        spark,
        *(
            event(str(n), at(offset))
            for offset, volume in volumes.items()
            for n in range(volume)
        ),
    )
    forecast_rows = collect_rows(
        volume_forecast.forecast_week(events_df, at().date()),
        "event_source",
        "day",
        "forecast_count",
    )
    assert [count for _, _, count in forecast_rows] == pytest.approx(
        [*map(expected_volume, range(7)), *[0] * 7]
    )


def test_device_linking_recovers_masked_user_ids(sample):
    is_masked = F.abs(F.hash("device_id").cast("bigint")) < 2**31 // 4
    user_by_device = dict(
        sample.where(is_masked)
        .where("user_id != ''")
        .groupBy("device_id")
        .agg(F.mode("user_id"))
        .collect()
    )
    links_df = device_linking.link_devices(
        sample.withColumn("user_id", F.when(~is_masked, F.col("user_id")))
    )
    confident_links = [
        link
        for link in links_df.where("probability >= 0.5").collect()
        if link.device_id in user_by_device
    ]
    assert len(confident_links) >= 0.3 * len(user_by_device)
    assert (
        np.mean(
            [user_by_device[link.device_id] == link.user_id for link in confident_links]
        )
        >= 0.9
    )


def test_device_is_linked_by_home_ip_but_not_by_shared_ip(spark):
    def make_device_event(device_id, user_id, ip_address):
        return event(
            "e", None, device_id=device_id, user_id=user_id, ip_address=ip_address
        )

    home_events = [
        make_device_event(f"{device_type}{n}", f"u{n}", f"home{n}")
        for n in range(20)
        for device_type in ("phone", "laptop")
    ]
    cafe_events = [make_device_event(f"guest{n}", f"g{n}", "cafe") for n in range(20)]
    anonymous_events = [
        make_device_event("at home", None, "home7"),
        make_device_event("in the cafe", "", "cafe"),
        make_device_event("nowhere", None, None),
    ]
    home_link, cafe_link, no_ip_link = collect_rows(
        device_linking.link_devices(
            events(spark, *home_events, *cafe_events, *anonymous_events)
        )
    )
    assert home_link[1] == "u7" and home_link[2] > 0.9
    assert cafe_link[2] < 0.1
    assert no_ip_link == ("nowhere", None, None)


def test_flags_crawler_with_spoofed_user_agent_and_looping_script_as_automated(spark):
    rng = random.Random(5)

    def make_visit(device_id, gap_seconds, paths):
        # Humans and bots share the same synthetic user agent.
        common_columns = {
            "device_id": device_id,
            "meta_browser_user_agent": "Browser/1.0",
        }
        offsets = np.cumsum(gap_seconds).tolist()
        return [
            event(
                str(offset), at(seconds=offset), meta_page_path=path, **common_columns
            )
            for offset, path in zip(offsets, paths)
        ]

    rows = make_visit(
        "crawler",
        [rng.uniform(0.5, 2) for _ in range(900)],
        [f"/deep/{n}" for n in range(900)],
    )
    rows += make_visit("script", [2] * 100, ["/"] * 100) + make_visit(
        "double tap", [0.1] * 3, ["/"] * 3
    )
    for n in range(60):
        rows += make_visit(
            f"person{n}",
            [rng.lognormvariate(3, 1) for _ in range(20)],
            rng.choices("/abc", k=20),
        )
    scores_df = automated_traffic.score_devices(events(spark, *rows))
    assert collect_values(scores_df.where("automated"), "device_id") == [
        "crawler",
        "script",
    ]


@pytest.mark.parametrize("snapshot", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not plain_sql(query)]
)
def test_estimates_are_finite_and_non_negative_on_edge_case_and_empty_tables(
    spark, request, snapshot, name
):
    rows = QUERIES[name](spark, request.getfixturevalue(snapshot)).collect()
    assert all(
        math.isfinite(value) and value >= 0
        for row in rows
        for value in row
        if isinstance(value, float)
    )
