import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.operators.sequence import event_sequence
from daybook.operators.timeline import MIN_SLICE_ROWS_SETTING, Timeline
from tests.support import at, event, events, sort_rows, collect_rows, with_read_counter


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_lag_lead_and_running_aggregates_match_sorted_reference(
    spark, setting, slice_rows
):
    setting(MIN_SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", "hot", None, str(i)]),
            rng.choice([None, *range(40)]),
            rng.randrange(9),
        )
        for i in range(400)
    ]
    timeline = Timeline(
        spark.createDataFrame(data, "key STRING, time INT, value INT"),
        ["key"],
        ["time", "value"],
    )
    df = timeline.neighbours(reach=3, back=F.lag("value", 3), ahead=F.lead("value", 2))
    df = timeline.running_sum(df, "total", F.col("value"))
    df = timeline.running_min(
        df, "coming", F.expr("IF(value = 0, time, NULL)"), backwards=True
    )

    expected, row_counts = [], Counter(data)
    sorted_rows = sorted(
        row_counts, key=lambda row: (str(row[0]), row[1] is None, row[1], row[2])
    )
    for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        key_rows = list(group)
        for i, row in enumerate(key_rows):
            lag_value = key_rows[i - 3][2] if i >= 3 else None
            lead_value = key_rows[i + 2][2] if i + 2 < len(key_rows) else None
            min_time = min(
                (
                    time
                    for _, time, value in key_rows[i:]
                    if value == 0 and time is not None
                ),
                default=None,
            )
            expected.append(
                (
                    *row,
                    row_counts[row],
                    lag_value,
                    lead_value,
                    sum(r[2] for r in key_rows[: i + 1]),
                    min_time,
                )
            )
    assert collect_rows(
        df, "key", "time", "value", "copies", "back", "ahead", "total", "coming"
    ) == sort_rows(expected)


@pytest.mark.parametrize("time", ["id", "7", "int(NULL)"])
def test_hot_key_is_split_evenly_for_any_time_distribution(spark, setting, time):
    setting(MIN_SLICE_ROWS_SETTING, 1_000)
    df = spark.range(60_000).selectExpr(
        "IF(id < 20000, -1, id DIV 10) AS key", f"{time} AS time", "id"
    )
    slice_sizes_df = (
        Timeline(df, ["key"], ["time", "id"])
        .distinct_rows()
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


def test_computing_slice_boundaries_scans_input_once(spark, setting):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    df, rows_read = with_read_counter(
        spark.range(1_000).withColumn("key", F.lit("hot"))
    )
    timeline = Timeline(df, ["key"], ["id"])
    assert rows_read.value == 1_000
    assert "_slice" in timeline.distinct_rows().columns


def test_slice_size_grows_when_max_slices_would_be_exceeded(
    spark, setting, monkeypatch
):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    monkeypatch.setattr("daybook.operators.timeline.MAX_SLICES", 20)
    timeline = Timeline(
        spark.range(20_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    slice_sizes = [
        size for _, size in timeline.distinct_rows().groupBy("_slice").count().collect()
    ]
    assert (
        15 <= len(slice_sizes) <= 25
        and max(slice_sizes) < 2_500
        and sum(slice_sizes) == 20_000
    )


def test_row_positions_are_exact_across_thousands_of_slices(spark, setting):
    setting(MIN_SLICE_ROWS_SETTING, 20)
    timeline = Timeline(
        spark.range(100_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    df = timeline.running_sum(
        timeline.neighbours(before=F.lag("id")), "position", F.lit(1)
    )
    assert (
        df.filter("position = id + 1 AND before <=> nullif(id - 1, -1)").count()
        == 100_000
    )


def test_heavily_duplicated_rows_are_linked_and_spread_across_partitions(
    spark, setting
):
    setting(MIN_SLICE_ROWS_SETTING, 10_000)
    input_df = spark.range(800_002).selectExpr(
        "'u' AS user_id",
        "TIMESTAMP_NTZ '2021-05-01' AS created_at",
        "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'z' ELSE 'm' END AS id",
    )
    sequence_df = event_sequence(input_df).withColumn("task", F.spark_partition_id())
    grouped_links = sequence_df.groupBy(
        "event_previous_id", "event_id", "event_next_id"
    )
    assert collect_rows(
        grouped_links.agg(F.count("*"), F.count_distinct("task") > 1)
    ) == sort_rows(
        [
            (None, "a", "m", 1, False),
            ("a", "m", "m", 1, False),
            ("m", "m", "m", 799_998, True),
            ("m", "m", "z", 1, False),
            ("m", "z", None, 1, False),
        ]
    )


def test_sequence_breaks_ties_by_id_and_sorts_null_timestamps_last(spark):
    input_df = events(
        spark,
        event("undated", None),
        event("b", at()),
        event("a", at()),
        event("early", at(-1)),
        event("anonymous", at(), user_id=None),
        event("alone", at(), user_id=""),
    )
    assert collect_rows(event_sequence(input_df)) == [
        ("a", "u", "early", "b"),
        ("alone", "", None, None),
        ("b", "u", "a", "undated"),
        ("early", "u", None, "a"),
        ("undated", "u", "b", None),
    ]
