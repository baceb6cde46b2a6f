"""Sessionization by merging time spans, which avoids sorting individual events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import floor_time, is_within

# Maximum inactivity gap within a session or visit.
SESSION_GAP = timedelta(minutes=30)


def build_event_spans(
    events: DataFrame, key: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Build one span (started_at, ended_at, event_count) per key and tumbling window of length `gap`.

    Events in the same window are at most `gap` apart, so they always share a session. The number
    of rows per key is therefore bounded by the time range, regardless of its event count.
    """
    return (
        events.groupBy(key, floor_time("created_at", gap).alias("interval"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("event_count"),
            *aggs,
        )
        .drop("interval")
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta, *aggs: Column) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, numbering them by `session_number`."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~is_within("reached", "started_at", gap)
    numbered = spans.withColumn("reached", max_previous_end).withColumn(
        "session_number", F.count_if(is_session_start).over(window)
    )
    return numbered.groupBy(key, "session_number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        *aggs,
    )
