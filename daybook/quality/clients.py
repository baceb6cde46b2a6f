"""Reports on client events not generated by a user, such as double fires and bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.filters import HAS_DEVICE_AND_TIME
from daybook.functions.times import is_within, micros_between
from daybook.operators.timeline import Timeline


def find_double_fires(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find events that repeat a device's previous matching action within `max_gap`, with a different id."""
    action_keys = ["device_id", "event_type", "ep_screen", "meta_page_path"]
    timeline = Timeline(
        events.filter(f"{HAS_DEVICE_AND_TIME} AND event_type IS NOT NULL"),
        action_keys,
        ["created_at", "id"],
    )
    with_previous = timeline.neighbours(
        previous_id=F.lag("id"), previous_at=F.lag("created_at")
    )
    double_fires = with_previous.filter("previous_id != id").filter(
        is_within("previous_at", "created_at", max_gap)
    )
    gap = micros_between("previous_at", "created_at").alias("gap_micros")
    return double_fires.select(*action_keys, "created_at", "id", "previous_id", gap)


def compute_peak_rates(
    events: DataFrame, window_duration: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return each device's peak event count in a sliding window, when it was first reached, and its total count.

    Each event contributes +1 on entering the window and -1 on leaving it. This makes the sliding
    count a running sum, which `Timeline` can partition, unlike a range window.
    """
    with_expiry = events.filter(HAS_DEVICE_AND_TIME).withColumn(
        "expires_at", F.col("created_at") + F.lit(window_duration)
    )
    deltas = with_expiry.selectExpr(
        "device_id", "id", "stack(2, created_at, 1, expires_at, -1) AS (time, change)"
    )
    timeline = Timeline(deltas, ["device_id"], ["time", "change", "id"])
    window_counts = timeline.running_sum(
        timeline.distinct_rows(), "in_span", F.col("change")
    ).filter("change = 1")
    peaks = window_counts.groupBy("device_id").agg(
        F.expr("min(struct(-in_span AS rank, time)) AS peak"),
        F.count("*").alias("event_count"),
    )
    return peaks.selectExpr(
        "device_id", "-peak.rank AS peak_count", "peak.time AS peak_at", "event_count"
    )
