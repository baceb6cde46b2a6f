"""Forecast each source's daily volume as a weekly trend times a weekday factor.

Both are fitted to medians, so a day with missing data, duplicates or a spike does not skew the
forecast that later loads are validated against.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import literal
from daybook.operators.calendar import build_date_spine, fill_missing_days, with_day
from daybook.session import materialize


def forecast_week(events: DataFrame, first: date, history_weeks: int = 8) -> DataFrame:
    """Return forecast and actual distinct event counts for the seven days from `first`, fitting on earlier days."""
    history_start = first - timedelta(weeks=history_weeks)
    forecast_end = first + timedelta(days=6)
    daily_counts = (
        with_day(events)
        .filter(F.col("day").between(history_start, forecast_end))
        .groupBy("day", "event_source")
        .agg(F.count_distinct("id").alias("volume"))
    )
    # Week 0 is the forecast week; historical weeks are negative.
    volumes = materialize(
        fill_missing_days(
            build_date_spine(events.sparkSession, history_start, forecast_end),
            daily_counts,
        )
    ).selectExpr(
        "*",
        "weekday(day) AS weekday",
        f"floor(datediff(day, {literal(first)}) / 7) AS week",
    )
    # Exclude days before a source's first event, since their zero counts are not real observations.
    has_started = F.expr(
        "sum(volume) OVER (PARTITION BY event_source ORDER BY day) > 0"
    )
    history = (
        volumes.filter("week < 0").withColumn("started", has_started).filter("started")
    )

    relative_volume = F.expr(
        "try_divide(volume, percentile(volume, 0.5) OVER (PARTITION BY event_source, week))"
    )
    weekday_factors = (
        history.withColumn("relative", relative_volume)
        .groupBy("event_source", "weekday")
        .agg(F.median("relative").alias("factor"))
    )
    weekly_levels = (
        history.join(weekday_factors, ["event_source", "weekday"])
        .groupBy("event_source", "week")
        .agg(F.expr("median(try_divide(volume, factor)) AS level"))
    )
    trend = weekly_levels.groupBy("event_source").agg(
        F.expr("nvl(regr_intercept(level, week), avg(level)) AS level")
    )
    return (
        volumes.filter("week = 0")
        .join(weekday_factors, ["event_source", "weekday"], "left")
        .join(trend, "event_source", "left")
        .selectExpr(
            "day",
            "event_source",
            "volume AS actual_count",
            "round(greatest(level * nvl(factor, 1), 0), 3) AS forecast_count",
        )
    )
