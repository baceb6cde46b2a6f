"""Data quality reports for the event table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rows import null_safe_in
from daybook.operators.calendar import (
    build_date_spine,
    build_date_spine_from,
    fill_missing_days,
    with_day,
)
from daybook.operators.frames import unpivot_as_text
from daybook.operators.versions import find_rows_with_duplicate_ids
from daybook.schemas import EVENT_COLUMNS, TEXT_COLUMNS

_DAY_AND_SOURCE = ["day", "event_source"]


def duplicate_ids(events: DataFrame) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates, conflicting versions and repeated loads."""
    return (
        find_rows_with_duplicate_ids(events)
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"count(DISTINCT struct({', '.join(EVENT_COLUMNS)})) AS version_count"
            ),
            F.count_distinct("insert_dtime").alias("load_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def find_order_ties(events: DataFrame) -> DataFrame:
    """Find timestamps at which a user has multiple events, leaving the id as the only tiebreaker."""
    tie_keys = ["user_id", "created_at"]
    return (
        events.dropna(subset=tie_keys)
        .groupBy(*tie_keys, "id")
        .count()
        .groupBy(*tie_keys)
        .agg(
            F.count("*").alias("id_count"),
            F.sum("count").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("id_count > 1")
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Profile each event column per source: null, exact distinct and empty string counts, and max byte length."""
    unpivoted = unpivot_as_text(events, ["event_source"], EVENT_COLUMNS)
    is_text = null_safe_in("column_name", TEXT_COLUMNS)
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("event_source", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                f"IF({is_text}, sum(IF(value = '', count, 0)), NULL) AS empty_count"
            ),
            F.expr(
                f"IF({is_text}, bigint(max(octet_length(value))), NULL) AS max_bytes"
            ),
        )
    )


def coverage_calendar(events: DataFrame, first: date, last: date) -> DataFrame:
    """Report whether data is missing, loaded or duplicated per source and day, from `first` through `last`."""
    date_spine = build_date_spine(events.sparkSession, first, last)
    load_stats = (
        with_day(events)
        .filter(F.col("day").between(first, last))
        .groupBy(_DAY_AND_SOURCE)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count(*) - count(DISTINCT id) AS repeated_rows"),
            F.count_distinct("insert_dtime").alias("load_count"),
            F.max("insert_dtime").alias("last_loaded_at"),
        )
    )
    return fill_missing_days(date_spine, load_stats).withColumn(
        "missing", F.expr("row_count = 0")
    )


def detect_volume_anomalies(
    events: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Compare each source's daily row count with the median of the previous seven days."""
    events_with_day = with_day(events)
    daily_counts = events_with_day.groupBy(_DAY_AND_SOURCE).agg(
        F.count("*").alias("row_count")
    )
    trailing_window = (
        Window.partitionBy("event_source").orderBy("day").rowsBetween(-7, -1)
    )
    trailing_counts = fill_missing_days(
        build_date_spine_from(events_with_day), daily_counts
    ).withColumn(
        "week", F.sort_array(F.collect_list("row_count").over(trailing_window))
    )
    return trailing_counts.filter("size(week) = 7").selectExpr(
        "* EXCEPT (week)",
        "week[3] AS baseline",
        f"""CASE WHEN row_count < {min_ratio} * baseline THEN 'low'
                 WHEN row_count > {max_ratio} * baseline THEN 'high'
                 ELSE 'normal' END AS verdict""",
    )
