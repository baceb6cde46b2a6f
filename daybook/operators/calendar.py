"""Date spine helpers, so that reports include days with no rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.rows import literal
from daybook.schemas import EVENT_SOURCES


def with_day(events: DataFrame) -> DataFrame:
    """Add `day`, the date of `created_at`.

    Uses the event table's partition column when present, so filters on `day` can prune partitions.
    """
    day_sql = (
        "event_date" if "event_date" in events.columns else "CAST(created_at AS DATE)"
    )
    return events.selectExpr("*", f"{day_sql} AS day")


def collect_distinct_dates(df: DataFrame, column: str = "day") -> set[date | None]:
    """Collect a column's distinct dates to the driver. The result is bounded by the number of calendar days."""
    return {day for (day,) in df.select(column).distinct().collect()}


def build_date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per `day` from `first` to `last`, inclusive."""
    return spark.sql(
        f"SELECT explode(sequence({literal(first)}, {literal(last)})) AS day"
    )


def build_date_spine_from(df: DataFrame) -> DataFrame:
    """Return one row per `day` from the earliest to the latest in `df`, inclusive."""
    return df.selectExpr("sequence(min(day), max(day)) AS days").selectExpr(
        "explode(days) AS day"
    )


def fill_missing_days(date_spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Return counts for every day in `date_spine` and both event sources, filling missing counts with 0."""
    grid = date_spine.withColumn("event_source", F.explode(F.lit(list(EVENT_SOURCES))))
    return grid.join(counts, ["day", "event_source"], "left").fillna(0)
