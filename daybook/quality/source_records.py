"""Reports on source records that a load would reject or miss."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daybook.functions.rows import null_safe_in
from daybook.functions.times import is_midnight, micros_between
from daybook.operators.conform import (
    EVENT_SOURCE,
    UNLOADABLE_RULES,
    conform,
    rejected_records,
)
from daybook.sources.records import with_event_time
from daybook.sources.warehouse import Warehouse


def find_unloadable_records(records: DataFrame) -> DataFrame:
    """Return the records that every load would reject, with their original fields and all their `reasons`."""
    return rejected_records(conform(records, UNLOADABLE_RULES))


def count_midnight_losses(records: DataFrame) -> DataFrame:
    """Count the events an extract drops when both time bounds are exclusive, per source and day."""
    at_midnight = is_midnight(F.col("event_time"))
    return _group_by_event_day(records).agg(
        F.count_if(~at_midnight).alias("open_count"),
        F.count("*").alias("closed_count"),
        F.count_if(at_midnight).alias("lost_count"),
    )


def count_late_arrivals(
    records: DataFrame, run_delay: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count, per source and day, the records stored too late for the run `run_delay` after the day ends."""
    day_start = F.col("event_time").cast("date").cast("timestamp_ntz")
    return _group_by_event_day(records).agg(
        F.count("*").alias("record_count"),
        F.count_if(
            F.col("stored_at") > day_start + F.lit(timedelta(days=1) + run_delay)
        ).alias("late_count"),
        F.expr("count_if(stored_at < event_time) AS early_count"),
        F.max(micros_between("event_time", "stored_at")).alias("max_delay_micros"),
    )


def reconcile_load_counts(
    records: DataFrame, warehouse: Warehouse, days: Collection[date]
) -> DataFrame:
    """Reconcile record counts across the stages of a completed load, per day and source.

    A day is `balanced` if all its records were landed (with or without those at midnight), every landed
    record was either quarantined or processed, and the event table count equals the processed count.
    """
    source_records = (
        with_event_time(records)
        .selectExpr("*", "CAST(event_time AS DATE) AS dt")
        .filter(null_safe_in("dt", days))
    )
    stages = {
        "source_records": (source_records, "dt", EVENT_SOURCE),
        "at_midnight": (
            source_records.filter(is_midnight(F.col("event_time"))),
            "dt",
            EVENT_SOURCE,
        ),
        "landed": (warehouse.raw_records.read(dt=days), "dt", EVENT_SOURCE),
        "quarantined": (warehouse.rejected_records.read(dt=days), "dt", EVENT_SOURCE),
        "processed": (warehouse.processed.read(dt=days), "dt", "event_source"),
        "loaded": (
            warehouse.events.read(event_date=days),
            "event_date",
            "event_source",
        ),
    }
    stage_dfs = (
        df.selectExpr(
            f"{date_column} AS day",
            f"{source_expr} AS event_source",
            f"'{stage}' AS stage",
        )
        for stage, (df, date_column, source_expr) in stages.items()
    )
    stage_counts = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("day", "event_source")
        .agg(*(F.expr(f"count_if(stage = '{stage}') AS {stage}") for stage in stages))
    )
    return stage_counts.selectExpr(
        "*",
        """landed IN (source_records, source_records - at_midnight)
           AND landed = quarantined + processed AND processed = loaded AS balanced""",
    )


def _group_by_event_day(records: DataFrame) -> GroupedData:
    timestamped = with_event_time(records).filter("event_time IS NOT NULL")
    return timestamped.groupBy(
        "source_table", F.col("event_time").cast("date").alias("day")
    )
