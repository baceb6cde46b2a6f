"""Streaming counts over the sources. State is one row per group, so no watermark is needed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.times import floor_time, is_within
from daybook.operators.conform import EVENT_SOURCE, MALFORMED_RULES, PAYLOAD
from daybook.operators.frames import with_json_document
from daybook.sources.records import with_event_time
from daybook.sources.warehouse import Warehouse
from daybook.streaming.sinks import (
    AVAILABLE_NOW,
    AppendSink,
    MergeSink,
    StreamJob,
    Trigger,
    partition_by_day,
    for_each_batch,
)

# Conditions under which `watch_quality` counts a record as invalid.
_VALIDATION_RULES = {
    "null_id": "id IS NULL",
    "bad_time": "event_time IS NULL",
    "bad_json": MALFORMED_RULES["bad_json"],
}


def count_hourly(
    warehouse: Warehouse,
    records: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    max_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Maintain event counts per hour, source and type in `hourly_counts`.

    Records with no parseable event time, or stored more than `max_delay` after it, are routed to
    `uncounted_records`. Unlike a watermark, this rule does not depend on arrival order.
    """
    timestamped_df = with_event_time(records)
    is_on_time = is_within("event_time", "stored_at", max_delay)
    group_keys = ["hour_start", "event_source", "event_type"]
    on_time_df = timestamped_df.filter(is_on_time).withColumns(
        {
            "hour_start": floor_time("event_time", timedelta(hours=1)),
            "event_source": F.expr(EVENT_SOURCE),
        }
    )
    counts = on_time_df.groupBy(group_keys).agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(user_id IS NULL) AS anonymous_count"),
    )
    rejected_df = timestamped_df.filter(~is_on_time).selectExpr(
        *schemas.RECORD_SCHEMA,
        "IF(event_time IS NULL, 'bad_time', 'too_late') AS reason",
    )
    counts_sink = MergeSink(
        warehouse,
        "hourly_counts",
        dict(counts.dtypes),
        group_keys,
        partition_by_day("hour_start"),
    )
    rejected_sink = AppendSink(warehouse, "uncounted_records", dict(rejected_df.dtypes))

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_sink.write(lambda _: batch_df.withColumn("stays", F.lit(True)), batch_id)

    queries = [
        for_each_batch(
            warehouse,
            "count_hourly",
            counts,
            upsert_counts,
            trigger,
            output_mode="update",
        ),
        for_each_batch(
            warehouse, "keep_uncounted", rejected_df, rejected_sink.write, trigger
        ),
    ]
    return StreamJob(counts_sink.table, queries)


def watch_quality(
    warehouse: Warehouse,
    records: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    alert_percent: int = 2,
) -> StreamJob:
    """Maintain invalid record counts and an `alert` flag per source and arrival date in `source_quality`."""
    parsed_df = with_json_document(with_event_time(records), PAYLOAD)
    is_invalid = " OR ".join(
        f"({condition})" for condition in _VALIDATION_RULES.values()
    )
    counts = parsed_df.groupBy(
        "source_table", F.col("stored_at").cast("date").alias("stored_day")
    ).agg(
        F.expr("count(*) AS record_count"),
        *(
            F.expr(f"count_if({condition}) AS {rule_name}_count")
            for rule_name, condition in _VALIDATION_RULES.items()
        ),
        F.expr(f"count_if({is_invalid}) AS broken_count"),
    )
    metrics_df = counts.withColumn(
        "alert", F.expr(f"broken_count * 100 > record_count * {alert_percent}")
    )
    table = warehouse.table("source_quality", dict(metrics_df.dtypes))
    query = for_each_batch(
        warehouse,
        "watch_quality",
        metrics_df,
        lambda batch_df, _: table.replace(batch_df),
        trigger,
        output_mode="complete",
    )
    return StreamJob(table, [query])
