"""Maintain per-user event sequences, sessions and abandoned checkouts from out-of-order events.

Lateness is unbounded, so a user's history cannot be evicted from Spark's state store, and a very
active user's history would not fit in one state value. The stored tables serve as the state instead,
and each micro-batch recomputes only the range it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.attribution import abandoned_checkouts
from daybook.functions.filters import HAS_USER_AND_TIME
from daybook.functions.rows import null_safe_in, nulls_last_sort_key
from daybook.functions.times import shift_day
from daybook.operators.calendar import collect_distinct_dates, with_day
from daybook.operators.frames import (
    collect_partition_values,
    join_null_safe,
    join_skewed_lookup,
)
from daybook.operators.spans import SESSION_GAP, build_event_spans, merge_spans
from daybook.operators.timeline import Timeline
from daybook.session import MaterializeFn, scratch_tables
from daybook.sources.table import Table
from daybook.sources.warehouse import EVENT_DATE_COLUMN, Warehouse
from daybook.streaming.sinks import (
    AVAILABLE_NOW,
    AppendSink,
    DeduplicatingSink,
    MergeSink,
    StreamJob,
    Trigger,
    partition_by_bucket,
    partition_by_day,
    for_each_batch,
)

_SEQUENCE_KEY_COLUMNS = ["user_id", "created_at", "event_id"]


def keep_sequence(
    warehouse: Warehouse,
    events: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    buckets: int = 16,
) -> StreamJob:
    """Maintain `live_sequence`, which links each of a user's distinct events to the previous and next one.

    A small index of active days, hashed by user into `buckets`, identifies the partitions that hold adjacent events.
    """
    user_events = events.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "created_at", "id AS event_id"
    )
    columns = {
        **dict(user_events.dtypes),
        "event_previous_id": "STRING",
        "event_next_id": "STRING",
    }
    sink = MergeSink(
        warehouse,
        "live_sequence",
        columns,
        _SEQUENCE_KEY_COLUMNS,
        partition_by_day("created_at"),
    )
    user_partitioning = partition_by_bucket(
        warehouse, "live_sequence_days", "user_id", buckets
    )
    active_days = user_partitioning.table(
        warehouse, "live_sequence_days", {"user_id": "STRING", "day": "DATE"}
    )

    def plan_changes(
        table: Table, batch_df: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        batch_days = materialize(with_day(batch_df).select("user_id", "day").distinct())
        adjacent_days = materialize(
            _find_adjacent_rows(
                active_days.read_beside(batch_days).drop("bucket"), batch_days, ["day"]
            )
        )
        active_days.append(batch_days.subtract(adjacent_days))
        existing_df = table.read(
            day=collect_partition_values(adjacent_days, "day")
        ).drop("day")
        return _relink_events(
            materialize(
                _find_adjacent_rows(existing_df, batch_df, _SEQUENCE_KEY_COLUMNS[1:])
            ),
            batch_df,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            sink.write(
                lambda table: plan_changes(table, batch_df, materialize), batch_id
            )

    return StreamJob(
        sink.table,
        [
            for_each_batch(
                warehouse, "keep_sequence", user_events, process_batch, trigger
            )
        ],
    )


def keep_sessions(
    warehouse: Warehouse,
    events: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Maintain each user's sessions in `live_sessions`, merging sessions that a late event connects.

    Sessions are partitioned by start date. A small index of the dates each partition's sessions cover,
    padded by `gap`, identifies the partitions a batch can affect regardless of session length.
    """
    valid_events = events.select("user_id", "created_at", "id").dropna()
    dedup_sink = DeduplicatingSink(
        warehouse, "session_events", dict(valid_events.dtypes)
    )
    columns = {
        "user_id": "STRING",
        "started_at": "TIMESTAMP_NTZ",
        "ended_at": "TIMESTAMP_NTZ",
        "event_count": "BIGINT",
    }
    sink = MergeSink(
        warehouse,
        "live_sessions",
        columns,
        ["user_id", "started_at"],
        partition_by_day("started_at"),
    )
    coverage_index = warehouse.table(
        "live_sessions_reach", {"day": "DATE", "reached_day": "DATE"}
    )
    covered_days = F.sequence(
        (F.col("started_at") - F.lit(gap)).cast("date"),
        (F.col("ended_at") + F.lit(gap)).cast("date"),
    )

    def plan_changes(table: Table, new_events: DataFrame) -> DataFrame:
        batch_days = with_day(new_events).selectExpr("day AS reached_day").distinct()
        affected_days = collect_partition_values(
            coverage_index.read().join(batch_days, "reached_day"), "day"
        )
        return _merge_sessions(
            table.read(day=affected_days).drop("day"), new_events, gap
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = dedup_sink.write(batch_df, batch_id)
        rewritten_df = sink.write(
            lambda table: plan_changes(table, new_events), batch_id
        )
        coverage_index.append(
            rewritten_df.select(
                "day", F.explode(covered_days).alias("reached_day")
            ).subtract(coverage_index.read())
        )

    return StreamJob(
        sink.table,
        [
            for_each_batch(
                warehouse, "keep_sessions", valid_events, process_batch, trigger
            )
        ],
    )


def keep_abandoned_checkouts(
    warehouse: Warehouse, events: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Track checkouts not completed within an hour in `abandoned_checkouts`; late-arriving purchases retract them."""
    checkout_events = events.filter(
        f"{HAS_USER_AND_TIME} AND event_type IN ('checkout_start', 'purchase')"
    )
    checkout_events = checkout_events.select(
        "user_id", "created_at", "id", "event_type"
    )
    event_log = AppendSink(
        warehouse,
        "checkout_steps",
        dict(checkout_events.dtypes),
        day="event_date",
        derived=EVENT_DATE_COLUMN,
    )
    columns = {
        **dict(checkout_events.drop("event_type").dtypes),
        "deadline": "TIMESTAMP_NTZ",
        "event_date": "DATE",
    }
    table = warehouse.table(
        "abandoned_checkouts",
        columns,
        partition_by=("event_date",),
        derived=EVENT_DATE_COLUMN,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.write(batch_df, batch_id)
        # A purchase just after midnight can complete a checkout from the previous day.
        batch_days = collect_distinct_dates(with_day(batch_df))
        affected_days = batch_days | {shift_day(day, -1) for day in batch_days}
        logged_events = event_log.table.read(
            event_date=affected_days | {shift_day(day, 1) for day in affected_days}
        )
        abandoned_df = abandoned_checkouts(logged_events).filter(
            null_safe_in("CAST(created_at AS DATE)", affected_days)
        )
        table.replace(abandoned_df, event_date=affected_days)

    return StreamJob(
        table,
        [
            for_each_batch(
                warehouse,
                "keep_abandoned_checkouts",
                checkout_events,
                process_batch,
                trigger,
            )
        ],
    )


def _find_adjacent_rows(
    existing_df: DataFrame, batch_df: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return each user's existing rows within the batch's `order_by` range, plus the nearest row on each side."""
    sort_key = nulls_last_sort_key(order_by)
    batch_bounds = batch_df.groupBy("user_id").agg(
        F.expr(f"min({sort_key}) AS first"), F.expr(f"max({sort_key}) AS last")
    )
    history_df = join_skewed_lookup(
        existing_df.selectExpr("user_id", f"{sort_key} AS place", "struct(*) AS row"),
        batch_bounds,
        ["user_id"],
    )
    nearest_df = history_df.groupBy("user_id").agg(
        F.expr("max_by(row, place) FILTER (WHERE place < first) AS before"),
        F.expr("min_by(row, place) FILTER (WHERE place > last) AS after"),
    )
    in_range_df = history_df.filter("place >= first AND place <= last").select("row.*")
    return in_range_df.unionByName(
        nearest_df.selectExpr("inline(array_compact(array(before, after)))")
    )


def _relink_events(adjacent_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return events with new or changed links. Existing events at the range boundaries keep their outward link."""
    timeline = Timeline(
        adjacent_df.select(_SEQUENCE_KEY_COLUMNS).unionByName(batch_df),
        _SEQUENCE_KEY_COLUMNS[:1],
        _SEQUENCE_KEY_COLUMNS[1:],
    )
    new_links = timeline.neighbours(
        id_before=F.lag("event_id"), id_after=F.lead("event_id")
    )
    old_links = adjacent_df.selectExpr(
        *_SEQUENCE_KEY_COLUMNS, "struct(event_previous_id, event_next_id) AS old"
    )
    comparison_df = join_null_safe(
        new_links, old_links, _SEQUENCE_KEY_COLUMNS, "left"
    ).selectExpr(
        *_SEQUENCE_KEY_COLUMNS,
        "old",
        """struct(nvl(id_before, old.event_previous_id) AS event_previous_id,
                  nvl(id_after, old.event_next_id) AS event_next_id) AS new""",
    )
    return comparison_df.filter("NOT new <=> old").selectExpr(
        *_SEQUENCE_KEY_COLUMNS, "new.*", "true AS stays"
    )


def _merge_sessions(
    existing_df: DataFrame, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return deletes for sessions within `gap` of each user's batch time range, and upserts for their replacements."""
    batch_bounds = batch_df.groupBy("user_id").agg(
        (F.min("created_at") - F.lit(gap)).alias("earliest"),
        (F.max("created_at") + F.lit(gap)).alias("latest"),
    )
    overlapping_df = existing_df.join(batch_bounds, "user_id").filter(
        "ended_at >= earliest AND started_at <= latest"
    )
    old_sessions = overlapping_df.select(existing_df.columns)
    merged_sessions = merge_spans(
        build_event_spans(batch_df, "user_id", gap).unionByName(old_sessions),
        "user_id",
        gap,
    )
    return merged_sessions.selectExpr(
        *existing_df.columns, "true AS stays"
    ).unionByName(old_sessions.withColumn("stays", F.lit(False)))
