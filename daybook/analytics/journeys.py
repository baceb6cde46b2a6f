"""User journey analysis across app and web: event sequences, transitions, paths and funnels."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import MICROS_PER_SECOND, is_within, micros_between
from daybook.operators.spans import SESSION_GAP
from daybook.operators.timeline import Timeline
from daybook.session import materialize

# Unique key of a journey step: the user id, followed by the sort columns in order.
STEP_COLUMNS = ["user_id", "created_at", "id", "event_type"]


def build_user_timeline(events: DataFrame) -> Timeline:
    """Build an ordered, deduplicated timeline per user, excluding events with a null in `STEP_COLUMNS`."""
    return Timeline(
        events.filter(" AND ".join(f"{name} IS NOT NULL" for name in STEP_COLUMNS)),
        STEP_COLUMNS[:1],
        STEP_COLUMNS[1:],
    )


def enriched_sequence(events: DataFrame) -> DataFrame:
    """Return each step with its position in the user's timeline and the previous and next types and time gaps."""
    timeline = build_user_timeline(events)
    return timeline.running_sum(
        _with_neighbours(timeline), "position", F.lit(1)
    ).select(
        *STEP_COLUMNS,
        "position",
        "previous_type",
        "next_type",
        "micros_since_previous",
        "micros_to_next",
    )


def get_steps_with_neighbours(events: DataFrame) -> DataFrame:
    """Return the `enriched_sequence` rows without `position`, adding `previous_at` and `next_at`."""
    return _with_neighbours(build_user_timeline(events))


def get_step_pairs(events: DataFrame) -> DataFrame:
    """Return the steps that have a next step for the same user."""
    return get_steps_with_neighbours(events).filter("next_type IS NOT NULL")


def type_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct users, share and mean time gap for each event type transition."""
    transitions = get_step_pairs(events).withColumnsRenamed(
        {"event_type": "from_type", "next_type": "to_type"}
    )
    transition_stats = transitions.groupBy("from_type", "to_type").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("user_id").alias("user_count"),
        (F.avg("micros_to_next") / MICROS_PER_SECOND).alias("mean_gap_seconds"),
    )
    return transition_stats.selectExpr(
        "* EXCEPT (mean_gap_seconds)",
        "pair_count / sum(pair_count) OVER (PARTITION BY from_type) AS share",
        "mean_gap_seconds",
    )


def top_paths(
    events: DataFrame,
    length: int = 4,
    top_n: int = 100,
    max_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return the `top_n` most frequent paths of `length` consecutive event types with no gap over `max_gap`."""
    positions = range(1, length + 1)
    type_columns = [f"type_{position}" for position in positions]
    paths = build_user_timeline(events).neighbours(
        reach=length - 1,
        **{
            f"type_{position}": F.lead("event_type", position - 1)
            for position in positions
        },
        **{
            f"time_{position}": F.lead("created_at", position - 1)
            for position in positions
        },
    )
    for position in positions[1:]:
        paths = paths.filter(
            is_within(f"time_{position - 1}", f"time_{position}", max_gap)
        )
    path_counts = paths.groupBy(type_columns).agg(
        F.count("*").alias("occurrence_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    sort_keys = [F.desc("occurrence_count"), *type_columns]
    path_rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("path_rank")
    return path_counts.orderBy(*sort_keys).limit(top_n).select(path_rank, "*")


def source_handoffs(
    events: DataFrame, limit: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return events where a user switches between web and app within `limit` of their previous event."""
    columns = ["user_id", "created_at", "id", "event_source"]
    event_pairs = Timeline(
        events.dropna(subset=columns), columns[:1], columns[1:]
    ).neighbours(
        from_event_id=F.lag("id"),
        from_source=F.lag("event_source"),
        left_at=F.lag("created_at"),
    )
    handoffs = event_pairs.filter("from_source != event_source").filter(
        is_within("left_at", "created_at", limit)
    )
    return handoffs.withColumn(
        "gap_micros", micros_between("left_at", "created_at")
    ).selectExpr(
        "user_id",
        "created_at AS switched_at",
        "id AS to_event_id",
        "event_source AS to_source",
        "from_event_id",
        "from_source",
        "gap_micros",
    )


def funnel(
    events: DataFrame, step_types: Sequence[str], limit: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count the users who reach each of `step_types` in strict order, within `limit` of the first step.

    The conversion window starts at the user's earliest event of the first type and never resets.
    """
    valid_events = events.select("user_id", "created_at", "event_type").dropna()
    reached_users, step_summaries = None, []
    for step_number, event_type in enumerate(step_types, start=1):
        step_events = valid_events.filter(F.col("event_type") == event_type)
        if reached_users is None:
            step_events = step_events.withColumn("started_at", F.col("created_at"))
        else:
            is_in_window = (F.col("created_at") > F.col("reached_at")) & is_within(
                "started_at", "created_at", limit
            )
            step_events = step_events.join(reached_users, "user_id").filter(
                is_in_window
            )
        earliest_times = F.min("started_at").alias("started_at"), F.min(
            "created_at"
        ).alias("reached_at")
        reached_users = materialize(step_events.groupBy("user_id").agg(*earliest_times))
        step_summaries.append(
            reached_users.select(
                F.lit(step_number).alias("step_number"),
                F.lit(event_type).alias("event_type"),
                F.count("*").alias("user_count"),
                (
                    F.avg(micros_between("started_at", "reached_at"))
                    / MICROS_PER_SECOND
                ).alias("mean_seconds_from_start"),
            )
        )
    return reduce(DataFrame.union, step_summaries)


def _with_neighbours(timeline: Timeline) -> DataFrame:
    steps = timeline.neighbours(
        previous_type=F.lag("event_type"),
        previous_at=F.lag("created_at"),
        next_type=F.lead("event_type"),
        next_at=F.lead("created_at"),
    )
    return steps.withColumns(
        {
            "micros_since_previous": micros_between("previous_at", "created_at"),
            "micros_to_next": micros_between("created_at", "next_at"),
        }
    )
