"""Session analytics for inactivity-based user sessions and app-reported sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.journeys import STEP_COLUMNS
from daybook.functions.aggregates import earliest_value, latest_value
from daybook.functions.filters import HAS_APP_SESSION_AND_TIME
from daybook.functions.text import null_if_empty
from daybook.functions.times import micros_between
from daybook.operators.quantiles import compute_exact_distribution
from daybook.operators.spans import SESSION_GAP, build_event_spans, merge_spans
from daybook.operators.timeline import Timeline


def user_sessions(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session across app and web, splitting on inactivity longer than `max_gap`."""
    steps = (
        events.select(STEP_COLUMNS)
        .dropna()
        .distinct()
        .withColumn("step", F.struct(STEP_COLUMNS[1:]))
    )
    spans = build_event_spans(
        steps,
        "user_id",
        max_gap,
        F.min("step").alias("first"),
        F.max("step").alias("last"),
    )
    sessions = merge_spans(
        spans,
        "user_id",
        max_gap,
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return sessions.selectExpr(
        "* EXCEPT (first, last)",
        "first.id AS first_event_id",
        "last.id AS last_event_id",
        "first.event_type AS first_type",
        "last.event_type AS last_type",
    )


def app_sessions(events: DataFrame) -> DataFrame:
    """Summarise each app session: user, time range, event count, screens and whether it resumed from background."""
    return (
        events.filter(HAS_APP_SESSION_AND_TIME)
        .groupBy("ep_session_id")
        .agg(
            earliest_value(null_if_empty("user_id")).alias("user_id"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count_distinct("id").alias("event_count"),
            F.count_distinct("ep_screen").alias("screen_count"),
            earliest_value(F.col("ep_screen")).alias("entry_screen"),
            latest_value(F.col("ep_screen")).alias("exit_screen"),
            F.expr("bool_or(ep_from_background IS TRUE) AS from_background"),
        )
    )


def dwell_times(events: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 dwell time (time to the session's next event) per app screen."""
    timeline = Timeline(
        events.filter(HAS_APP_SESSION_AND_TIME),
        ["ep_session_id"],
        ["created_at", "id", "ep_screen"],
    )
    durations = timeline.neighbours(next_at=F.lead("created_at")).select(
        "ep_screen", micros_between("created_at", "next_at").alias("micros")
    )
    dwell_stats = compute_exact_distribution(
        durations.dropna(),
        "ep_screen",
        "micros",
        {"median_micros": 50, "p90_micros": 90},
    )
    return dwell_stats.withColumnsRenamed(
        {"count": "dwell_count", "mean": "mean_micros"}
    )


def question_dropoff(events: DataFrame, goal: str = "quote_view") -> DataFrame:
    """Count app sessions that answered each form question, and those that stopped there with no later `goal`."""
    is_goal = F.col("event_type") == goal
    form_events = events.filter(HAS_APP_SESSION_AND_TIME).filter(
        is_goal | F.col("ep_questiontype").isNotNull()
    )
    per_question = form_events.groupBy("ep_session_id", "ep_questiontype").agg(
        F.max("created_at").alias("last_at"),
        F.max(F.when(is_goal, F.col("created_at"))).alias("goal_at"),
    )
    per_session = per_question.groupBy("ep_session_id").agg(
        F.expr(
            "max(struct(last_at, ep_questiontype)) FILTER (WHERE ep_questiontype IS NOT NULL) AS answer"
        ),
        F.max("goal_at").alias("goal_at"),
    )
    dropoffs = per_session.filter("goal_at IS NULL OR goal_at <= answer.last_at")
    outcomes = per_question.selectExpr(
        "ep_questiontype", "false AS is_drop"
    ).unionByName(dropoffs.selectExpr("answer.ep_questiontype", "true AS is_drop"))
    question_counts = (
        outcomes.dropna()
        .groupBy("ep_questiontype")
        .agg(
            F.expr("count_if(NOT is_drop) AS session_count"),
            F.expr("count_if(is_drop) AS dropped_count"),
        )
    )
    return question_counts.withColumn(
        "drop_rate", F.expr("dropped_count / session_count")
    )
