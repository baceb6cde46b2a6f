"""Audience metrics: daily rollups, active users, cohort retention and user profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.aggregates import latest_value
from daybook.functions.text import normalise_email, null_if_empty
from daybook.operators.calendar import build_date_spine_from, with_day
from daybook.operators.frames import join_null_safe

# Trailing window sizes for `rolling_active_users`, in days.
_ACTIVITY_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def build_daily_rollup(events: DataFrame) -> DataFrame:
    """Count rows, distinct events and distinct users by day, source and type, with exact subtotals."""
    dated_events = events.filter("created_at IS NOT NULL").withColumn(
        "event_date", F.col("created_at").cast("date")
    )
    group_keys = ["event_date", "event_source", "event_type"]
    level = F.expr(
        "array('type', 'source', 'day', 'all')[bit_count(grouping_id())] AS level"
    )
    # Pre-aggregate each distinct count separately, since two in one rollup would expand every row 12x.
    event_counts = (
        dated_events.groupBy(*group_keys, "id")
        .count()
        .rollup(*group_keys)
        .agg(
            level,
            F.sum("count").alias("row_count"),
            F.count_distinct("id").alias("event_count"),
        )
    )
    user_counts = (
        dated_events.select(*group_keys, "user_id")
        .distinct()
        .rollup(*group_keys)
        .agg(level, F.count_distinct("user_id").alias("user_count"))
    )
    return join_null_safe(
        event_counts, user_counts, ["level", *group_keys], "inner"
    ).selectExpr("level", "* EXCEPT (level)")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact daily counts of new users and of users active in the trailing 1, 7 and 28 days.

    On any date, a user is counted via their most recent active day, so each active day covers the
    interval until their next one. These intervals are aggregated before being exploded into dates.
    """
    max_window_days = max(_ACTIVITY_WINDOWS.values())
    user_days = with_day(events).select("user_id", "day").dropna()
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = user_days.distinct().select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("stands_for"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = intervals.groupBy(intervals.columns).count()
    exploded = interval_counts.withColumn(
        "age", F.expr("explode(sequence(0, stands_for - 1))")
    )
    daily_counts = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        *(
            F.expr(f"sum(IF(age < {days}, count, 0)) AS {name}")
            for name, days in _ACTIVITY_WINDOWS.items()
        ),
        F.expr("sum(IF(age = 0 AND is_first, count, 0)) AS new_users"),
    )
    return build_date_spine_from(user_days).join(daily_counts, "day", "left").fillna(0)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, from its first week on. Weeks start on Monday."""
    user_weeks = (
        with_day(events).selectExpr("user_id", "trunc(day, 'week') AS week").dropna()
    )
    cohort_activity = user_weeks.distinct().selectExpr(
        "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
    )
    active_counts = cohort_activity.groupBy("cohort_week", "week").count()
    # Only one row per (cohort_week, week) remains, so the unpartitioned window is cheap.
    cohorts = active_counts.selectExpr("*", "max(week) OVER () AS last_week").filter(
        "week = cohort_week"
    )
    cohort_spine = cohorts.selectExpr(
        "cohort_week",
        "count AS cohort_size",
        "explode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS week",
    )
    return cohort_spine.join(active_counts, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) DIV 7) AS week_number",
        "cohort_size",
        "zeroifnull(count) AS active_users",
        "active_users / cohort_size AS retention",
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Build one profile per user from app and web events: activity, device count, latest email and platform."""
    user_events = with_day(events).filter("user_id IS NOT NULL")
    # String-valued aggregates require a sort, so reduce the row count with a hash aggregate first.
    daily_usage = user_events.groupBy(
        "user_id", "day", "device_id", "user_email", "platform", "event_source"
    ).agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("created_at")
    )
    profiles = daily_usage.groupBy("user_id").agg(
        F.min("first_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.size(F.collect_set("day")).cast("bigint").alias("active_days"),
        F.count_distinct(null_if_empty("device_id")).alias("device_count"),
        latest_value(normalise_email("user_email")).alias("latest_email"),
        latest_value(null_if_empty("platform")).alias("latest_platform"),
        F.sort_array(F.collect_set("event_source")).alias("sources"),
    )
    event_counts = user_events.groupBy("user_id").agg(
        F.count_distinct("id").alias("event_count")
    )
    leading_columns = ("user_id", "first_seen", "last_seen", "event_count")
    return profiles.join(event_counts, "user_id").selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )
