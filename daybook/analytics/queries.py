"""Analytics queries over a snapshot's event table.

Every function takes a SparkSession and a `Snapshot` directory. Queries that maintain a table write it
to a sandbox warehouse and return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import (
    attribution,
    audience,
    identity,
    journeys,
    navigation,
    patterns,
    sessions,
    sketches,
)
from daybook.sources.snapshot import Snapshot

# Funnel steps from quote request to purchase.
PURCHASE_FUNNEL = ("quote_start", "quote_view", "checkout_start", "purchase")


def enriched_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its position in the user's timeline and the previous and next types and time gaps."""
    return journeys.enriched_sequence(Snapshot(spark, data_dir).events)


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event type transitions with their share and mean time gap."""
    return journeys.type_transitions(Snapshot(spark, data_dir).events)


def top_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent paths of four consecutive event types."""
    return journeys.top_paths(Snapshot(spark, data_dir).events)


def cross_source_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events where a user switches between web and app."""
    return journeys.source_handoffs(Snapshot(spark, data_dir).events)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each step of the quote-to-purchase funnel within a week."""
    return journeys.funnel(Snapshot(spark, data_dir).events, PURCHASE_FUNNEL)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events with a 30-minute inactivity timeout."""
    return sessions.user_sessions(Snapshot(spark, data_dir).events)


def app_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each app-reported session."""
    return sessions.app_sessions(Snapshot(spark, data_dir).events)


def screen_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per app screen."""
    return sessions.dwell_times(Snapshot(spark, data_dir).events)


def question_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which app sessions drop off at each form question before viewing a quote."""
    return sessions.question_dropoff(Snapshot(spark, data_dir).events)


def frequent_event_subsequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subsequences of two to five event types that occur in at least 5 percent of app sessions."""
    return patterns.find_frequent_subsequences(Snapshot(spark, data_dir).events)


def page_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, entries, exits and bounces per web page."""
    return navigation.entries_and_exits(Snapshot(spark, data_dir).events)


def page_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for web pages from observed visitor navigation."""
    return navigation.compute_page_rank(Snapshot(spark, data_dir).events)


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit reaches a purchase from each page or screen."""
    return navigation.compute_reach_probability(Snapshot(spark, data_dir).events)


def daily_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily rollup of event and user counts, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.sandbox().publish(
        "daily_rollup", audience.build_daily_rollup(snapshot.events)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU, WAU, MAU and new user counts for each day."""
    return audience.rolling_active_users(Snapshot(spark, data_dir).events)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return audience.weekly_retention(Snapshot(spark, data_dir).events)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user profile table, with one row per user."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.sandbox().publish(
        "user_profiles", audience.user_profiles(snapshot.events)
    )


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the user seen closest in time on the same device."""
    return attribution.anonymous_events_by_user(Snapshot(spark, data_dir).events)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's most recent UTM source."""
    return attribution.purchases_by_last_touch(Snapshot(spark, data_dir).events)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table mapping each user id, device and email to its resolved identity."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.sandbox().publish(
        "identities", identity.identities(snapshot.events)
    )


def stitched_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event sequence per resolved identity."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.sandbox().publish(
        "stitched_sequence", identity.build_stitched_sequence(snapshot.events)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per day and source, then estimate distinct users and devices per period."""
    snapshot = Snapshot(spark, data_dir)
    daily_sketches = snapshot.sandbox().publish(
        "audience_sketches", sketches.build_daily_audience_sketches(snapshot.events)
    )
    return sketches.estimate_audience(daily_sketches)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time to the user's next event, per event type."""
    return sketches.estimate_gap_quantiles(Snapshot(spark, data_dir).events)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids, device ids and IP addresses that make up at least 1 percent of their column's non-null rows."""
    return sketches.find_hot_keys(
        Snapshot(spark, data_dir).events, ["user_id", "device_id", "ip_address"]
    )
