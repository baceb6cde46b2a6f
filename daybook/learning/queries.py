"""Named queries that train and apply each model on a snapshot's event table.

Every function takes a SparkSession and a `Snapshot` directory. The default cutoffs hold out the end
of the sample warehouse's data (April 2021) for evaluation.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.learning import (
    automated_traffic,
    churn,
    device_linking,
    next_event,
    segments,
    volume_forecast,
)
from daybook.sources.snapshot import Snapshot


def predict_next_event(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2021, 4, 17)
) -> DataFrame:
    """Return the user's predicted and actual next event type for each event at or after `cutoff`."""
    return next_event.predict_next_types(Snapshot(spark, data_dir).events, cutoff)


def predict_user_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 4, 17)
) -> DataFrame:
    """Return each recently active user's churn probability and actual outcome for the two weeks from `cutoff`."""
    return churn.predict_churn(Snapshot(spark, data_dir).events, cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by their proportions of web, quote and claim events."""
    return segments.segment_users(Snapshot(spark, data_dir).events)


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, first: date = date(2021, 4, 24)
) -> DataFrame:
    """Return each source's forecast and actual daily volume for the week starting on `first`."""
    return volume_forecast.forecast_week(Snapshot(spark, data_dir).events, first)


def link_anonymous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each anonymous device to its most likely known user."""
    return device_linking.link_devices(Snapshot(spark, data_dir).events)


def detect_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device on bot signals and flag likely crawlers and scripts."""
    return automated_traffic.score_devices(Snapshot(spark, data_dir).events)
