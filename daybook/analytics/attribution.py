"""User attribution, last-touch attribution and checkout abandonment, using as-of joins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.filters import HAS_USER_AND_TIME, HAS_DEVICE_AND_TIME
from daybook.functions.text import extract_utm_source
from daybook.functions.times import is_within, micros_between
from daybook.operators.as_of import join_nearest_markers

MAX_CHECKOUT_DURATION = timedelta(hours=1)


def anonymous_events_by_user(
    events: DataFrame, limit: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Attribute each anonymous event to the user seen closest in time on the same device, within `limit`.

    Ties go to the later signed-in event, since users tend to browse before signing in.
    """
    device_events = events.filter(HAS_DEVICE_AND_TIME)
    anonymous = device_events.filter("nvl(user_id, '') = ''")
    signed_in = device_events.filter("user_id != ''")
    joined = join_nearest_markers(
        anonymous, signed_in, "device_id", "user_id"
    ).withColumn(
        "nearest",
        F.expr(
            "IF(after IS NULL OR created_at - before.time < after.time - created_at, before, after)"
        ),
    )
    is_within_limit = F.abs(F.col("nearest.time") - F.col("created_at")) <= F.lit(limit)
    return joined.select(
        "device_id",
        "created_at",
        "id",
        F.when(is_within_limit, F.col("nearest.value")).alias("user_id"),
        F.when(is_within_limit, micros_between("created_at", "nearest.time")).alias(
            "offset_micros"
        ),
    )


def purchases_by_last_touch(
    events: DataFrame, limit: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute each purchase to the user's most recent UTM source within the `limit` lookback window."""
    user_events = events.filter(HAS_USER_AND_TIME)
    utm_events = user_events.filter("contains(meta_page_search, 'utm_source=')")
    touches = utm_events.withColumn(
        "channel", extract_utm_source("meta_page_search")
    ).filter("channel IS NOT NULL")
    joined = join_nearest_markers(
        user_events.filter("event_type = 'purchase'"), touches, "user_id", "channel"
    )
    last_touch = F.when(is_within("before.time", "created_at", limit), F.col("before"))
    return joined.select(
        "user_id",
        "created_at",
        "id",
        last_touch["value"].alias("channel"),
        last_touch["time"].alias("touched_at"),
    )


def abandoned_checkouts(
    events: DataFrame, limit: timedelta = MAX_CHECKOUT_DURATION
) -> DataFrame:
    """Return checkouts with no purchase from the same user by `deadline` (checkout time plus `limit`)."""
    user_events = events.filter(HAS_USER_AND_TIME)
    checkouts = user_events.filter("event_type = 'checkout_start'")
    purchases = user_events.filter("event_type = 'purchase'")
    joined = join_nearest_markers(checkouts, purchases, "user_id", "event_type")
    is_converted = F.expr("before.time <=> created_at") | is_within(
        "created_at", "after.time", limit
    )
    deadline = (F.col("created_at") + F.lit(limit)).alias("deadline")
    return joined.filter(~is_converted).select("user_id", "created_at", "id", deadline)
