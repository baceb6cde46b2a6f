"""Detect devices that behave like crawlers or scripts, without labels or a list of known bots.

The baseline is estimated from the devices themselves, weighted equally regardless of event volume.
It uses medians and quartiles, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.filters import HAS_DEVICE_AND_TIME
from daybook.functions.times import MICROS_PER_SECOND, is_within, micros_between
from daybook.operators.frames import join_skewed_lookup
from daybook.operators.spans import SESSION_GAP
from daybook.operators.timeline import Timeline
from daybook.session import materialize

# All signals are log-scaled, and higher values indicate automation.
BOT_SIGNALS = ("haste", "regularity", "page_rarity", "browser_rarity")

_IQR_PER_SIGMA = 1.349
# Lower bound on the z-score denominator, for signals where most devices have the same value.
_MIN_SPREAD = 0.25
# Cap each z-score so that flagging a device takes at least two signals at the default threshold.
_MAX_Z_SCORE = 4


def score_devices(
    events: DataFrame, min_gaps: int = 10, threshold: float = 5.0
) -> DataFrame:
    """Return each device's robust z-scores for `BOT_SIGNALS`, their sum and an `automated` flag.

    Only deviations above the median count. Small samples are unreliable, so devices with fewer than
    `min_gaps` in-session gaps between events are excluded from the baseline. Z-scores are also
    weighted by sample size, with a weight of 0.5 at exactly `min_gaps`.
    """
    device_events = events.filter(HAS_DEVICE_AND_TIME)
    browser_family = F.regexp_replace("meta_browser_user_agent", r"[\d.]+", "")
    devices = materialize(
        _compute_timing_features(device_events)
        .join(
            _compute_rarity(
                device_events, F.coalesce("meta_page_path", "ep_screen"), "page_rarity"
            ),
            "device_id",
            "left",
        )
        .join(
            _compute_rarity(device_events, browser_family, "browser_rarity"),
            "device_id",
            "left",
        )
    )
    baseline_devices = devices.filter(F.col("pause_count") >= min_gaps)
    weight = F.col("pause_count") / (F.col("pause_count") + min_gaps)
    z_scores = {}
    for signal, quartiles in zip(
        BOT_SIGNALS,
        baseline_devices.approxQuantile(BOT_SIGNALS, [0.25, 0.5, 0.75], 1e-4),
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        z_score = (F.col(signal) - median) / max(
            (q3 - q1) / _IQR_PER_SIGMA, _MIN_SPREAD
        )
        z_scores[signal] = F.round(
            weight * F.least(F.greatest(z_score, F.lit(0)), F.lit(_MAX_Z_SCORE)), 3
        )
    scored = devices.withColumns(z_scores).withColumn(
        "score", F.expr(f"round({' + '.join(BOT_SIGNALS)}, 3)")
    )
    return scored.withColumn("automated", F.col("score") >= threshold)


def _compute_timing_features(events: DataFrame) -> DataFrame:
    """Measure how short and how regular each device's in-session gaps between events are."""
    lagged = Timeline(events, ["device_id"], ["created_at"]).neighbours(
        previous_at=F.lag("created_at")
    )
    gap_seconds = micros_between("previous_at", "created_at") / MICROS_PER_SECOND
    log_gap = F.when(
        is_within("previous_at", "created_at", SESSION_GAP), F.ln(gap_seconds)
    )
    return lagged.groupBy("device_id").agg(
        F.count(log_gap).alias("pause_count"),
        (-F.avg(log_gap)).alias("haste"),
        (-F.ln(F.stddev_pop(log_gap) + 0.01)).alias("regularity"),
    )


def _compute_rarity(events: DataFrame, value: Column, output_column: str) -> DataFrame:
    """Compute the mean of -ln(number of devices sharing the value) over each device's distinct values."""
    device_values = events.select("device_id", value.alias("value")).dropna().distinct()
    with_counts = join_skewed_lookup(
        device_values, device_values.groupBy("value").count(), ["value"]
    )
    return with_counts.groupBy("device_id").agg(
        (-F.avg(F.ln("count"))).alias(output_column)
    )
