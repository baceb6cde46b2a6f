"""Approximate aggregations using mergeable sketches, where exact results would require a full shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.journeys import get_step_pairs
from daybook.operators.calendar import with_day
from daybook.operators.frames import unpivot_as_text

# HyperLogLog with 2^14 registers: about 0.8 percent standard error in at most 16 kB.
_HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct `users` and `devices` per day and source."""
    dated_events = with_day(events).filter("day IS NOT NULL")
    # The sketch ignores empty strings, which count as values here, so prefix every value.
    return dated_events.groupBy("day", "event_source").agg(
        F.expr(f"hll_sketch_agg(':' || user_id, {_HLL_PRECISION}) AS users"),
        F.expr(f"hll_sketch_agg(':' || device_id, {_HLL_PRECISION}) AS devices"),
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and devices per day, week and month, by source and for `ALL`."""
    periods = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    exploded = sketches.selectExpr(
        "*", f"{periods} AS (grain, period_start)"
    ).withColumn("event_source", F.expr("explode(array(event_source, 'ALL'))"))
    return exploded.groupBy("grain", "period_start", "event_source").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(users)) AS user_estimate"),
        F.expr("hll_sketch_estimate(hll_union_agg(devices)) AS device_estimate"),
    )


def estimate_gap_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the time to the same user's next event, per event type."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        get_step_pairs(events)
        .groupBy("event_type")
        .agg(
            F.count("*").alias("gap_count"),
            F.percentile_approx(
                "micros_to_next", probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS p{percentile}_micros"
        for index, percentile in enumerate(percentiles)
    )
    return summary.selectExpr("event_type", "gap_count", *quantile_exprs)


def find_hot_keys(
    events: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: values that make up at least `min_share` of a string column's non-null rows.

    A Misra-Gries summary finds candidates with no false negatives, and a second pass counts only those.
    The summary size, about 1 / `min_share`, bounds both the broadcast size and the group count of that pass.
    """

    def find_candidates(column: str) -> DataFrame:
        summary = events.select(column).dropna().freqItems([column], support=min_share)
        return summary.selectExpr(
            f"'{column}' AS column_name", f"explode({column}_freqItems) AS value"
        )

    candidates = reduce(
        DataFrame.unionByName, map(find_candidates, columns)
    ).selectExpr("*", "value AS suspect")
    unpivoted = unpivot_as_text(events, [], columns).filter("value IS NOT NULL")
    joined = unpivoted.join(F.broadcast(candidates), ["column_name", "value"], "left")
    candidate_counts = joined.groupBy("column_name", "suspect").count()
    return candidate_counts.selectExpr(
        "column_name",
        "suspect AS value",
        "count AS estimated_rows",
        "sum(count) OVER (PARTITION BY column_name) AS total_rows",
    ).filter(f"value IS NOT NULL AND estimated_rows >= {min_share} * total_rows")
