"""Exact quantiles per key without loading all of a key's values into one task, as `percentile` would."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import join_skewed_lookup
from daybook.operators.timeline import Timeline
from daybook.session import materialize


def compute_exact_distribution(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the `count`, `mean` and named `percentiles` of a non-null column for each non-null key.

    Uses the nearest-rank method: percentile p is the smallest value with at least p% of the values
    at or below it.
    """
    histogram = materialize(
        df.groupBy(key, value_col).agg(F.count("*").alias("weight"))
    )
    totals = histogram.groupBy(key).agg(
        F.expr("sum(weight) AS count"),
        F.expr(f"sum(double({value_col}) * weight) / sum(weight) AS mean"),
    )
    timeline = Timeline(histogram, [key], [value_col, "weight"])
    ranked = timeline.running_sum(timeline.distinct_rows(), "rank", F.col("weight"))
    quantiles = (
        F.expr(
            f"min({value_col}) FILTER (WHERE rank * 100 >= count * {percent}) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return (
        join_skewed_lookup(ranked, totals, [key])
        .groupBy(key, "count", "mean")
        .agg(*quantiles)
    )
