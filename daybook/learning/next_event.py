"""Predict a user's next event type with a Markov model that backs off to shorter contexts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.journeys import STEP_COLUMNS, get_steps_with_neighbours
from daybook.functions.rows import literal
from daybook.session import materialize


def predict_next_types(
    events: DataFrame, cutoff: datetime, min_support: int = 30
) -> DataFrame:
    """Train on steps before `cutoff` and predict the next event type for each step at or after it.

    Predict the most frequent successor of the last two types if that pair has at least `min_support`
    training examples. Otherwise, back off to the last type alone, then to the most frequent type overall.
    """
    steps = materialize(
        get_steps_with_neighbours(events).select(
            *STEP_COLUMNS, "previous_type", "next_type", "next_at"
        )
    )
    training_df = steps.filter(f"next_at < {literal(cutoff)}")
    transition_counts = materialize(
        training_df.groupBy("previous_type", "event_type", "next_type").count()
    )
    second_order = _get_top_predictions(
        transition_counts, ["previous_type", "event_type"], "after_two"
    )
    first_order = _get_top_predictions(transition_counts, ["event_type"], "after_one")
    type_counts = (
        steps.filter(f"created_at < {literal(cutoff)}")
        .groupBy(F.col("event_type").alias("next_type"))
        .count()
    )
    fallback = (
        _get_top_predictions(type_counts, [], "overall").select("overall").scalar()
    )

    prediction = F.coalesce("after_two", "after_one", fallback)
    return (
        steps.filter(f"created_at >= {literal(cutoff)} AND next_type IS NOT NULL")
        .join(
            second_order.filter(F.col("support") >= min_support),
            ["previous_type", "event_type"],
            "left",
        )
        .join(first_order, "event_type", "left")
        .withColumn("guess", prediction)
        .selectExpr(
            *STEP_COLUMNS,
            "next_type AS actual_type",
            "guess.predicted_type",
            "guess.confidence",
        )
    )


def _get_top_predictions(
    counts: DataFrame, context_columns: list[str], output_column: str
) -> DataFrame:
    """Return each context's most frequent `next_type` and its smoothed probability, breaking ties lexicographically."""
    top_types = counts.groupBy(context_columns).agg(
        F.expr("min(struct(-count AS rank, next_type)) AS best"),
        F.sum("count").alias("support"),
    )
    prediction = "struct(best.next_type AS predicted_type, nvl(-best.rank / (support + 1), 0) AS confidence)"
    return top_types.selectExpr(
        *context_columns, "support", f"{prediction} AS {output_column}"
    )
