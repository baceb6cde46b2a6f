"""Aggregates that select a value by event time and, unlike `min_by`, break ties deterministically."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.times import epoch_micros


def earliest_value(value: Column) -> Column:
    """Return the earliest non-null value by `created_at` (nulls last), breaking ties by smallest value."""
    return _first_by(epoch_micros("created_at"), value)


def latest_value(value: Column) -> Column:
    """Return the latest non-null value by `created_at` (nulls last), breaking ties by smallest value."""
    return _first_by(-epoch_micros("created_at"), value)


def _first_by(sort_key: Column, value: Column) -> Column:
    return F.min(
        F.when(
            value.isNotNull(),
            F.struct(sort_key.isNull(), sort_key, value.alias("value")),
        )
    )["value"]
