"""Named validation rules that record why a row is rejected before the next step."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import exceeds_byte_limit
from daybook.operators.frames import with_column_evaluated_once

# Maps each rejection reason to the SQL condition that triggers it.
Rules = Mapping[str, str]

# Rules for event table constraint violations, and for processed events in the wrong date partition.
TABLE_CONSTRAINT_RULES: Rules = {
    "null_id": "id IS NULL",
    "too_long": exceeds_byte_limit(),
}
DATE_MISMATCH_RULES: Rules = {"off_day": "NOT CAST(created_at AS DATE) <=> dt"}


def with_rejection_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `reasons`: the names of all rules that reject the row, or null if it is valid."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    flagged = with_column_evaluated_once(
        df, "reasons", F.expr(f"concat_ws(',', {cases})")
    )
    return flagged.selectExpr(
        "* EXCEPT (reasons)", "IF(reasons = '', NULL, split(reasons, ',')) AS reasons"
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows from `with_rejection_reasons` that have no rejection reason."""
    return df.filter("reasons IS NULL").drop("reasons")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows from `with_rejection_reasons` that have at least one rejection reason."""
    return df.filter("reasons IS NOT NULL")
