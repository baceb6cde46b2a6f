"""Build the event sequence: each event with the ids of its previous and next events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.timeline import Timeline
from daybook.schemas import SEQUENCE_COLUMNS

# The only event columns needed to build the sequence.
SEQUENCE_INPUT_COLUMNS = ("user_id", "created_at", "id")


def event_sequence(events: DataFrame, owner: str = "user_id") -> DataFrame:
    """Link each event with a non-null `owner` to that owner's previous and next event.

    Events are ordered by timestamp (nulls last) and then by id, so the result does not depend on
    input order. Duplicate rows are all kept and are adjacent in the sequence.
    """
    return build_dated_sequence(events, owner).drop("event_date")


def build_dated_sequence(events: DataFrame, owner: str = "user_id") -> DataFrame:
    """Return the output of `event_sequence` plus `event_date`, the sequence's partition column."""
    timeline = Timeline(
        events.filter(F.col(owner).isNotNull()), [owner], ["created_at", "id"]
    )
    linked = timeline.neighbours(id_before=F.lag("id"), id_after=F.lead("id"))
    return timeline.restore_copies(linked).selectExpr(
        "id AS event_id",
        owner,
        "IF(copy = 1, id_before, id) AS event_previous_id",
        "IF(copy = copies, id_after, id) AS event_next_id",
        "CAST(created_at AS DATE) AS event_date",
    )


def diff_row_counts(
    old: DataFrame, new: DataFrame, columns: tuple[str, ...] = SEQUENCE_COLUMNS
) -> DataFrame:
    """Return the rows whose counts differ between `old` and `new`, with the delta in `copies_change`."""
    signed = new.selectExpr(*columns, "1 AS sign").unionByName(
        old.selectExpr(*columns, "-1 AS sign")
    )
    return (
        signed.groupBy(*columns)
        .agg(F.sum("sign").alias("copies_change"))
        .filter("copies_change != 0")
    )
