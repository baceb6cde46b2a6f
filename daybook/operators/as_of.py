"""As-of join that matches each event to the nearest preceding and following markers with the same key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import epoch_micros
from daybook.operators.timeline import Timeline


def join_nearest_markers(
    events: DataFrame, markers: DataFrame, join_key: str, value_column: str
) -> DataFrame:
    """Return the distinct (join key, created_at, id) rows of `events` with their `before` and `after` markers.

    `markers` has the join key, `created_at` and a non-null `value_column`; timestamp ties resolve to the
    smallest value. `before` is the latest marker at or before the event and `after` is the earliest one
    strictly after it. Each is a struct with `time` and `value`, or null.

    Events and markers are unioned and sorted into one timeline instead of joined pairwise, so the work
    stays linear in the number of events and markers per key.
    """
    combined = events.select(join_key, "created_at", "id").unionByName(
        markers.selectExpr(join_key, "created_at", f"{value_column} AS mark"),
        allowMissingColumns=True,
    )

    def build_ranked_marker(rank: Column) -> Column:
        fields = (
            rank.alias("rank"),
            F.col("mark").alias("value"),
            F.col("created_at").alias("time"),
        )
        return F.when(F.col("mark").isNotNull(), F.struct(*fields))

    timeline = Timeline(combined, [join_key], ["created_at", "mark", "id"])
    micros = epoch_micros("created_at")
    df = timeline.running_min(
        timeline.distinct_rows(), "before", build_ranked_marker(-micros)
    )
    df = timeline.running_min(df, "after", build_ranked_marker(micros), backwards=True)
    return df.filter("mark IS NULL").select(
        join_key, "created_at", "id", "before", "after"
    )
