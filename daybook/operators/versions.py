"""Choose one row among those that share an event id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import nulls_last_sort_key
from daybook.functions.times import epoch_micros
from daybook.schemas import EVENT_COLUMNS
from daybook.session import materialize


def get_latest_versions(events: DataFrame, by: str) -> DataFrame:
    """One whole row per id, and `row_count`, the number of rows it was chosen from.

    The row with the latest time or date in the column `by` wins, nulls last; among those, the least
    in the event columns. As an aggregate rather than a ranking window, this reduces a much-repeated
    id within each task before anything is shuffled.
    """
    columns = [
        name
        for name in dict.fromkeys([*EVENT_COLUMNS, *events.columns])
        if name != "id"
    ]
    aged = events.withColumn("age", -epoch_micros(f"CAST({by} AS TIMESTAMP_NTZ)"))
    chosen = aged.groupBy("id").agg(
        F.expr(f"min({nulls_last_sort_key(['age', *columns])}) AS winner"),
        F.expr("count(*) AS row_count"),
    )
    return chosen.selectExpr("id", *(f"winner.{name}" for name in columns), "row_count")


def find_rows_with_duplicate_ids(events: DataFrame) -> DataFrame:
    """The rows whose id another row has too, found from the ids alone."""
    # Once their true size is known, a few repeated ids are broadcast and the wide rows stay in place.
    repeated = materialize(
        events.groupBy("id").count().filter("count > 1").select("id")
    )
    return events.join(repeated, "id", "left_semi")
