"""Run custom SQL statements parameterized by run date."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

TRUNCATE_SEQUENCE_SQL = (
    "INSERT OVERWRITE IDENTIFIER(:sequence) (event_id) SELECT NULL LIMIT 0"
)


def build_sequence_insert_sql(slice_rows: int = 100_000) -> str:
    """Build the INSERT that links events before the run date, limiting each task to roughly `slice_rows` rows.

    Duplicates are first aggregated into counts. Each user's rows are then hash-sampled to pick slice boundaries.
    Events are linked within each slice of each clock hour, and only boundary rows are linked across slices.
    Duplicates of a row beyond the first `slice_rows` link only to each other, so they are repartitioned too.
    """
    return f"""
INSERT INTO IDENTIFIER(:sequence) (event_id, user_id, event_previous_id, event_next_id, event_date)
WITH counted AS (
    SELECT user_id, event_date, hour(created_at) AS hour, created_at, id, count(*) AS copies
    FROM IDENTIFIER(:events)
    WHERE user_id IS NOT NULL AND event_date < :run_date
    GROUP BY ALL
), cuts AS (
    SELECT user_id, event_date, hour, sort_array(collect_list(struct(created_at, id))) AS starts
    FROM counted
    WHERE pmod(xxhash64(user_id, created_at, id), {slice_rows}) = 0
    GROUP BY ALL
), sliced AS (
    -- A binary search. Joining on a struct shuffles the cuts anew, which lets a hot hour be split here too.
    SELECT counted.*, IF(starts IS NULL, 0, aggregate(sequence(24, 0), 0, (below, bit) -> below + IF(
        get(starts, below + shiftleft(1, bit) - 1) <= struct(created_at, id), shiftleft(1, bit), 0
    ))) AS slice
    FROM counted
    LEFT JOIN cuts ON struct(counted.hour) = struct(cuts.hour)
        AND counted.user_id = cuts.user_id AND counted.event_date = cuts.event_date
), within_slice AS (
    SELECT *, lag(id) OVER by_slice AS id_before, lead(id) OVER by_slice AS id_after
    FROM sliced
    WINDOW by_slice AS (PARTITION BY user_id, event_date, hour, slice ORDER BY created_at, id)
), linked AS (
    SELECT user_id, event_date, id, copies, id_before, id_after
    FROM within_slice
    WHERE id_before IS NOT NULL AND id_after IS NOT NULL
    UNION ALL
    SELECT user_id, event_date, id, copies,
           coalesce(id_before, lag(id) OVER by_user), coalesce(id_after, lead(id) OVER by_user)
    FROM within_slice
    WHERE id_before IS NULL OR id_after IS NULL
    WINDOW by_user AS (PARTITION BY user_id ORDER BY created_at, id)
), surplus AS (
    SELECT /*+ REPARTITION(:shuffle_partitions) */ user_id, event_date, id, copies,
           explode(sequence({slice_rows + 1}L, copies, {slice_rows}L)) AS first_copy
    FROM counted
    WHERE copies > {slice_rows}
)
SELECT id, user_id, IF(copy = 1, id_before, id), IF(copy = least(copies, {slice_rows}), id_after, id), event_date
FROM linked
LATERAL VIEW explode(sequence(1L, least(copies, {slice_rows}))) AS copy
UNION ALL
SELECT id, user_id, id, id, event_date
FROM surplus
LATERAL VIEW explode(sequence(first_copy, least(copies, first_copy + {slice_rows - 1}))) AS copy
"""


REBUILD_SEQUENCE_STATEMENTS = (TRUNCATE_SEQUENCE_SQL, build_sequence_insert_sql())


def run_statements(
    spark: SparkSession,
    statements: Iterable[str],
    run_date: date,
    tables: Mapping[str, str],
) -> None:
    """Run `statements` in order, stopping at the first failure.

    Statements reference the date as `:run_date`, a table as `IDENTIFIER(:key)` and the session's shuffle
    partition count as `:shuffle_partitions`. All are bound as parameters, never interpolated into the SQL.
    """
    # Spark's built-in `${...}` substitution fails on a numeric config that was left at its default.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parameters = {
        "shuffle_partitions": shuffle_partitions,
        **tables,
        "run_date": run_date,
    }
    for index, statement in enumerate(statements, start=1):
        log.info("Running statement %d for %s", index, run_date)
        result = spark.sql(statement, parameters)
        if result.columns:
            # Queries are lazy, so force evaluation with a no-op write to trigger any assertions.
            result.write.format("noop").mode("append").save()
