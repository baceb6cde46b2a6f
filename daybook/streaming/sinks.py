"""Sinks that write micro-batches to warehouse tables with exactly-once semantics.

If a stream stops before a batch is committed, Spark retries the batch with the same id and rows.
Batch ids are stored with the data, so a job's checkpoint and tables must be kept or reset together.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.rows import fingerprint, literal
from daybook.operators.calendar import with_day
from daybook.operators.frames import collect_partition_values
from daybook.session import cached
from daybook.sources.folders import list_folder
from daybook.sources.table import Table
from daybook.sources.warehouse import DELIVERY_COLUMN, EVENT_DATE_COLUMN, Warehouse

# Keyword arguments for `DataStreamWriter.trigger`. `AVAILABLE_NOW` processes all available data, then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# `AppendSink` options for the event table's layout.
EVENT_DATE_LAYOUT = {
    "day": "event_date",
    "derived": EVENT_DATE_COLUMN,
    "sort_by": ("created_at",),
}


@dataclass(frozen=True)
class StreamJob:
    """A job's running streaming queries and its output table."""

    table: Table
    queries: Sequence[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate; if one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. A restarted job resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


class Partitioning(NamedTuple):
    """A partition column's name, its type and the SQL expression that derives it from other columns."""

    column: str
    sql_type: str
    value: str

    def table(
        self, warehouse: Warehouse, name: str, columns: Mapping[str, str]
    ) -> Table:
        """Return the warehouse table `name` with this partitioning."""
        layout = {"partition_by": (self.column,), "derived": {self.column: self.value}}
        return warehouse.table(name, {**columns, self.column: self.sql_type}, **layout)


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning("day", "DATE", f"CAST({time_column} AS DATE)")


def partition_by_bucket(
    warehouse: Warehouse, table: str, key: str, num_buckets: int
) -> Partitioning:
    """Partition by a hash of `key`. A table's initial `num_buckets` is persisted and overrides later values."""
    metadata_key = f"buckets_of_{table}"
    if not (saved_bucket_counts := warehouse.notes(metadata_key)):
        warehouse.note(metadata_key, num_buckets)
    return Partitioning(
        "bucket",
        "INT",
        f"pmod(hash({key}), {min(saved_bucket_counts, default=num_buckets)})",
    )


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query, checkpointed under `name`, that passes each non-empty batch and its id to `handler`.

    The batch is cached and bound to the warehouse's Spark session. This lets `handler` run multiple
    actions without repeating parsing or state updates, and use adaptive query execution, which Spark
    disables in a stateful stream's session.
    """
    view_name = f"{warehouse.database}_{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            with cached(warehouse.spark.table(f"global_temp.{view_name}")) as cached_df:
                # count() materializes the cache, so joins have size statistics and all state is committed.
                if cached_df.count():
                    handler(cached_df, batch_id)
        finally:
            warehouse.spark.catalog.dropGlobalTempView(view_name)

    return (
        stream.writeStream.queryName(f"{warehouse.database}.{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_location(warehouse, name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def stopped_cleanly(warehouse: Warehouse, name: str) -> bool:
    """Return whether the checkpoint for `name` shows that no batch will be retried. Call before starting the query.

    Spark logs a batch in `offsets` before it runs, and in `commits` once it completes.
    """
    checkpoint_dir = _checkpoint_location(warehouse, name)
    started, committed = (
        set(list_folder(warehouse.spark, f"{checkpoint_dir}/{log}"))
        for log in ("offsets", "commits")
    )
    return bool(started) and started <= committed


def _checkpoint_location(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


class AppendSink:
    """Append-only sink partitioned by batch id, so a retried batch overwrites its own partitions."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: Mapping[str, str],
        day: str | None = None,
        **layout,
    ):
        partition_columns = (
            {day: "DATE", "batch_id": "BIGINT"} if day else {"batch_id": "BIGINT"}
        )
        self.table = warehouse.table(
            name,
            {**columns, **partition_columns},
            partition_by=tuple(partition_columns),
            **layout,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently."""
        self.table.overwrite_partitions(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


class SharedTableSink:
    """Append-only sink for a table that is shared with batch jobs and so is not partitioned by batch id.

    Rows are tagged with a `delivery` id instead. Only the first batch after startup can be a retry, so
    only that batch is deduplicated against rows from an earlier attempt. Set `may_repeat` to False if
    the stream `stopped_cleanly`.
    """

    def __init__(self, table: Table, stream_name: str, may_repeat: bool = True):
        table.add_columns(DELIVERY_COLUMN)
        self._table = table
        self._stream_name = stream_name
        self._may_repeat = may_repeat

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping rows it already wrote before a restart."""
        delivery_id = f"{self._stream_name}/{batch_id}"
        if self._may_repeat:
            existing_df = self._table.read_beside(batch_df).filter(
                F.col("delivery") == delivery_id
            )
            if not existing_df.isEmpty():
                batch_df = batch_df.exceptAll(existing_df.select(batch_df.columns))
        self._table.append(batch_df.withColumn("delivery", F.lit(delivery_id)))
        self._may_repeat = False


class DeduplicatingSink:
    """Sink that writes the first occurrence of each event and drops duplicates, however late they arrive.

    The table serves as the state: a duplicate has the same date as the original, so a batch is checked
    only against the stored digests for its own dates. Unlike streaming `dropDuplicates`, this avoids an
    unbounded state store and collapses heavily duplicated rows before the shuffle.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: Mapping[str, str]):
        self._columns = list(columns)
        self._sink = AppendSink(
            warehouse, name, {**columns, "digest": "BINARY"}, **EVENT_DATE_LAYOUT
        )
        self.table = self._sink.table

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows not seen in any earlier batch."""
        batch_days = collect_partition_values(with_day(batch_df), "day")
        seen_digests = (
            self.table.read(event_date=batch_days)
            .filter(F.col("batch_id") != batch_id)
            .select("digest")
        )
        distinct_df = (
            batch_df.select(self._columns)
            .distinct()
            .selectExpr("*", f"{fingerprint(self._columns)} AS digest")
        )
        self._sink.write(
            distinct_df.join(seen_digests, "digest", "left_anti"), batch_id
        )
        return self.table.read(event_date=batch_days, batch_id=[batch_id]).select(
            self._columns
        )


class MergeSink:
    """Sink that upserts and deletes rows by key. Build `partitioning` with `partition_by_day` or `partition_by_bucket`.

    A merge rewrites whole partitions from their previous contents, so it must not be applied twice or left
    incomplete. The inputs to the rewrite are first saved in a write-ahead journal, which a retried batch reuses.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        self._keys = keys
        self._column = partitioning.column
        self.table = partitioning.table(warehouse, name, columns)
        self._journal_rows = warehouse.table(f"{name}_journal_rows", self.table.columns)
        self._journal_head = warehouse.table(
            f"{name}_journal_head", {"batch_id": "BIGINT", "touched": "ARRAY<STRING>"}
        )

    def write(
        self, plan_changes: Callable[[Table], DataFrame], batch_id: int
    ) -> DataFrame:
        """Apply the changes that `plan_changes` derives from the table, and return the affected partitions' rows.

        Changes are table rows with a boolean `stays` column. Each deletes the existing row with the same
        key in its partition, and those with `stays` set to true are then inserted.
        """
        journal_head = self._head_of(batch_id)
        partition_filter = {
            self._column: (
                journal_head.touched
                if journal_head
                else self._journal(plan_changes, batch_id)
            )
        }
        if partition_filter[self._column]:
            self.table.replace(self._journal_rows.read(), **partition_filter)
        return self.table.read(**partition_filter)

    def fold(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Overwrite the partitions affected by `batch_df` with `combine(existing_df, batch_df)`.

        Only the existing rows are journaled, since Spark supplies the batch's rows again on retry.
        """
        journal_head = self._head_of(batch_id)
        affected_partitions = (
            journal_head.touched if journal_head else self.table.partitions_of(batch_df)
        )
        if not affected_partitions:
            return
        partition_filter = {self._column: affected_partitions}
        if not journal_head:
            self._journal_rows.replace(self.table.read(**partition_filter))
            self._seal(batch_id, affected_partitions)
        self.table.replace(
            combine(self._journal_rows.read().drop(self._column), batch_df),
            **partition_filter,
        )

    def _head_of(self, batch_id: int) -> Row | None:
        return self._journal_head.read().filter(F.col("batch_id") == batch_id).first()

    def _journal(
        self, plan_changes: Callable[[Table], DataFrame], batch_id: int
    ) -> set:
        with cached(plan_changes(self.table)) as changes:
            merged_df, affected_partitions = self.table.plan_merge(
                changes.filter("stays").drop("stays"), changes, self._keys
            )
            self._journal_rows.replace(merged_df)
        self._seal(batch_id, affected_partitions)
        return affected_partitions

    def _seal(self, batch_id: int, affected_partitions: set) -> None:
        head_sql = f"SELECT {batch_id}L AS batch_id, array({', '.join(map(literal, affected_partitions))}) AS touched"
        self._journal_head.replace(self.table.spark.sql(head_sql))
