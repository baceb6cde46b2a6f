"""Zone and table definitions for an event warehouse."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.functions.rows import exceeds_byte_limit, literal
from daybook.functions.times import UTC_NOW
from daybook.operators.screening import TABLE_CONSTRAINT_RULES
from daybook.session import configure
from daybook.sources.folders import qualify_path, list_folder
from daybook.sources.records import API_RECORD_SCHEMA
from daybook.sources.table import Table

LOAD_TIME_COLUMN = {"insert_dtime": f"TIMESTAMP_NTZ DEFAULT {UTC_NOW}"}
EVENT_DATE_COLUMN = {"event_date": "CAST(created_at AS DATE)"}
# Identifies the micro-batch that appended a row; null for rows written by batch jobs.
DELIVERY_COLUMN = {"delivery": "STRING"}
REASONS_COLUMN = {"reasons": "ARRAY<STRING>"}
REJECTED_RECORD_SCHEMA = {
    **schemas.RECORD_SCHEMA,
    "file_name": "STRING",
    "position": "BIGINT",
    **REASONS_COLUMN,
    "dt": "DATE",
}
REJECTED_FILE_SCHEMA = {
    **dict.fromkeys(("file_name", "source_table", "status", "error_type"), "STRING"),
    "dt": "DATE",
}

_RAW_LAYOUT = {"partition_by": ("dt", "source_table"), "file_format": "json"}
# VARCHAR limits length in characters, so tables that use it also enforce a byte limit.
_VARCHAR_TYPE = f"VARCHAR({schemas.MAX_TEXT_BYTES})"


class Warehouse:
    """Tables stored under the folder `root` and registered in the catalog's `database`.

    Each table is created on first use. All state lives under `root`, so a later session can open
    the same warehouse with or without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "daybook"):
        if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name.")
        self.spark = configure(spark)
        self.root = qualify_path(spark, root)
        self.database = database
        spark.sql(f"""
            CREATE DATABASE IF NOT EXISTS {database}
            COMMENT {literal(self.root)} LOCATION {literal(self.root)}""")
        if spark.catalog.getDatabase(database).description != self.root:
            raise ValueError(
                f"The database {database} does not belong to the warehouse at {self.root}."
            )

    def table(self, name: str, columns: Mapping[str, str], **table_options) -> Table:
        """Get or create the table `name`. `table_options` are passed to `Table`."""
        return Table(
            self.spark,
            f"{self.database}.{name}",
            f"{self.root}/{name}",
            columns,
            **table_options,
        ).create()

    def create_tables(self) -> None:
        """Create the event and sequence tables if they do not exist."""
        self.events.create()
        self.sequence.create()

    def publish(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a derived table's data and schema with `df`, and read it back.

        The old table stays available until the write completes. That only works for partitioned
        tables, so an unpartitioned table gets a constant partition column, `edition`.
        """
        dummy_partition = {} if partition_by else {"edition": "'current'"}
        columns = dict(df.dtypes) | dict.fromkeys(dummy_partition, "STRING")
        table_options = {
            "partition_by": partition_by or tuple(dummy_partition),
            "derived": dummy_partition,
        }
        draft = Table(
            self.spark,
            f"{self.database}.{name}_draft",
            f"{self.root}/{name}",
            columns,
            **table_options,
        )
        try:
            draft.create().replace(df)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {draft.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")
        return self.table(name, columns, **table_options).read().drop(*dummy_partition)

    def stored_names(self) -> list[str]:
        """List the names of all tables under `root`, regardless of which session or job created them."""
        return sorted(list_folder(self.spark, self.root))

    @contextmanager
    def stored_table(self, name: str) -> Iterator[Table | None]:
        """Yield a table with schema and partitioning inferred from its Parquet files, or None if it has none."""
        location = f"{self.root}/{name}"
        files = (
            self.spark.read.format("binaryFile")
            .load(location, pathGlobFilter="*.parquet")
            .inputFiles()
        )
        if not files:
            yield None
            return
        partition_segments = takewhile(
            lambda segment: "=" in segment, reversed(files[0].split("/")[:-1])
        )
        partition_by = tuple(
            segment.partition("=")[0] for segment in partition_segments
        )[::-1]
        inferred_dtypes = self.spark.read.parquet(location, mergeSchema=True).dtypes
        columns = {
            column: "STRING" if dtype == "void" else dtype
            for column, dtype in inferred_dtypes
        }
        table = Table(
            self.spark,
            f"{self.database}.{name}_as_stored",
            location,
            columns,
            partition_by,
        )
        try:
            yield table.create()
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
            if self.spark.catalog.tableExists(f"{self.database}.{name}"):
                self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def note(self, topic: str, value: object) -> None:
        """Record a progress marker under `topic` for later runs."""
        marker_df = self.spark.sql(
            "SELECT :topic AS topic, :value AS value",
            {"topic": topic, "value": str(value)},
        )
        self._progress.append(marker_df)

    def notes(self, topic: str) -> set[str]:
        """Return all progress markers that `note` has recorded under `topic`."""
        markers_df = self._progress.read().filter(f"topic = {literal(topic)}")
        return {value for (value,) in markers_df.select("value").collect()}

    @cached_property
    def raw_records(self) -> Table:
        """Extracted records in the API format, stored as splittable JSON Lines for parallel reads."""
        columns = {
            **API_RECORD_SCHEMA,
            **DELIVERY_COLUMN,
            "dt": "DATE",
            "source_table": "STRING",
        }
        return self.table("raw_events", columns, **_RAW_LAYOUT)

    @cached_property
    def raw_responses(self) -> Table:
        """Full API responses with their original file names, stored many per JSON Lines file."""
        return self.table("raw_responses", schemas.RESPONSE_SCHEMA, **_RAW_LAYOUT)

    @cached_property
    def compacted_responses(self) -> Table:
        """Deduplicated records from `raw_responses`, compacted into a few large responses."""
        return self.table("compacted_responses", schemas.RESPONSE_SCHEMA, **_RAW_LAYOUT)

    @cached_property
    def processed(self) -> Table:
        """Conformed events from both sources, stored as Parquet and partitioned by extract date."""
        columns = {
            **schemas.PROCESSED_EVENT_SCHEMA,
            "file_name": "STRING",
            **DELIVERY_COLUMN,
        }
        return self.table("processed_events", columns, partition_by=("dt",))

    @cached_property
    def staging(self) -> Table:
        """The staging table, containing only the current run's incremental load."""
        return self.table("event_inc", schemas.EVENT_SCHEMA, may_widen=True)

    @cached_property
    def events(self) -> Table:
        """All loaded events, partitioned by event date and sorted by time within each file."""
        varchar_columns = dict.fromkeys(schemas.TEXT_COLUMNS, _VARCHAR_TYPE)
        return self.table(
            "event",
            {
                **schemas.EVENT_SCHEMA,
                **varchar_columns,
                **LOAD_TIME_COLUMN,
                "event_date": "DATE",
            },
            partition_by=("event_date",),
            sort_by=("created_at",),
            derived=EVENT_DATE_COLUMN,
            refuses=TABLE_CONSTRAINT_RULES,
            may_widen=True,
        )

    @cached_property
    def sequence(self) -> Table:
        """The previous and next event for each event that has a user, partitioned by event date."""
        columns = {
            **dict.fromkeys(schemas.SEQUENCE_COLUMNS, _VARCHAR_TYPE),
            **LOAD_TIME_COLUMN,
            "event_date": "DATE",
        }
        rejection_rules = {
            "null_id": "event_id IS NULL",
            "too_long": exceeds_byte_limit(schemas.SEQUENCE_COLUMNS),
        }
        table_options = {"partition_by": ("event_date",), "overwritten_whole": True}
        return self.table(
            "event_sequence", columns, refuses=rejection_rules, **table_options
        )

    @cached_property
    def refused_files(self) -> Table:
        """Raw response files that were rejected instead of being loaded."""
        return self.table(
            "refused_files",
            {**REJECTED_FILE_SCHEMA, **DELIVERY_COLUMN},
            partition_by=("dt",),
        )

    @cached_property
    def held_days(self) -> Table:
        """Days skipped by their latest replay, with the reason in `cause`."""
        return self.table(
            "held_days", {"cause": "STRING", "dt": "DATE"}, partition_by=("dt",)
        )

    @cached_property
    def erased_files(self) -> Table:
        """Names of raw files deleted entirely during data erasure because they could not be redacted."""
        return self.table(
            "erased_files",
            {"file_name": "STRING", "source_table": "STRING", "dt": "DATE"},
        )

    @cached_property
    def rejected_records(self) -> Table:
        """Quarantined source records with their original fields and a `quarantine_id` that corrections reference.

        The id defaults to a hash of the record, so it is stable when a day is reloaded.
        """
        columns = {
            "quarantine_id": "BIGINT",
            "quarantined_at": LOAD_TIME_COLUMN["insert_dtime"],
            **REJECTED_RECORD_SCHEMA,
            **DELIVERY_COLUMN,
        }
        id_expr = f"coalesce(quarantine_id, xxhash64({', '.join(schemas.RECORD_SCHEMA)}, file_name, position))"
        return self.table(
            "rejected_records",
            columns,
            partition_by=("dt",),
            derived={"quarantine_id": id_expr},
        )

    @cached_property
    def rejected_events(self) -> Table:
        """Quarantined conformed events, partitioned by the load step that rejected them and by date."""
        columns = {
            **schemas.EVENT_SCHEMA,
            **REASONS_COLUMN,
            "step": "STRING",
            "dt": "DATE",
        }
        return self.table("rejected_events", columns, partition_by=("step", "dt"))

    @cached_property
    def _progress(self) -> Table:
        return self.table(
            "progress", {"topic": "STRING", "value": "STRING", **LOAD_TIME_COLUMN}
        )
