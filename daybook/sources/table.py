"""A Spark catalog table wrapper with safe write operations."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.json_values import INTERNAL_FILE_OPTIONS
from daybook.functions.rows import Value, null_safe_in, literal
from daybook.operators.frames import collect_partition_values, join_null_safe
from daybook.operators.screening import Rules
from daybook.schemas import to_ddl, quoted
from daybook.sources.folders import list_folder, exists, make_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}

Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class Table:
    """An external table at `location`, registered in the catalog as `name`.

    Writes resolve columns by name and fill missing columns with their defaults. Partitioned tables use
    dynamic partition overwrite: Spark stages the output and swaps the partitions in only after the whole
    job succeeds, so a failed write changes nothing and a job can read the table it overwrites.
    """

    spark: SparkSession
    name: str
    location: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    # Generated columns, computed from the other columns on every write.
    derived: Mapping[str, str] = field(default_factory=dict)
    # A row matching any of these rules fails the write. Spark accepts NOT NULL on file tables but does not enforce it.
    refuses: Rules = field(default_factory=dict)
    # Schema evolution: whether data files may contain columns added after the table was declared.
    may_widen: bool = False
    # Whether a user-issued INSERT OVERWRITE replaces the whole table rather than only the partitions it writes.
    overwritten_whole: bool = False
    file_format: str = "parquet"

    def create(self) -> "Table":
        """Create the table if it does not exist, registering any data already at its location."""
        if self.spark.catalog.tableExists(self.name):
            return self
        is_new = make_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        options = {} if self.overwritten_whole else _DYNAMIC_OVERWRITE_OPTIONS
        options = options | (
            INTERNAL_FILE_OPTIONS if self.file_format == "json" else {}
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.columns)})
            USING {self.file_format} {_options_clause("OPTIONS", options)}
            {partition_clause} LOCATION {literal(self.location)}""")
        if self.partition_by and not is_new:
            self.spark.catalog.recoverPartitions(self.name)
        if self.may_widen and not is_new and not self.read().isEmpty():
            self.add_columns(
                dict(self.spark.read.parquet(self.location, mergeSchema=True).dtypes)
            )
        return self

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any of `columns` missing from the table. Existing rows read them as null."""
        existing_columns = self.read().columns
        missing_columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in existing_columns
        }
        if missing_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )

    def read(self, **scope: Collection[Value]) -> DataFrame:
        """Read the table, optionally filtered to the partitions in `scope`, e.g. `read(dt=days)`."""
        df = self.spark.table(self.name)
        return df.filter(_partition_predicate(scope)) if scope else df

    def days(self) -> set[date]:
        """Return the partition dates. The first partition column must be a date."""
        # Spark formats years outside Python's range with a sign or as 0000, so they sort before `date.min`.
        return {
            date.fromisoformat(day)
            for day, *_ in self._partitions({})
            if day and day >= str(date.min)
        }

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without modifying existing rows."""
        self._insert("INTO", rows, self.refuses)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`."""
        self._insert("OVERWRITE", rows, self.refuses)

    def replace(self, rows: DataFrame, **scope: Collection[Value]) -> None:
        """Overwrite the whole table, or the partitions in `scope`, with `rows`.

        Partitions in scope that receive no rows are cleared. A row outside the scope fails the write,
        since it would otherwise overwrite a partition that the caller did not specify.
        """
        # If an old file survives the write, its partition received no rows. This avoids evaluating `rows` twice.
        old_files = {
            partition: f"{folder}/{name}"
            for partition, folder in self._partitions(scope).items()
            for name in islice(list_folder(self.spark, folder), 1)
        }
        scope_rules = (
            {"outside_partitions": f"({_partition_predicate(scope)}) IS NOT TRUE"}
            if scope
            else {}
        )
        self._insert("OVERWRITE", rows, {**self.refuses, **scope_rules})
        self._clear(
            [
                partition
                for partition, file in old_files.items()
                if exists(self.spark, file)
            ]
        )

    def delete(self, **scope: Collection[Value]) -> None:
        """Delete the partitions in `scope` without reading or writing other partitions."""
        self._clear(self._partitions(scope))

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct key and partition values of the rows that match `keys_df`."""
        existing_df = self.read().select(*keys_df.columns, *self.partition_by)
        return existing_df.join(keys_df, keys_df.columns, "left_semi").distinct()

    def plan_merge(
        self, inserts: DataFrame, deletes: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, set]:
        """Return the merged rows of the affected partitions, and those partitions' values as strings.

        Requires exactly one partition column. Existing rows that match `deletes` on `keys` are dropped
        and `inserts` are added. `deletes` must identify the partitions that contain its keys.
        """
        (column,) = self.partition_by
        inserts = self._completed(inserts)
        deletes = deletes if column in deletes.columns else self._completed(deletes)
        partition_values = collect_partition_values(
            inserts.select(column).union(deletes.select(column)), column
        )
        retained_df = join_null_safe(
            self.read(**{column: partition_values}),
            deletes.select(*keys),
            keys,
            "left_anti",
        )
        return (
            retained_df.unionByName(inserts, allowMissingColumns=True),
            partition_values,
        )

    def merge(
        self, inserts: DataFrame, deletes: DataFrame, keys: Sequence[str]
    ) -> None:
        """Apply the result of `plan_merge`, rewriting only the affected partitions."""
        merged_df, partition_values = self.plan_merge(inserts, deletes, keys)
        if partition_values:
            self.replace(merged_df, **{self.partition_by[0]: partition_values})

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that match `rows` on the first partition column."""
        # Skip evaluating `rows` if the table is empty.
        partition_values = self.partitions_of(rows) if self._partitions({}) else ()
        return self.read(**{self.partition_by[0]: partition_values})

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the values that `rows` would have in the first partition column, as strings."""
        return collect_partition_values(self._completed(rows), self.partition_by[0])

    def _completed(self, rows: DataFrame) -> DataFrame:
        """Fill missing columns that have no default with nulls, then compute the derived columns."""
        input_columns = set(rows.columns)
        null_exprs = {
            name: f"CAST(NULL AS {'STRING' if dtype.startswith('VARCHAR') else dtype})"
            for name, dtype in self.columns.items()
            if name not in input_columns and " DEFAULT " not in dtype
        }
        for exprs in filter(None, (null_exprs, self.derived)):
            rows = rows.withColumns(
                {name: F.expr(expr) for name, expr in exprs.items()}
            )
        return rows

    def _insert(self, mode: str, rows: DataFrame, rejection_rules: Rules) -> None:
        rows = self._completed(rows)
        if rejection_rules:
            # Validate in a projection, because a filter could be pushed down to rows that are never written.
            first_column = rows.columns[0]
            when_clauses = " ".join(
                f"WHEN {condition} THEN raise_error({literal(f'{self.name} refuses a row: {reason}')})"
                for reason, condition in rejection_rules.items()
            )
            rows = rows.withColumn(
                first_column,
                F.expr(f"CASE {when_clauses} ELSE {quoted(first_column)} END"),
            )
        if self.partition_by:
            # Rebalance so that small partitions produce few files and large ones are split across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = _options_clause(
            "WITH", _DYNAMIC_OVERWRITE_OPTIONS if self.overwritten_whole else {}
        )
        self.spark.sql(
            f"INSERT {mode} {self.name} {options} BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )

    def _partitions(
        self, scope: Mapping[str, Collection[Value]]
    ) -> dict[Partition, str]:
        """Map the existing partitions in `scope` to their folders, using only catalog metadata."""
        if not self.partition_by:
            return {}
        partition_filters = {
            column: {None if value is None else str(value) for value in values}
            for column, values in scope.items()
        }
        locations = {}
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            pairs = (segment.split("=", 1) for segment in path.split("/"))
            partition = {
                column: None if value == _NULL_PARTITION else unquote(value)
                for column, value in pairs
            }
            if all(
                partition[column] in values
                for column, values in partition_filters.items()
            ):
                locations[tuple(partition.values())] = f"{self.location}/{path}"
        return locations

    def _clear(self, partitions: Collection[Partition]) -> None:
        """Truncate and then drop partitions, since dropping alone leaves an external table's files in place."""
        data_column = next(
            quoted(name) for name in self.columns if name not in self.partition_by
        )
        specs = [
            _options_clause("PARTITION", dict(zip(self.partition_by, partition)))
            for partition in partitions
        ]
        for spec in specs:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {spec} ({data_column}) SELECT NULL LIMIT 0"
            )
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")


def _options_clause(keyword: str, options: Mapping[str, Value]) -> str:
    assignments = ", ".join(
        f"{name} = {literal(value)}" for name, value in options.items()
    )
    return f"{keyword} ({assignments})" if options else ""


def _partition_predicate(scope: Mapping[str, Collection[Value]]) -> str:
    return " AND ".join(
        null_safe_in(column, values) for column, values in scope.items()
    )
