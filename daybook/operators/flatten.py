"""Pivot to wide tables whose columns are inferred from the data rather than from an allow-list."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import quoted

# Parquet footers and query plans grow with the column count, so wider schemas are split across several tables.
COLUMNS_PER_GROUP = 500

# Prefix for a column name that is empty or collides with a key column. Flattened names never contain a dot.
_ESCAPE_PREFIX = "field."


def pivot_in_column_groups(
    df: DataFrame, keys: Sequence[str], columns_per_group: int = COLUMNS_PER_GROUP
) -> Iterator[DataFrame]:
    """Apply `pivot_cells` in groups, yielding tables of about `columns_per_group` columns that join on `keys`.

    Column names are assigned to groups by hash and collected one group at a time. The first group
    contains every row; the others contain only rows with a cell in that group. Cache an expensive input.
    """
    names = df.selectExpr("explode(map_keys(cells)) AS name").distinct()
    num_groups = max(-(-names.count() // columns_per_group), 1)
    for group in range(num_groups):
        group_df = df.withColumn(
            "cells",
            F.expr(
                f"map_filter(cells, (name, _) -> pmod(xxhash64(name), {num_groups}) = {group})"
            ),
        )
        yield pivot_cells(
            group_df.filter("size(cells) > 0") if group else group_df, keys
        )


def pivot_cells(
    df: DataFrame, keys: Sequence[str], names: Iterable[str] | None = None
) -> DataFrame:
    """Pivot the `cells` map into one string column for each of `names` (default: all map keys in the data)."""
    if names is None:
        names = sorted(
            name
            for (name,) in df.selectExpr("explode(map_keys(cells))")
            .distinct()
            .collect()
        )
    aliases = {
        name: _ESCAPE_PREFIX + name if not name or name in keys else name
        for name in names
    }
    return df.select(
        *keys, *(F.col("cells")[name].alias(column) for name, column in aliases.items())
    )


def unpivot_non_null_cells(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the output of `pivot_cells` into `column_name` and `value`, dropping null values."""
    columns = [name for name in wide_df.columns if name not in keys]
    names = F.lit([name.removeprefix(_ESCAPE_PREFIX) for name in columns])
    cells = F.map_from_arrays(names, F.array(*map(quoted, columns))).cast(
        "map<string, string>"
    )
    return wide_df.select(*keys, F.explode(cells).alias("column_name", "value")).filter(
        "value IS NOT NULL"
    )
