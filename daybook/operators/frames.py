"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import json_values
from daybook.functions.rows import Value, literal


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not push
    filters through the generator that produces their input.
    """
    return df.withColumn(name, value).withColumn(
        name, F.expr(f"explode(array({name}))")
    )


def with_json_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `document` and add `is_object`: whether it is a single complete JSON object."""
    parsed = df.selectExpr("*", f"{json_values.parse_document(json_col)} AS document")
    return parsed.selectExpr(
        "*", f"{json_values.is_single_object('document', json_col)} AS is_object"
    )


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so that reading it needs no Python worker."""
    values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    if not values_sql:
        return create_literal_df(spark, schema, [[None] * len(schema)]).limit(0)
    casts = (
        f"CAST(col{i} AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(schema.items(), start=1)
    )
    return spark.sql(f"VALUES {values_sql}").selectExpr(*casts)


def collect_partition_values(df: DataFrame, column: str) -> set[str | None]:
    """Collect distinct partition values as strings, since Spark supports dates that Python cannot represent."""
    return {
        value
        for (value,) in df.select(F.col(column).cast("string")).distinct().collect()
    }


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, with an aggregate that has one row per key.

    AQE splits a skewed partition only if both sides of a join come directly from a shuffle, and a
    plain join would reuse the aggregate's partitioning instead. A null-safe join hashes its keys
    differently, which forces another shuffle of the small side and enables the split.
    """
    return join_null_safe(df, lookup_df.dropna(subset=keys), keys, how)


def with_count_below(
    df: DataFrame, name: str, array_col: str, predicate: str, max_size: int
) -> DataFrame:
    """Add the count of elements in the sorted `array_col` that satisfy `predicate`, such as `<= time`.

    A null array gives 0. The binary search is unrolled so that it stays in generated code, where
    the array is not copied.
    """
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        increment = (
            f"IF(get({array_col}, {name} + {2**bit - 1}) {predicate}, {2**bit}, 0)"
        )
        df = df.withColumn(name, F.expr(f"{name} + {increment}"))
    return df


def unpivot_as_text(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `value_cols` into `column_name` and a string `value`, keeping `id_cols`."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in value_cols)
    return df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {stack_args}) AS (column_name, value)"
    )
