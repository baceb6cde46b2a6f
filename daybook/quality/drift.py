"""Schema drift reports for the sources' JSON columns, whose keys change without notice."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daybook.functions.json_leaves import extract_leaf_types
from daybook.functions.json_values import is_json_object, normalise_to_shape
from daybook.operators.conform import PAYLOAD


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Return the record count and first and last day seen for each source, key path and value type."""
    day = F.col("stored_at").cast("date")
    shapes = _group_by_json_shape(records, PAYLOAD, "source_table").agg(
        F.count("*").alias("records"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    leaves = shapes.withColumn("leaves", extract_leaf_types("shape")).selectExpr(
        "* EXCEPT (shape, leaves)",
        "inline(array_distinct(arrays_zip(leaves.key_path, leaves.json_type))) AS (key_path, json_type)",
    )
    return leaves.groupBy("source_table", "key_path", "json_type").agg(
        F.sum("records").alias("record_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def find_name_collisions(web_events: DataFrame) -> DataFrame:
    """Find the `meta_` columns that multiple spellings of a metadata key would be flattened into.

    `clash_count` is the number of records that contain at least two of the spellings.
    """
    shapes = (
        _group_by_json_shape(web_events, "metadata")
        .count()
        .withColumn("leaves", extract_leaf_types("shape"))
    )
    non_object_leaves = shapes.selectExpr(
        "count", "filter(leaves, leaf -> leaf.json_type != 'object') AS leaves"
    )
    per_shape = non_object_leaves.selectExpr(
        "*", "explode(array_distinct(leaves.name)) AS name"
    ).selectExpr(
        "count",
        "'meta_' || name AS column_name",
        "array_distinct(filter(leaves, leaf -> leaf.name = name).spelling) AS own",
    )
    spellings = per_shape.selectExpr("*", "posexplode(own) AS (place, spelling)")
    return (
        spellings.groupBy("column_name")
        .agg(
            F.expr("sort_array(collect_set(spelling)) AS spellings"),
            F.expr("sum(IF(place = 0, count, 0)) AS record_count"),
            F.expr("sum(IF(place = 1, count, 0)) AS clash_count"),
        )
        .filter("size(spellings) > 1")
    )


def _group_by_json_shape(records: DataFrame, json_expr: str, *keys: str) -> GroupedData:
    """Group JSON objects by `shape`. There are few distinct shapes, so all per-record work stays in the JVM."""
    return records.filter(is_json_object(json_expr)).groupBy(
        *keys, F.expr(normalise_to_shape(json_expr)).alias("shape")
    )
