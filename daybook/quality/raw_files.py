"""Data quality reports for the landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.responses import IS_USABLE, parse_responses


def audit_files(responses: DataFrame) -> DataFrame:
    """Classify every file, identifying error responses and truncated files by name."""
    return parse_responses(responses, with_fields=False).selectExpr(
        "file_name",
        "dt",
        "source_table",
        "status",
        "bigint(array_size(records)) AS record_count",
        "error_type",
    )


def find_paging_gaps(responses: DataFrame) -> DataFrame:
    """Report, per day and source, whether the extract has a first page and followed every continuation token."""
    # Explode record ids and tokens into a common schema so that each body is parsed only once.
    roles_in_body = (
        "array('offered', 'followed') || array_repeat('record', size(records))"
    )
    values_in_body = "array(next_offset, request_offset) || records.id"
    roles = f"array('file') || IF(usable, {roles_in_body}, array())"
    values = f"array(string(NULL)) || IF(usable, {values_in_body}, array())"
    parsed = parse_responses(responses, with_fields=False).withColumn(
        "usable", F.expr(IS_USABLE)
    )
    exploded = parsed.selectExpr(
        "dt",
        "source_table",
        "usable",
        f"inline(arrays_zip({roles}, {values})) AS (role, value)",
    )
    per_value = exploded.groupBy("dt", "source_table", "value").agg(
        F.expr("count_if(role = 'file') AS files"),
        F.expr("count_if(role = 'file' AND usable) AS usable_files"),
        *(
            F.expr(f"bool_or(role = '{role}') AS is_{role}")
            for role in ("record", "offered", "followed")
        ),
    )
    per_extract = per_value.groupBy("dt", "source_table").agg(
        F.expr("sum(files) AS file_count"),
        F.expr("sum(usable_files) AS usable_count"),
        F.expr("count_if(value IS NOT NULL AND is_record) AS record_count"),
        F.expr(
            "count_if(value IS NOT NULL AND is_offered AND NOT is_followed) AS open_tokens"
        ),
        F.expr("bool_or(value IS NULL AND is_followed) AS has_first_page"),
    )
    return per_extract.selectExpr(
        "* EXCEPT (has_first_page)", "has_first_page AND open_tokens = 0 AS complete"
    )


def validate_files(conformed: DataFrame) -> DataFrame:
    """Count invalid records per usable file in conformed `response_records`, accepting files that have none."""
    return (
        conformed.filter(IS_USABLE)
        .groupBy("file_name", "dt", "source_table")
        .agg(
            F.expr("count(position) AS record_count"),
            F.expr("count(position) FILTER (WHERE reasons IS NOT NULL) AS bad_count"),
            F.expr(
                "min(position) FILTER (WHERE reasons IS NOT NULL) AS first_bad_position"
            ),
        )
        .withColumn("accepted", F.expr("bad_count = 0"))
    )
