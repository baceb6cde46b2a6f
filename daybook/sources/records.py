"""Transformations for records from the two source tables, including conversion to and from the API format."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import null_safe_in
from daybook.functions.times import format_utc, is_midnight, parse_utc, shift_day
from daybook.operators.frames import with_column_evaluated_once
from daybook.schemas import (
    ALL_FIELDS,
    APP_TABLE,
    RECORD_SCHEMA,
    SOURCE_FIELDS,
    SOURCE_TABLE_SCHEMAS,
    WEB_TABLE,
)

# A record as returned by the API: field names are uppercase and null fields are omitted.
API_RECORD_SCHEMA = {
    "id": "STRING",
    "createdTime": "STRING",
    "fields": "STRUCT<"
    + ", ".join(f"{name.upper()}: STRING" for name in ALL_FIELDS)
    + ">",
}


def align_to_record_schema(df: DataFrame, source_table: str) -> DataFrame:
    """Align one source's rows to the common record schema, filling the other source's fields with nulls."""
    exprs = {name: name for name in SOURCE_TABLE_SCHEMAS[source_table]} | {
        "source_table": f"'{source_table}'"
    }
    return df.selectExpr(
        *(
            f"{exprs.get(name, 'CAST(NULL AS STRING)')} AS {name}"
            for name in RECORD_SCHEMA
        )
    )


def union_sources(app_events: DataFrame, web_events: DataFrame) -> DataFrame:
    """Union batch or streaming records from both sources, tagging each with its `source_table`."""
    return align_to_record_schema(app_events, APP_TABLE).unionByName(
        align_to_record_schema(web_events, WEB_TABLE)
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_time`: `created_at` in UTC, or null if it is missing or cannot be parsed."""
    return with_column_evaluated_once(records, "event_time", parse_utc("created_at"))


def filter_records_by_day(
    records: DataFrame, days: Collection[date], keep_midnight: bool = False
) -> DataFrame:
    """Return the records created on the given UTC days, adding the date as `dt`.

    The source is queried with exclusive midnight bounds, so by default an event at exactly
    00:00:00 is dropped. `keep_midnight` assigns it to the day that starts at that time.
    """
    if days:
        # UTC offsets are under a day, so a padded range filter on the raw string safely enables file skipping.
        records = records.filter(f"created_at >= '{shift_day(min(days), -1)}'")
        if (upper_bound := shift_day(max(days), 2)) < date.max:
            records = records.filter(f"created_at < '{upper_bound}'")
    timestamped_df = with_event_time(records)
    if not keep_midnight:
        timestamped_df = timestamped_df.filter(~is_midnight(F.col("event_time")))
    dated_df = timestamped_df.selectExpr(
        "* EXCEPT (event_time)", "CAST(event_time AS DATE) AS dt"
    )
    return dated_df.filter(null_safe_in("dt", days))


def to_api_records(records: DataFrame) -> DataFrame:
    """Convert records with a `dt` column to the API format, preserving field values."""
    fields_sql = ", ".join(f"{name} AS {name.upper()}" for name in ALL_FIELDS)
    return records.withColumn("createdTime", format_utc("stored_at")).selectExpr(
        "record_id AS id",
        "createdTime",
        f"struct({fields_sql}) AS fields",
        "dt",
        "source_table",
    )


def from_api_records(df: DataFrame) -> DataFrame:
    """Convert API records back to source records, ignoring fields that the row's source does not have."""
    field_exprs = (
        source_field_sql(name, f"fields.{name.upper()}") for name in ALL_FIELDS
    )
    return df.withColumn("stored_at", parse_utc("createdTime")).selectExpr(
        "* EXCEPT (id, createdTime, fields)", "id AS record_id", *field_exprs
    )


def source_field_sql(name: str, expr: str) -> str:
    """Build SQL that selects `expr` as `name`, or null if the row's source has no such field."""
    in_app, in_web = (
        name in SOURCE_FIELDS[source] for source in (APP_TABLE, WEB_TABLE)
    )
    if in_app and in_web:
        return f"{expr} AS {name}"
    return f"IF(source_table {'=' if in_app else '!='} '{APP_TABLE}', {expr}, NULL) AS {name}"


def map_payload_to_source_field(df: DataFrame) -> DataFrame:
    """Move `payload` to the source-specific JSON column of each row."""
    return df.selectExpr(
        "* EXCEPT (payload)",
        *(source_field_sql(fields[-1], "payload") for fields in SOURCE_FIELDS.values()),
    )
