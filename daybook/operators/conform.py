"""Conform raw text records from both sources to a common typed event schema.

Conforming is a single narrow stage of built-in expressions: no shuffle, no Python UDFs, and the same
code for batch and streaming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import json_values
from daybook.functions.rows import exceeds_byte_limit
from daybook.functions.times import parse_utc
from daybook.operators.frames import with_json_document
from daybook.operators.screening import (
    Rules,
    filter_accepted,
    filter_rejected,
    with_rejection_reasons,
)
from daybook.schemas import (
    ALL_FIELDS,
    APP_TABLE,
    EVENT_COLUMNS,
    EXTRA_METADATA_SCHEMA,
    TEXT_COLUMNS,
    quoted,
)

# SQL expressions for a record's JSON payload and source name, valid for either source table.
PAYLOAD = "coalesce(event_properties, metadata)"
EVENT_SOURCE = f"IF(source_table = '{APP_TABLE}', 'APP', 'WEB')"

_CONFORMED_COLUMNS = (*EVENT_COLUMNS, *EXTRA_METADATA_SCHEMA)
_METADATA_NAMES = [
    name.removeprefix("meta_")
    for name in _CONFORMED_COLUMNS
    if name.startswith("meta_")
]
_METADATA_PATHS = {name: json_values.lower_case_paths(name) for name in _METADATA_NAMES}

# App event properties to extract: three strings, keyed by output column, and two typed values.
_TEXT_PROPERTIES = {
    "ep_questiontype": "questionType",
    "ep_screen": "screen",
    "ep_label": "label",
}
_SESSION_ID = "properties.session_id"
_BACKGROUND = "properties.from_background"
_PROPERTIES = "STRUCT<questionType: {0}, screen: {0}, label: {0}, session_id: VARIANT, from_background: VARIANT>"

_IS_UNPARSED = f"{PAYLOAD} IS NOT NULL AND NOT is_object"

# Reject values that are present but cannot be parsed as the expected type. Missing values are allowed.
MALFORMED_RULES: Rules = {
    "bad_time": "created_at IS NOT NULL AND event.created_at IS NULL",
    "bad_json": f"{_IS_UNPARSED} AND NOT {json_values.is_json_object(PAYLOAD)}",
    # Valid JSON beyond VARIANT limits: about 1,000 nesting levels or digits, or a string of 20 million characters.
    "beyond_json_limits": f"{_IS_UNPARSED} AND {json_values.is_json_object(PAYLOAD)}",
    "bad_session_id": f"{json_values.has_value(_SESSION_ID)} AND event.ep_session_id IS NULL",
    "bad_from_background": f"{json_values.has_value(_BACKGROUND)} AND event.ep_from_background IS NULL",
}

# Reject malformed records and those that violate the event table's constraints: id, timestamp and size limits.
UNLOADABLE_RULES: Rules = {
    "null_id": "id IS NULL",
    **MALFORMED_RULES,
    "bad_time": "event.created_at IS NULL",
    "too_long": exceeds_byte_limit(f"event.{name}" for name in TEXT_COLUMNS),
}

# For records landed in a `dt` partition: also reject events whose date differs from `dt`.
UNLOADABLE_ON_DAY_RULES: Rules = {
    **UNLOADABLE_RULES,
    "off_day": "CAST(event.created_at AS DATE) != dt",
}


def conform(records: DataFrame, rules: Rules = MALFORMED_RULES) -> DataFrame:
    """Parse and validate records; split the result with `select_conformed_events` and `rejected_records`.

    Each row holds either its typed `event` or, if `rules` reject it, its `reasons` and `original`
    fields, so persisting the result for two writes stores each record only once. Columns that are not
    source fields, such as `record_id` or `dt`, pass through.
    """
    df = with_json_document(records, PAYLOAD).withColumns(
        {
            "utc": parse_utc("created_at"),
            "event_source": F.expr(EVENT_SOURCE),
        }
    )
    properties = json_values.cast_document("document", _PROPERTIES.format("STRING"))
    metadata = json_values.cast_document(
        "document", json_values.build_string_schema(sum(_METADATA_PATHS.values(), []))
    )
    df = df.selectExpr(
        "* EXCEPT (document)",
        f"IF(is_object AND event_source = 'APP', {properties}, NULL) AS properties",
        f"IF(is_object AND event_source = 'WEB', {metadata}, NULL) AS declared",
    )
    fields = ", ".join(
        "utc AS created_at" if name == "created_at" else name
        for name in _CONFORMED_COLUMNS
    )
    df = _with_metadata(_with_properties(df)).selectExpr(
        "*", f"struct({fields}) AS event"
    )
    df = with_rejection_reasons(df, rules)
    return df.selectExpr(
        *(name for name in records.columns if name not in ALL_FIELDS),
        "reasons",
        "IF(reasons IS NULL, event, NULL) AS event",
        f"IF(reasons IS NULL, NULL, struct({', '.join(ALL_FIELDS)})) AS original",
    )


def select_conformed_events(
    conformed: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the rows accepted by `conform`: `passthrough_columns` followed by the typed event columns."""
    return filter_accepted(conformed).select(*passthrough_columns, "event.*")


def rejected_records(conformed: DataFrame) -> DataFrame:
    """Return the rows rejected by `conform`, with their original fields and rejection `reasons`."""
    return filter_rejected(conformed).selectExpr(
        "* EXCEPT (event, original)", "original.*"
    )


def _with_properties(df: DataFrame) -> DataFrame:
    """Add the `ep_` columns. The few records whose text properties may not be strings are reparsed as VARIANT."""
    needs_reparse = " OR ".join(
        json_values.may_be_non_string(f"properties.{key}")
        for key in _TEXT_PROPERTIES.values()
    )
    typed_sql = json_values.cast_document(
        json_values.parse_numbers_as_strings(PAYLOAD), _PROPERTIES.format("VARIANT")
    )

    def build_text_sql(key: str) -> str:
        strict_sql = json_values.as_text(f"typed.{key}")
        return f"IF(typed IS NULL, properties.{key}, {strict_sql})"

    return df.selectExpr(
        "*", f"IF({needs_reparse}, {typed_sql}, NULL) AS typed"
    ).selectExpr(
        "*",
        *(
            f"{build_text_sql(key)} AS {column}"
            for column, key in _TEXT_PROPERTIES.items()
        ),
        f"{json_values.as_bigint(_SESSION_ID)} AS ep_session_id",
        f"{json_values.as_boolean(_BACKGROUND)} AS ep_from_background",
    )


def _with_metadata(df: DataFrame) -> DataFrame:
    """Add the `meta_` columns, matching nested, dotted or flat web metadata keys case-insensitively.

    Nearly all records have lower-case keys and plain strings, which the declared schema handles.
    Only the rest need a full traversal of the document.
    """

    def build_lenient_sql(name: str) -> str:
        candidate_paths = (
            "declared." + ".".join(map(quoted, path)) for path in _METADATA_PATHS[name]
        )
        return f"coalesce({', '.join(candidate_paths)})"

    def build_text_sql(name: str) -> str:
        return f"IF(walked IS NULL, {build_lenient_sql(name)}, {json_values.get_best_match('walked', name)})"

    non_string_checks = [
        json_values.may_be_non_string(build_lenient_sql(name))
        for name in _METADATA_NAMES
    ]
    needs_traversal = " OR ".join(
        [*non_string_checks, json_values.may_have_unnormalised_keys(PAYLOAD)]
    )
    traversal_sql = json_values.extract_matching_values(PAYLOAD, _METADATA_NAMES)
    df = df.selectExpr(
        "*",
        f"IF(declared IS NOT NULL AND ({needs_traversal}), {traversal_sql}, NULL) AS walked",
    )
    return df.selectExpr(
        "*", *(f"{build_text_sql(name)} AS meta_{name}" for name in _METADATA_NAMES)
    )
