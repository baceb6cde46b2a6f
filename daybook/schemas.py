"""Table schemas, declared as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

APP_TABLE, WEB_TABLE = "app_events", "web_events"
EVENT_SOURCES = ("APP", "WEB")

# Maximum length of a text value in the event table, in UTF-8 bytes.
MAX_TEXT_BYTES = 256

# Schema of a conformed event, in table column order.
EVENT_SCHEMA = {
    "id": "STRING",
    "created_at": "TIMESTAMP_NTZ",
    "device_id": "STRING",
    "ip_address": "STRING",
    "user_id": "STRING",
    "uuid": "STRING",
    "event_type": "STRING",
    "platform": "STRING",
    "device_type": "STRING",
    "event_source": "STRING",
    "ep_questiontype": "STRING",
    "ep_session_id": "BIGINT",
    "ep_screen": "STRING",
    "ep_from_background": "BOOLEAN",
    "ep_label": "STRING",
    "user_email": "STRING",
    "meta_browser_user_agent": "STRING",
    "meta_page_origin": "STRING",
    "meta_page_path": "STRING",
    "meta_page_title": "STRING",
    "meta_page_url": "STRING",
    "meta_page_search": "STRING",
}
EVENT_COLUMNS = tuple(EVENT_SCHEMA)
TEXT_COLUMNS = tuple(
    name for name, sql_type in EVENT_SCHEMA.items() if sql_type == "STRING"
)

STORED_EVENT_SCHEMA = {**EVENT_SCHEMA, "insert_dtime": "TIMESTAMP_NTZ"}

# Web metadata columns kept in the processed zone but absent from the event table's initial schema.
EXTRA_METADATA_SCHEMA = {
    "meta_page_referrer": "STRING",
    "meta_browser_language": "STRING",
}
PROCESSED_EVENT_SCHEMA = {**EVENT_SCHEMA, **EXTRA_METADATA_SCHEMA, "dt": "DATE"}

SEQUENCE_COLUMNS = ("event_id", "user_id", "event_previous_id", "event_next_id")

# Fields of each source, all strings. The last field of each source holds a JSON object.
_SHARED_FIELDS = (
    "id",
    "created_at",
    "device_id",
    "ip_address",
    "user_id",
    "uuid",
    "event_type",
)
SOURCE_FIELDS = {
    APP_TABLE: (*_SHARED_FIELDS, "platform", "device_type", "event_properties"),
    WEB_TABLE: (*_SHARED_FIELDS, "user_email", "metadata"),
}
ALL_FIELDS = tuple(dict.fromkeys(SOURCE_FIELDS[APP_TABLE] + SOURCE_FIELDS[WEB_TABLE]))

_RECORD_HEADER_SCHEMA = {"record_id": "STRING", "stored_at": "TIMESTAMP_NTZ"}
SOURCE_TABLE_SCHEMAS = {
    source: {**_RECORD_HEADER_SCHEMA, **dict.fromkeys(fields, "STRING")}
    for source, fields in SOURCE_FIELDS.items()
}

# Unified schema for a record from either source; fields specific to the other source are null.
RECORD_SCHEMA = {
    "source_table": "STRING",
    **_RECORD_HEADER_SCHEMA,
    **dict.fromkeys(ALL_FIELDS, "STRING"),
}

# Fields of a record stored outside the source tables; `payload` holds either source's JSON string.
_RAW_FIELDS_SCHEMA = dict.fromkeys(
    (*_SHARED_FIELDS, "platform", "device_type", "user_email", "payload"), "STRING"
)
QUARANTINED_RECORD_SCHEMA = {
    "quarantine_id": "BIGINT",
    "source_table": "STRING",
    "record_id": "STRING",
    "quarantined_at": "TIMESTAMP_NTZ",
    **_RAW_FIELDS_SCHEMA,
}
# A correction contains the full record, not just the changed fields.
CORRECTION_SCHEMA = {
    "correction_id": "BIGINT",
    "quarantine_id": "BIGINT",
    "corrected_at": "TIMESTAMP_NTZ",
    **_RAW_FIELDS_SCHEMA,
}

# One source API response, with the body exactly as it was received.
RESPONSE_SCHEMA = {
    "file_name": "STRING",
    "landed_at": "TIMESTAMP_NTZ",
    "request_offset": "STRING",
    "body": "STRING",
    "dt": "DATE",
    "source_table": "STRING",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for CREATE TABLE and `DataFrameReader.schema`."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
