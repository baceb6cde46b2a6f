"""Builders for row-level SQL expressions."""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from daybook.functions.times import as_utc
from daybook.schemas import MAX_TEXT_BYTES, TEXT_COLUMNS

Value = date | datetime | int | str | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. A `datetime` becomes a TIMESTAMP_NTZ in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{as_utc(value)}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def null_safe_in(column: str, values: Collection[Value]) -> str:
    """Build an IN predicate that allows partition pruning and also matches null if `values` contains None."""
    non_null_literals = ", ".join(
        sorted(literal(value) for value in values if value is not None)
    )
    condition = f"{column} IN ({non_null_literals})" if non_null_literals else "false"
    return f"({condition} OR {column} IS NULL)" if None in values else condition


def exceeds_byte_limit(columns: Iterable[str] = TEXT_COLUMNS) -> str:
    """Build a predicate that is true if any of the text columns exceeds the warehouse's byte limit."""
    return (
        "("
        + " OR ".join(f"octet_length({name}) > {MAX_TEXT_BYTES}" for name in columns)
        + ")"
    )


def nulls_last_sort_key(columns: Iterable[str]) -> str:
    """Build a struct sort key equivalent to ordering by each column with NULLS LAST."""
    fields = (f"'{name}_is_null', {name} IS NULL, '{name}', {name}" for name in columns)
    return f"named_struct({', '.join(fields)})"


def fingerprint(columns: Iterable[str]) -> str:
    """Hash the columns with SHA-256, distinguishing nulls from empty strings and preserving microseconds."""
    options = """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'true')"""
    return f"unhex(sha2(to_json(struct({', '.join(columns)}), {options}), 256))"
