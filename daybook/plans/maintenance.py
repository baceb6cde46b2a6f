"""Event table maintenance outside of full-day loads. Each operation rewrites only the affected partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import exceeds_byte_limit
from daybook.functions.times import date_range
from daybook.operators.calendar import collect_distinct_dates
from daybook.operators.screening import TABLE_CONSTRAINT_RULES
from daybook.operators.sequence import SEQUENCE_INPUT_COLUMNS, diff_row_counts
from daybook.operators.versions import get_latest_versions, find_rows_with_duplicate_ids
from daybook.plans import steps
from daybook.quality.gates import enforce_checks, build_unique_ids_check
from daybook.schemas import EVENT_COLUMNS, STORED_EVENT_SCHEMA
from daybook.session import materialize
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse


def import_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Import historical events into the event table, preserving their load timestamps.

    The partitions covered by `history` are overwritten, so the import is idempotent.
    """
    events = steps.screen(
        warehouse, "import", history, TABLE_CONSTRAINT_RULES, days=None
    )
    warehouse.events.overwrite_partitions(events.select(*STORED_EVENT_SCHEMA))


def delete_days(table: Table, first: date, last: date) -> None:
    """Delete the partitions from `first` through `last` without reading any rows. Null-dated events are kept."""
    table.delete(event_date=date_range(first, last))


def upsert_by_id(warehouse: Warehouse, increment: DataFrame) -> DataFrame:
    """Upsert the latest version of each id in `increment`, replacing its existing rows in any partition.

    Returns each written id with its `outcome`: `inserted` or `updated`.
    """
    valid_events = steps.screen(
        warehouse, "upsert", increment, TABLE_CONSTRAINT_RULES, days=None
    )
    latest = materialize(
        get_latest_versions(valid_events.select(*EVENT_COLUMNS), "created_at").drop(
            "row_count"
        )
    )
    matched = materialize(warehouse.events.locate(latest.select("id")))
    warehouse.events.merge(steps.stamped(latest), matched, ["id"])
    updated = matched.selectExpr("id", "'updated' AS outcome").distinct()
    return materialize(
        latest.select("id").join(updated, "id", "left").fillna({"outcome": "inserted"})
    )


def append_new_events(warehouse: Warehouse, processed: DataFrame) -> DataFrame:
    """Deduplicate processed events by id, then append and return those not already in the event table."""
    valid_events = steps.screen(
        warehouse, "append", processed, TABLE_CONSTRAINT_RULES, days=None
    )
    candidates = materialize(
        get_latest_versions(valid_events.select(*EVENT_COLUMNS, "dt"), "dt").select(
            *EVENT_COLUMNS
        )
    )
    existing_ids = warehouse.events.locate(candidates.select("id"))
    new_events = materialize(candidates.join(existing_ids, "id", "left_anti"))
    warehouse.events.append(new_events)
    return new_events


def deduplicate(warehouse: Warehouse) -> DataFrame:
    """Keep only the most recently loaded row per id. Returns the deduplicated ids with their `removed_count`."""
    table = warehouse.events
    duplicates = materialize(find_rows_with_duplicate_ids(table.read()))
    latest = materialize(get_latest_versions(duplicates, "insert_dtime"))
    table.merge(
        latest.drop("row_count"),
        duplicates.select("id", "event_date").distinct(),
        ["id"],
    )
    enforce_checks(build_unique_ids_check("target_id_unique", table.read()))
    return latest.selectExpr("id", "row_count - 1 AS removed_count")


def add_event_columns(
    warehouse: Warehouse, processed: DataFrame, columns: Sequence[str]
) -> None:
    """Add string `columns` to the event table and backfill them by id from processed events.

    If an id has several values within the table's byte limit, the minimum is used. Later loads and
    reloads populate the columns that exist in the processed zone.
    """
    table = warehouse.events
    table.add_columns(dict.fromkeys(columns, "STRING"))
    lookup_columns = [f"found_{name}" for name in columns]
    min_exprs = (
        F.expr(f"min(IF({exceeds_byte_limit([name])}, NULL, {name})) AS found_{name}")
        for name in columns
    )
    lookup = materialize(
        processed.groupBy("id").agg(*min_exprs).dropna(how="all", subset=lookup_columns)
    )
    affected_days = collect_distinct_dates(
        table.locate(lookup.select("id")), "event_date"
    )
    backfilled = table.read(event_date=affected_days).join(lookup, "id", "left")
    backfilled = backfilled.withColumns(
        {name: F.coalesce(f"found_{name}", name) for name in columns}
    )
    table.overwrite_partitions(backfilled.drop(*lookup_columns))


def load_and_update_sequence(warehouse: Warehouse, day: date) -> DataFrame:
    """Overwrite `day` with the staged increment and update the sequence only for users whose events changed.

    Returns the `diff_row_counts` of the sequence. A failed write leaves its table unchanged. The
    sequence is written first so that, if the job fails between the two writes, a retry can still
    identify the affected users from the old event partition.
    """
    increment = steps.validate_increment(warehouse, day)
    changed_events = diff_row_counts(
        warehouse.events.read(event_date=[day]), increment, SEQUENCE_INPUT_COLUMNS
    )
    other_days = warehouse.events.read().filter(~F.col("event_date").eqNullSafe(day))
    new_events = other_days.select(*SEQUENCE_INPUT_COLUMNS).unionByName(
        increment.select(*SEQUENCE_INPUT_COLUMNS)
    )
    sequence_changes = steps.update_sequence(warehouse, changed_events, new_events)
    steps.replace_days(warehouse, increment, [day])
    return sequence_changes
