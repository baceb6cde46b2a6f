"""ETL steps for a load: source -> raw zone -> processed zone -> staging -> event table -> sequence.

Each step processes any number of days in one Spark job. Steps are idempotent: each overwrites
exactly those days in its output, even when there are no rows to write.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import null_safe_in, exceeds_byte_limit, literal
from daybook.functions.times import UTC_NOW
from daybook.operators.conform import (
    UNLOADABLE_ON_DAY_RULES,
    conform,
    select_conformed_events,
    rejected_records,
)
from daybook.operators.frames import collect_partition_values, join_null_safe
from daybook.operators.screening import (
    DATE_MISMATCH_RULES,
    TABLE_CONSTRAINT_RULES,
    Rules,
    filter_accepted,
    filter_rejected,
    with_rejection_reasons,
)
from daybook.operators.sequence import (
    SEQUENCE_INPUT_COLUMNS,
    diff_row_counts,
    build_dated_sequence,
)
from daybook.quality.gates import (
    CheckFailed,
    QualityCheck,
    enforce_checks,
    build_ids_present_check,
)
from daybook.quality.raw_files import validate_files
from daybook.schemas import EVENT_COLUMNS, SEQUENCE_COLUMNS
from daybook.session import cached, materialize, scratch_tables
from daybook.sources.records import (
    from_api_records,
    filter_records_by_day,
    to_api_records,
)
from daybook.sources.responses import (
    HAS_RECORD,
    parse_responses,
    refused_files,
    response_records,
)
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse

Days = Collection[date]

_DAY_LOAD_RULES: Rules = {**TABLE_CONSTRAINT_RULES, **DATE_MISMATCH_RULES}


def extract(
    warehouse: Warehouse, records: DataFrame, days: Days, keep_midnight: bool = False
) -> None:
    """Land the source records created on `days` in the raw zone, unprocessed."""
    warehouse.raw_records.replace(
        to_api_records(filter_records_by_day(records, days, keep_midnight)), dt=days
    )


def land_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write API responses to the raw zone, overwriting the day and source partitions they cover."""
    warehouse.raw_responses.overwrite_partitions(responses)


def process_records(warehouse: Warehouse, days: Days) -> None:
    """Conform the records landed by `extract` into the processed zone, quarantining invalid ones."""
    with cached(conform_extracted(warehouse, days)) as conformed:
        write_conformed(warehouse, conformed, days)


def process_responses(
    warehouse: Warehouse,
    days: Days,
    rules: Rules = UNLOADABLE_ON_DAY_RULES,
    zone: Table | None = None,
) -> None:
    """Conform landed API responses into the processed zone, recording rejected files and records.

    `zone` defaults to the warehouse's `raw_responses`; `compacted_responses` can be passed instead.
    """
    with cached(
        _conform_responses(zone or warehouse.raw_responses, days, rules)
    ) as conformed:
        warehouse.refused_files.replace(refused_files(conformed), dt=days)
        write_conformed(warehouse, conformed.filter(HAS_RECORD), days)


def process_responses_strictly(
    warehouse: Warehouse, days: Days, rules: Rules, fail: bool = False
) -> DataFrame:
    """Like `process_responses`, but reject any file with an invalid record. Return per-file validation results.

    If `fail` is set, a rejected file raises `CheckFailed` before anything is written.
    """
    with cached(_conform_responses(warehouse.raw_responses, days, rules)) as conformed:
        validation_results = materialize(validate_files(conformed))
        invalid_files = validation_results.filter("NOT accepted").select(
            "file_name", "dt", "source_table"
        )
        rejected_files = refused_files(conformed).unionByName(
            invalid_files.selectExpr("*", "'bad_records' AS status"),
            allowMissingColumns=True,
        )
        if fail and (first_rejected := rejected_files.orderBy("file_name").first()):
            raise CheckFailed(
                "raw_files_valid",
                f"{first_rejected.file_name} is refused ({first_rejected.status})",
            )
        records = conformed.filter(HAS_RECORD)
        valid_file_records = records.join(
            invalid_files.select("file_name"), "file_name", "left_anti"
        )
        warehouse.refused_files.replace(rejected_files, dt=days)
        warehouse.rejected_records.replace(select_quarantine_records(records), dt=days)
        warehouse.processed.replace(
            select_conformed_events(valid_file_records, "dt"), dt=days
        )
    return validation_results


def stage(warehouse: Warehouse, days: Days) -> None:
    """Overwrite staging with the valid processed events for `days`, and fail if it ends up empty."""
    increment = screen(
        warehouse,
        "stage",
        warehouse.processed.read(dt=days),
        TABLE_CONSTRAINT_RULES,
        days,
    )
    increment = select_event_table_columns(warehouse, increment)
    warehouse.staging.add_columns(dict(increment.dtypes))
    warehouse.staging.replace(increment)
    enforce_checks(QualityCheck("staging_not_empty", warehouse.staging.read()))


def load_increment(warehouse: Warehouse, day: date) -> None:
    """Overwrite one event table partition with the staged increment; fail first if it has no valid rows."""
    enforce_checks(QualityCheck("staging_not_empty", warehouse.staging.read()))
    increment = validate_increment(warehouse, day)
    enforce_checks(QualityCheck("increment_not_empty", increment))
    replace_days(warehouse, increment, [day])


def replace_days(warehouse: Warehouse, events: DataFrame, days: Days) -> None:
    """Overwrite the event table partitions for `days` with `events`, and verify that every id was loaded."""
    warehouse.events.replace(
        select_event_table_columns(warehouse, events), event_date=days
    )
    enforce_checks(
        build_ids_present_check(
            "increment_complete", events, warehouse.events.read(event_date=days)
        )
    )


def rebuild_sequence(
    warehouse: Warehouse, events: DataFrame | None = None, may_be_empty: bool = False
) -> None:
    """Fully rebuild the sequence table from `events`, which defaults to the warehouse's event table.

    The existing sequence stays in place until the new one is complete.
    """
    warehouse.sequence.replace(
        build_dated_sequence(warehouse.events.read() if events is None else events)
    )
    if not may_be_empty:
        enforce_checks(QualityCheck("sequence_not_empty", warehouse.sequence.read()))


def update_sequence(
    warehouse: Warehouse, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Recompute the sequence for `users` (user_id) from `events`, and return its net `diff_row_counts`.

    Only date partitions with a changed link are rewritten, and other users' rows keep their load timestamps.
    """
    with scratch_tables(warehouse.spark) as save_scratch:
        users = save_scratch(users.select("user_id").dropna().distinct())
        new_sequence = save_scratch(
            build_dated_sequence(
                save_scratch(
                    events.join(users, "user_id", "left_semi").select(
                        *SEQUENCE_INPUT_COLUMNS
                    )
                )
            )
        )
        old_sequence = warehouse.sequence.read().join(users, "user_id", "left_semi")
        changes = materialize(
            diff_row_counts(
                old_sequence, new_sequence, (*SEQUENCE_COLUMNS, "event_date")
            )
        )
        days = collect_partition_values(changes, "event_date")
        other_user_rows = warehouse.sequence.read(event_date=days).join(
            users, "user_id", "left_anti"
        )
        warehouse.sequence.replace(
            other_user_rows.unionByName(
                stamped(new_sequence.filter(null_safe_in("event_date", days)))
            ),
            event_date=days,
        )
    net_changes = changes.groupBy(*SEQUENCE_COLUMNS).agg(
        F.sum("copies_change").alias("copies_change")
    )
    return net_changes.filter("copies_change != 0")


def select_event_table_columns(
    warehouse: Warehouse, events: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the event columns and any metadata columns added to the event table, nulling oversized added values."""
    extra_metadata = [
        name
        for name in events.columns
        if name.startswith("meta_") and name not in EVENT_COLUMNS
    ]
    target_columns = warehouse.events.read().columns if extra_metadata else []
    metadata_exprs = (
        f"IF({exceeds_byte_limit([name])}, NULL, {name}) AS {name}"
        for name in extra_metadata
        if name in target_columns
    )
    return events.selectExpr(*EVENT_COLUMNS, *metadata_exprs, *extra_columns)


def stamped(rows: DataFrame) -> DataFrame:
    """Add the load timestamp. New rows cannot rely on the column default when written with existing rows."""
    return rows.withColumn("insert_dtime", F.expr(UTC_NOW))


def screen(
    warehouse: Warehouse, step: str, events: DataFrame, rules: Rules, days: Days | None
) -> DataFrame:
    """Quarantine the conformed events that violate `rules`, and return the valid ones.

    With `days`, the step's quarantined rows are overwritten for those days, by each event's `dt`.
    Otherwise only rows not yet quarantined are appended. Both modes are idempotent.
    """
    validated = with_rejection_reasons(events, rules)
    rejected = filter_rejected(validated).selectExpr("*", f"{literal(step)} AS step")
    quarantine = warehouse.rejected_events
    columns = [*EVENT_COLUMNS, "reasons", "step"]
    if days is None:
        existing = quarantine.read(step=[step]).select(*EVENT_COLUMNS).distinct()
        quarantine.append(
            join_null_safe(
                rejected.select(columns), existing, EVENT_COLUMNS, "left_anti"
            )
        )
    else:
        quarantine.replace(rejected.select(*columns, "dt"), step=[step], dt=days)
    return filter_accepted(validated)


def validate_increment(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the staged events that are valid for `day`, and quarantine the rest."""
    staged = warehouse.staging.read().selectExpr("*", f"{literal(day)} AS dt")
    return screen(warehouse, "load", staged, _DAY_LOAD_RULES, [day])


def validate_processed(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return the processed events that are valid for their partition date, and quarantine the rest."""
    return screen(
        warehouse, "load", warehouse.processed.read(dt=days), _DAY_LOAD_RULES, days
    )


def read_valid_processed(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return the same events as `validate_processed`, without writing to quarantine."""
    return filter_accepted(
        with_rejection_reasons(warehouse.processed.read(dt=days), _DAY_LOAD_RULES)
    )


def conform_extracted(warehouse: Warehouse, days: Days) -> DataFrame:
    """Conform the records landed by `extract` for `days`, applying the event table's rules."""
    return conform(read_extracted_records(warehouse, days), UNLOADABLE_ON_DAY_RULES)


def read_extracted_records(warehouse: Warehouse, days: Days) -> DataFrame:
    """Read the records landed by `extract` or the continuous load for `days`."""
    return from_api_records(warehouse.raw_records.read(dt=days).drop("delivery"))


def write_conformed(
    warehouse: Warehouse, conformed: DataFrame, days: Days, spared: Days = ()
) -> None:
    """Overwrite the quarantine and processed partitions for `days`, skipping processed partitions in `spared`."""
    days_to_write = set(days) - set(spared)
    events = select_conformed_events(conformed, "dt")
    warehouse.processed.replace(
        events.filter(null_safe_in("dt", days_to_write)) if spared else events,
        dt=days_to_write,
    )
    warehouse.rejected_records.replace(select_quarantine_records(conformed), dt=days)


def select_quarantine_records(conformed: DataFrame) -> DataFrame:
    """Return the rejected records of conformed responses, without the file-level status columns."""
    return rejected_records(conformed).drop("status", "error_type")


def _conform_responses(zone: Table, days: Days, rules: Rules) -> DataFrame:
    return conform(response_records(parse_responses(zone.read(dt=days))), rules)
