"""End-to-end load pipelines: daily, quality-gated, backfill, replay, reload, resumable and late-arrival loads."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import null_safe_in, literal
from daybook.functions.times import as_utc, date_range
from daybook.operators.calendar import collect_distinct_dates
from daybook.operators.conform import (
    UNLOADABLE_ON_DAY_RULES,
    conform,
    select_conformed_events,
)
from daybook.operators.frames import join_skewed_lookup, create_literal_df
from daybook.plans import steps
from daybook.plans.steps import Days
from daybook.quality.gates import (
    CheckFailed,
    QualityCheck,
    enforce_checks,
    build_ids_present_check,
)
from daybook.session import cached, materialize
from daybook.sources.records import filter_records_by_day
from daybook.sources.responses import (
    HAS_RECORD,
    IS_USABLE,
    parse_responses,
    refused_files,
    response_records,
)
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse

_ARRIVALS_WATERMARK_KEY = "arrivals_loaded_until"


class DayLoadResult(NamedTuple):
    """Data quality gate result for one day. The status is `loaded`, `stopped` or `empty`."""

    day: date
    record_count: int
    rejected_count: int
    status: str


def get_load_date(run_date: date) -> date:
    """Return the day before `run_date`, since a run starts just after midnight and loads the previous day."""
    return run_date - timedelta(days=1)


def run_daily_load(
    warehouse: Warehouse,
    records: DataFrame,
    run_date: date,
    keep_midnight: bool = False,
    max_rejected_percent: float | None = None,
) -> None:
    """Run the full pipeline, from extraction to sequence rebuild, for the day before `run_date`.

    If the share of rejected records exceeds `max_rejected_percent`, the load fails after quarantining them
    and before writing to the processed zone or the event table. A threshold of 0 allows no rejected records.
    """
    day = get_load_date(run_date)
    steps.extract(warehouse, records, [day], keep_midnight)
    if max_rejected_percent is None:
        steps.process_records(warehouse, [day])
    else:
        with cached(steps.conform_extracted(warehouse, [day])) as conformed:
            _require_loaded(
                _validate_and_process_days(
                    warehouse, conformed, [day], max_rejected_percent
                )
            )
    steps.stage(warehouse, [day])
    steps.load_increment(warehouse, day)
    steps.rebuild_sequence(warehouse)


def run_gated_load(
    warehouse: Warehouse,
    records: DataFrame,
    days: Days,
    max_rejected_percent: float,
    fail: bool = False,
    keep_midnight: bool = False,
) -> DataFrame:
    """Load each day in `days` whose rejection rate is at most `max_rejected_percent`.

    A stopped or empty day is left unchanged in the processed zone and the event table, and does not block
    other days. Returns each day's `DayLoadResult` with its final `target_rows` and `sequence_rows`. If
    `fail` is set, raises `CheckFailed` at the end, listing every day that was not loaded.
    """
    steps.extract(warehouse, records, days, keep_midnight)
    with cached(steps.conform_extracted(warehouse, days)) as conformed:
        results = _validate_and_process_days(
            warehouse, conformed, days, max_rejected_percent
        )
        passed_days = [result.day for result in results if result.status == "loaded"]
        steps.replace_days(
            warehouse,
            select_conformed_events(conformed, "dt").filter(
                null_safe_in("dt", passed_days)
            ),
            passed_days,
        )
    steps.rebuild_sequence(warehouse, may_be_empty=True)
    if fail:
        _require_loaded(results)
    schema = {
        "day": "DATE",
        "record_count": "BIGINT",
        "rejected_count": "BIGINT",
        "status": "STRING",
    }
    report = _with_row_count(
        create_literal_df(warehouse.spark, schema, results),
        warehouse.events,
        days,
        "target_rows",
    )
    return materialize(
        _with_row_count(report, warehouse.sequence, days, "sequence_rows")
    )


def backfill(
    warehouse: Warehouse,
    records: DataFrame,
    first_run: date,
    last_run: date,
    keep_midnight: bool = False,
) -> list[date]:
    """Backfill a range of daily runs in one pass, with a single sequence rebuild. Returns the days loaded.

    Staging is skipped because it would only be another copy of the range. A day with no records
    ends up empty, but an entirely empty range fails before the event table is modified.
    """
    days = date_range(get_load_date(first_run), get_load_date(last_run))
    steps.extract(warehouse, records, days, keep_midnight)
    steps.process_records(warehouse, days)
    _load_validated_days(warehouse, days)
    return days


def replay(
    warehouse: Warehouse,
    days: Days | None = None,
    fail: bool = False,
    whole_days: bool = True,
) -> dict[date, str]:
    """Reload `days` (default: the entire raw zone) from raw files without querying the sources.

    A day is blocked and left unchanged if it has no valid records or, with `whole_days`, if all of a
    source's files for that day were rejected. Returns the blocked days and their causes, which are also
    written to `held_days`. If `fail` is set, a rejected file raises `CheckFailed` before any event is
    written. Replaying the entire zone also fails if there is nothing to load.
    """
    may_be_empty = days is not None
    days = (
        warehouse.raw_responses.days() | warehouse.raw_records.days()
        if days is None
        else set(days)
    )
    with cached(
        conform(_read_landed_records(warehouse, days), UNLOADABLE_ON_DAY_RULES)
    ) as conformed:
        warehouse.refused_files.replace(refused_files(conformed), dt=days)
        if fail and (
            rejected_file := warehouse.refused_files.read(dt=days)
            .orderBy("file_name")
            .first()
        ):
            raise CheckFailed(
                "raw_files_valid",
                f"{rejected_file.file_name} is refused ({rejected_file.status})",
            )
        blocked_days = _find_blocked_days(conformed, days, whole_days)
        causes = create_literal_df(
            warehouse.spark, {"dt": "DATE", "cause": "STRING"}, blocked_days.items()
        )
        warehouse.held_days.replace(causes, dt=days)
        steps.write_conformed(
            warehouse, conformed.filter(HAS_RECORD), days, spared=blocked_days
        )
    _load_validated_days(warehouse, days - set(blocked_days), may_be_empty)
    return blocked_days


def reload_days(warehouse: Warehouse, days: Days) -> None:
    """Overwrite the event table partitions for `days` from the processed zone, clearing days with no rows."""
    steps.replace_days(warehouse, steps.validate_processed(warehouse, days), days)


def load_day_by_day(
    warehouse: Warehouse,
    load_name: str,
    after_write: Callable[[date], None] = lambda day: None,
) -> list[date]:
    """Run a resumable load of every day in the processed zone, oldest first.

    Each completed day is checkpointed under `load_name`, and a restart with that name skips it. A day that
    was written but not checkpointed is overwritten again. `after_write` is called between the write and the
    checkpoint, and may raise to abort the load. Returns the days written by this call.
    """
    checkpoint_key = f"days_loaded_by_{load_name}"
    days = warehouse.processed.days()
    pending_days = sorted(
        days - set(map(date.fromisoformat, warehouse.notes(checkpoint_key)))
    )
    events = steps.validate_processed(warehouse, pending_days)
    days_with_rows = collect_distinct_dates(events, "dt")
    for day in pending_days:
        if day in days_with_rows:
            warehouse.events.overwrite_partitions(
                steps.select_event_table_columns(
                    warehouse, events.filter(null_safe_in("dt", [day]))
                )
            )
        else:
            warehouse.events.delete(event_date=[day])
        after_write(day)
        warehouse.note(checkpoint_key, day)
    expected = steps.read_valid_processed(warehouse, days)
    enforce_checks(
        build_ids_present_check(
            "increment_complete", expected, warehouse.events.read(event_date=days)
        )
    )
    steps.rebuild_sequence(warehouse, may_be_empty=True)
    return pending_days


def load_late_arrivals(
    warehouse: Warehouse,
    records: DataFrame,
    days: Days,
    until: datetime,
    since: datetime | None = None,
    keep_midnight: bool = False,
) -> DataFrame:
    """Reload each day in `days` that has a valid record with an arrival time in `[since, until)`.

    Those days are also re-extracted and reprocessed, so a later reload or replay keeps the late rows.
    `since` defaults to the watermark (the previous run's `until`) and is unbounded on the first run. Returns
    each reloaded day with its `new_records` and the event table's `rows_before` and `rows_after`.
    """
    until = as_utc(until)
    since = since or max(
        map(datetime.fromisoformat, warehouse.notes(_ARRIVALS_WATERMARK_KEY)),
        default=datetime.min,
    )
    is_new = f"stored_at >= {literal(since)}"
    arrived_records = records.filter(f"stored_at < {literal(until)}")
    candidate_days = collect_distinct_dates(
        filter_records_by_day(arrived_records.filter(is_new), days, keep_midnight), "dt"
    )
    steps.extract(warehouse, arrived_records, candidate_days, keep_midnight)
    with cached(steps.conform_extracted(warehouse, candidate_days)) as conformed:
        steps.write_conformed(warehouse, conformed, candidate_days)
        events = select_conformed_events(conformed, "dt", "stored_at")
        new_counts = (
            events.filter(is_new)
            .groupBy(F.col("dt").alias("day"))
            .agg(F.count("*").alias("new_records"))
        )
        report = materialize(
            _with_row_count(new_counts, warehouse.events, candidate_days, "rows_before")
        )
        affected_days = collect_distinct_dates(report, "day")
        steps.replace_days(
            warehouse, events.filter(null_safe_in("dt", affected_days)), affected_days
        )
    warehouse.note(_ARRIVALS_WATERMARK_KEY, until)
    return materialize(
        _with_row_count(report, warehouse.events, affected_days, "rows_after")
    )


def _validate_and_process_days(
    warehouse: Warehouse, conformed: DataFrame, days: Days, max_rejected_percent: float
) -> list[DayLoadResult]:
    """Quarantine all rejected records in `conformed`, and process the days that pass the quality gate."""
    threshold = Fraction(str(max_rejected_percent)) / 100

    def evaluate_day(
        day: date, record_count: int, rejected_count: int
    ) -> DayLoadResult:
        status = (
            "empty"
            if not record_count
            else "stopped" if rejected_count > threshold * record_count else "loaded"
        )
        return DayLoadResult(day, record_count, rejected_count, status)

    count_rows = conformed.groupBy("dt").agg(F.count("*"), F.count("reasons")).collect()
    counts_by_day = {day: counts for day, *counts in count_rows}
    results = [
        evaluate_day(day, *counts_by_day.get(day, (0, 0))) for day in sorted(days)
    ]
    skipped_days = [result.day for result in results if result.status != "loaded"]
    steps.write_conformed(warehouse, conformed, days, skipped_days)
    return results


def _require_loaded(results: list[DayLoadResult]) -> None:
    failures = [
        f"{day} is {status} ({rejected_count} of {record_count} records rejected)"
        for day, record_count, rejected_count, status in results
        if status != "loaded"
    ]
    if failures:
        raise CheckFailed("days_loadable", "; ".join(failures))


def _read_landed_records(warehouse: Warehouse, days: set[date]) -> DataFrame:
    """Return the `response_records` for `days`, plus extracted records missing from their day's responses."""
    records = response_records(parse_responses(warehouse.raw_responses.read(dt=days)))
    extracted_days = days & warehouse.raw_records.days()
    if not extracted_days:
        return records
    join_keys = ["dt", "source_table", "record_id"]
    response_keys = (
        records.filter(null_safe_in("dt", extracted_days)).select(join_keys).distinct()
    )
    unmatched = join_skewed_lookup(
        steps.read_extracted_records(warehouse, extracted_days),
        response_keys,
        join_keys,
        "left_anti",
    )
    # Extracted records are stored one per line, so their position is always 1.
    return records.unionByName(
        unmatched.selectExpr("*", "'ok' AS status", "1L AS position"),
        allowMissingColumns=True,
    )


def _find_blocked_days(
    conformed: DataFrame, days: Days, whole_days: bool
) -> dict[date, str]:
    source_stats = (
        conformed.groupBy("dt", "source_table")
        .agg(
            F.expr(f"bool_or({IS_USABLE}) AS answered"),
            F.expr(f"bool_or({HAS_RECORD} AND reasons IS NULL) AS has_events"),
        )
        .collect()
    )
    blocked_days = dict.fromkeys(
        set(days) - {row.dt for row in source_stats if row.has_events},
        "no_loadable_record",
    )
    return blocked_days | {
        row.dt: "source_without_usable_file"
        for row in source_stats
        if whole_days and not row.answered
    }


def _load_validated_days(
    warehouse: Warehouse, days: Days, may_be_empty: bool = False
) -> None:
    """Load processed days already validated against the event table's rules, then rebuild the sequence."""
    events = warehouse.processed.read(dt=days)
    if not may_be_empty:
        enforce_checks(QualityCheck("processed_not_empty", events))
    steps.replace_days(warehouse, events, days)
    steps.rebuild_sequence(warehouse, may_be_empty=may_be_empty)


def _with_row_count(
    report: DataFrame, table: Table, days: Days, column_name: str
) -> DataFrame:
    counts = (
        table.read(event_date=days).groupBy(F.col("event_date").alias("day")).count()
    )
    return (
        report.join(counts, "day", "left")
        .withColumn(column_name, F.zeroifnull("count"))
        .drop("count")
    )
