"""Apply corrections to quarantined records and load the valid ones into the event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import parse_utc
from daybook.operators.conform import UNLOADABLE_RULES, conform, rejected_records
from daybook.operators.frames import join_skewed_lookup
from daybook.plans import steps
from daybook.quality.gates import (
    enforce_checks,
    build_ids_present_check,
    build_unique_ids_check,
)
from daybook.schemas import ALL_FIELDS, CORRECTION_SCHEMA
from daybook.session import materialize, scratch_tables
from daybook.sources.records import source_field_sql
from daybook.sources.warehouse import Warehouse


def repair_quarantine(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply each quarantined record's latest correction and load the valid records, deduplicated by event id.

    Returns every record's `outcome`, remaining `reasons` and corrected id, user and timestamp. A valid record
    is a `duplicate` if its id exists in the event table or in a valid record with a lower `quarantine_id`, and
    is `loaded` otherwise, regardless of date. Only `broken` records stay in quarantine, with corrections applied.
    The quarantine is written last, so an interrupted job can be retried without duplicating or losing events.
    """
    quarantine = warehouse.rejected_records
    with scratch_tables(warehouse.spark) as persist:
        conformed = persist(
            conform(
                _apply_latest_corrections(
                    quarantine.read().drop("reasons"), corrections
                ),
                UNLOADABLE_RULES,
            )
        )
        valid_events = conformed.filter("reasons IS NULL").select(
            "quarantine_id", "event.*"
        )
        deduplicated = persist(
            valid_events.groupBy("id")
            .agg(F.expr("min_by(struct(*), quarantine_id) AS first"))
            .select("first.*")
        )
        new_events = persist(
            deduplicated.join(
                warehouse.events.locate(deduplicated.select("id")), "id", "left_anti"
            )
        )
        report = materialize(_build_repair_report(conformed, new_events))

        _append_events(
            warehouse,
            new_events.selectExpr(
                "* EXCEPT (quarantine_id)", "CAST(created_at AS DATE) AS dt"
            ),
        )
        if warehouse.sequence.read().isEmpty():
            steps.rebuild_sequence(warehouse, may_be_empty=True)
        else:
            steps.update_sequence(warehouse, deduplicated, warehouse.events.read())
        invalid_records = rejected_records(conformed).drop("correction_id")
        quarantine.replace(
            invalid_records.withColumn("reasons", F.sort_array("reasons"))
        )
    return report


def _apply_latest_corrections(
    quarantined: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Overwrite all fields with the latest correction, including nulls. Partial aggregation shrinks hot keys early."""
    latest = corrections.groupBy("quarantine_id").agg(
        F.expr("max_by(struct(*), struct(corrected_at, correction_id)) AS correction")
    )
    field_exprs = (
        source_field_sql(
            name,
            f"IF(correction IS NULL, {name}, correction.{name if name in CORRECTION_SCHEMA else 'payload'})",
        )
        for name in ALL_FIELDS
    )
    return quarantined.join(latest, "quarantine_id", "left").selectExpr(
        f"* EXCEPT (correction, {', '.join(ALL_FIELDS)})",
        "correction.correction_id",
        *field_exprs,
    )


def _append_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append `events` to the event table, and to the processed zone so that later reloads retain them."""
    processed_keys = warehouse.processed.read_beside(events).select("id", "created_at")
    warehouse.processed.append(
        events.join(processed_keys, ["id", "created_at"], "left_anti")
    )
    warehouse.events.append(steps.select_event_table_columns(warehouse, events))
    stored = warehouse.events.read_beside(events).join(
        events.select("id"), "id", "left_semi"
    )
    enforce_checks(
        build_ids_present_check("increment_complete", events, stored),
        build_unique_ids_check("repaired_id_unique", stored),
    )


def _build_repair_report(conformed: DataFrame, new_events: DataFrame) -> DataFrame:
    flagged = join_skewed_lookup(
        conformed,
        new_events.selectExpr("quarantine_id", "true AS is_loaded"),
        ["quarantine_id"],
        "left",
    )
    return flagged.withColumn(
        "event_time", parse_utc("original.created_at")
    ).selectExpr(
        "quarantine_id",
        "correction_id",
        "CASE WHEN reasons IS NOT NULL THEN 'broken' WHEN is_loaded THEN 'loaded' ELSE 'duplicate' END AS outcome",
        "coalesce(sort_array(reasons), array()) AS reasons",
        "coalesce(event.id, original.id) AS id",
        "coalesce(event.user_id, original.user_id) AS user_id",
        "coalesce(event.created_at, event_time) AS created_at",
    )
