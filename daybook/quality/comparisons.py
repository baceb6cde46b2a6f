"""Reports that compare an increment or the processed zone with the event table and its constraints."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import exceeds_byte_limit, literal
from daybook.operators.calendar import build_date_spine_from, with_day
from daybook.operators.frames import join_skewed_lookup, unpivot_as_text
from daybook.operators.screening import DATE_MISMATCH_RULES
from daybook.schemas import EVENT_COLUMNS, TEXT_COLUMNS
from daybook.session import materialize


def check_presence_in_target(increment: DataFrame, target: DataFrame) -> DataFrame:
    """For each id in the increment, count its rows in the increment and in the target."""
    increment_counts = materialize(
        increment.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("increment_rows"))
    )
    target_counts = (
        target.join(increment_counts, "id", "left_semi").groupBy("id").count()
    )
    return increment_counts.join(target_counts, "id", "left").selectExpr(
        "id",
        "increment_rows",
        "zeroifnull(count) AS target_rows",
        "count IS NOT NULL AS present",
    )


def count_rule_violations(processed: DataFrame) -> DataFrame:
    """Count the rows violating each event table constraint per processed day, in a single scan."""
    count_exprs = {
        ("not_null", "id"): "count_if(id IS NULL)",
        ("unique", "id"): "count(id) - count(DISTINCT id)",
        ("on_day", "created_at"): f"count_if({DATE_MISMATCH_RULES['off_day']})",
        **{
            ("max_length", name): f"count_if({exceeds_byte_limit([name])})"
            for name in TEXT_COLUMNS
        },
    }
    violation_structs = ", ".join(
        f"('{rule}', '{column}', {count_expr})"
        for (rule, column), count_expr in count_exprs.items()
    )
    per_day = processed.groupBy("dt").agg(
        F.expr(f"array({violation_structs}) AS findings")
    )
    violations = per_day.selectExpr(
        "dt", "inline(findings) AS (rule, column_name, violation_count)"
    )
    return violations.filter("violation_count > 0")


def build_change_feed(increment: DataFrame, target: DataFrame, day: date) -> DataFrame:
    """Return how each event id would change if the increment overwrote `day` in the target."""
    day_filter = f"day = {literal(day)} AND id IS NOT NULL"
    versions = _count_rows_per_side(
        with_day(target).filter(day_filter),
        with_day(increment).filter(day_filter),
        EVENT_COLUMNS,
    )
    per_id = versions.groupBy("id").agg(
        F.expr("""CASE WHEN sum(old_rows) = 0 THEN 'added'
                       WHEN sum(new_rows) = 0 THEN 'removed'
                       WHEN bool_and(old_rows > 0 AND new_rows > 0) THEN 'same'
                       ELSE 'changed' END AS change"""),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )
    # Limit the column-level comparison to the few ids that changed.
    changed_versions = join_skewed_lookup(
        versions, per_id.filter("change = 'changed'").select("id"), ["id"], "left_semi"
    )
    unmatched_values = (
        unpivot_as_text(changed_versions, ["id", "old_rows", "new_rows"], EVENT_COLUMNS)
        .groupBy("id", "column_name", "value")
        .agg(F.expr("sum(old_rows) = 0 OR sum(new_rows) = 0 AS one_sided"))
        .filter("one_sided")
    )
    changed_columns = unmatched_values.groupBy("id").agg(
        F.expr("sort_array(collect_set(column_name)) AS names")
    )
    return per_id.join(changed_columns, "id", "left").selectExpr(
        "* EXCEPT (names)", "coalesce(names, array()) AS changed_columns"
    )


def reconcile(processed: DataFrame, target: DataFrame) -> DataFrame:
    """Match identical processed and target rows one-to-one, for each day in the processed zone's date range."""
    first_day, last_day = processed.selectExpr("min(dt)", "max(dt)").first()
    target_in_range = with_day(target).filter(
        f"day >= {literal(first_day)} AND day <= {literal(last_day)}"
    )
    processed_with_day = processed.withColumnRenamed("dt", "day")
    per_day = (
        _count_rows_per_side(
            target_in_range, processed_with_day, ("day", *EVENT_COLUMNS)
        )
        .groupBy("day")
        .agg(
            F.sum("new_rows").alias("processed_rows"),
            F.sum("old_rows").alias("target_rows"),
            F.expr("sum(least(old_rows, new_rows)) AS matched_rows"),
        )
    )
    return (
        build_date_spine_from(processed_with_day)
        .join(per_day, "day", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "processed_rows - matched_rows AS only_processed",
            "target_rows - matched_rows AS only_target",
            "matched_rows = greatest(processed_rows, target_rows) AS in_sync",
        )
    )


def _count_rows_per_side(
    old: DataFrame, new: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Count each distinct row in `old` and `new`, using a union to avoid join fan-out on duplicates."""
    combined = old.selectExpr(*columns, "false AS is_new").unionByName(
        new.selectExpr(*columns, "true AS is_new")
    )
    return combined.groupBy(*columns).agg(
        F.expr("count_if(NOT is_new) AS old_rows"),
        F.expr("count_if(is_new) AS new_rows"),
    )
