"""Data quality checks that can be enforced during a load or run as a report."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.rows import literal
from daybook.operators.frames import join_skewed_lookup
from daybook.session import materialize


class CheckFailed(ValueError):
    """Raised when a data quality check fails; `check` is its name."""

    def __init__(self, check: str, reason: str):
        super().__init__(f"Check {check} failed: {reason}")
        self.check = check


@dataclass(frozen=True)
class QualityCheck:
    """A named query that must return at least one row, or no rows if `lists_faults` is set."""

    name: str
    rows: DataFrame
    lists_faults: bool = False


def build_non_empty_checks(
    spark: SparkSession, tables: Iterable[str]
) -> list[QualityCheck]:
    """Build a non-empty check for each named table or view."""
    return [QualityCheck(f"{table}_not_empty", spark.table(table)) for table in tables]


def build_query_check(
    spark: SparkSession, name: str, query: str, args: Mapping | None = None
) -> QualityCheck:
    """Build a check from a custom SQL query, with `args` bound to its named parameters."""
    return QualityCheck(name, spark.sql(query, dict(args or {})))


def build_ids_present_check(
    name: str, increment: DataFrame, target: DataFrame
) -> QualityCheck:
    """Build a check that every row of `increment` has a non-null id that exists in `target`."""
    missing_ids = join_skewed_lookup(
        increment.select("id"), target.select("id").distinct(), ["id"], "left_anti"
    )
    return QualityCheck(name, missing_ids, lists_faults=True)


def build_unique_ids_check(name: str, events: DataFrame) -> QualityCheck:
    """Build a check that event ids are unique."""
    return QualityCheck(
        name, events.groupBy("id").count().filter("count > 1"), lists_faults=True
    )


def build_post_load_checks(
    staging: DataFrame, target: DataFrame, sequence: DataFrame
) -> list[QualityCheck]:
    """Build all the checks that should pass after a load."""
    # The target is large, so always filter it by the increment's ids, never the reverse.
    matched_ids = target.select("id").join(
        materialize(staging.select("id").distinct()), "id", "left_semi"
    )
    return [
        QualityCheck("staging_not_empty", staging),
        QualityCheck("target_not_empty", target),
        QualityCheck("increment_in_target", matched_ids),
        QualityCheck("sequence_not_empty", sequence),
        build_ids_present_check("increment_complete", staging, matched_ids),
        QualityCheck(
            "staging_id_filled", staging.filter("id IS NULL"), lists_faults=True
        ),
        build_unique_ids_check("target_id_unique", target),
    ]


def enforce_checks(*checks: QualityCheck) -> None:
    """Raise `CheckFailed` for the first check that fails."""
    for check in checks:
        if check.lists_faults:
            if violation_count := check.rows.count():
                raise CheckFailed(check.name, f"{violation_count} offending row(s)")
        elif check.rows.isEmpty():
            raise CheckFailed(check.name, "no rows")


def report_checks(checks: Iterable[QualityCheck]) -> DataFrame:
    """Return one row per check with its `observed` count and whether it `passed`, without raising on failure."""
    results = (
        check.rows.selectExpr(
            f"{literal(check.name)} AS check_name",
            "count(*) AS observed",
            f"count(*) {'=' if check.lists_faults else '>'} 0 AS passed",
        )
        for check in checks
    )
    return reduce(DataFrame.unionByName, results)
