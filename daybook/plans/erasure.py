"""Erase the users of an email domain from either the event table or the entire warehouse.

A row matches if its email address belongs to the domain. All rows of any user with a matching row are erased;
devices and other links are not followed. Only the affected partitions are rewritten.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_records import without_records
from daybook.functions.text import ascii_lower, normalise_email
from daybook.operators.frames import collect_partition_values
from daybook.plans import steps, wide_tables
from daybook.quality.gates import QualityCheck, enforce_checks
from daybook.session import MaterializeFn, scratch_tables
from daybook.sources.responses import parse_responses
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse

_FILE_KEY_COLUMNS = ["file_name", "source_table", "dt"]
_PENDING_ERASURE = "pending_erasure"


def erase_from_events(warehouse: Warehouse, domain: str) -> None:
    """Erase users from the event table and rebuild the sequence. Reloading a day restores its events."""
    with scratch_tables(warehouse.spark) as hold:
        erasure = _Erasure.begin(warehouse, domain, [warehouse.events.read()], hold)
        erasure.purge_rows(warehouse.events)
        erasure.finish()


def erase_everywhere(warehouse: Warehouse, domain: str) -> None:
    """Erase users from every zone, quarantine and side table, so that no replay or reload can restore them.

    Affected records are removed from raw files, preserving the file name and all other content. A file
    with no record list, such as a truncated one, is deleted and logged in `erased_files` if it contains the
    domain or a quoted erased user id. Each rewritten table is validated. Stop the warehouse's streams first.
    """
    response_zones = [warehouse.raw_responses, warehouse.compacted_responses]
    tables = [
        warehouse.raw_records,
        warehouse.processed,
        warehouse.staging,
        warehouse.events,
    ]
    tables += [warehouse.rejected_records, warehouse.rejected_events]
    known_locations = {
        table.location for table in (*response_zones, *tables, warehouse.sequence)
    }
    with scratch_tables(warehouse.spark) as hold, ExitStack() as stack:
        other_names = (
            name
            for name in warehouse.stored_names()
            if f"{warehouse.root}/{name}" not in known_locations
        )
        side_tables = (
            stack.enter_context(warehouse.stored_table(name))
            for name in other_names
            if name != _PENDING_ERASURE
        )
        tables += [
            table
            for table in side_tables
            if table and {"user_id", "user_email"} & set(table.columns)
        ]
        tables = [table for table in tables if not table.read().isEmpty()]
        zone_identifiers = [
            (zone, hold(extract_user_identifiers(zone.read())))
            for zone in response_zones
            if zone.days()
        ]

        source_dfs = [
            *(table.read() for table in tables),
            *(identifiers for _, identifiers in zone_identifiers),
        ]
        erasure = _Erasure.begin(warehouse, domain, source_dfs, hold)
        for zone, identifiers in zone_identifiers:
            erasure.purge_responses(zone, identifiers)
        for table in tables:
            erasure.purge_rows(table)
        if wide_tables.RAW_RECORDS in warehouse.stored_names():
            # Republish, since a record's other fields may be in column groups with no user identifier.
            wide_tables.publish_wide_records(warehouse)
        erasure.finish()


def extract_user_identifiers(responses: DataFrame) -> DataFrame:
    """Extract each record's file key, `position`, `id`, `user_id` and `user_email`, even from error responses.

    A file that is not a JSON object with a record list yields one row with a null position.
    """
    parsed = parse_responses(responses).filter("listed IS NULL OR size(listed) > 0")
    return parsed.select(
        *_FILE_KEY_COLUMNS, F.posexplode_outer("listed.fields")
    ).selectExpr(
        *_FILE_KEY_COLUMNS,
        "pos + 1 AS position",
        "col.ID AS id",
        "col.USER_ID AS user_id",
        "col.USER_EMAIL AS user_email",
    )


@dataclass(frozen=True)
class _Erasure:
    warehouse: Warehouse
    domain: str
    pending: Table
    users: DataFrame
    hold: MaterializeFn

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        domain: str,
        source_dfs: list[DataFrame],
        hold: MaterializeFn,
    ) -> "_Erasure":
        """Find the users to erase and persist their ids until the erasure finishes.

        This allows a retry after an interrupted run has deleted the rows that identified them.
        """
        pending = warehouse.table(
            _PENDING_ERASURE,
            {"erased_user": "STRING", "domain": "STRING"},
            partition_by=("domain",),
        )
        user_id_dfs = [
            df.filter(_matches(df, domain)).select(_resolve_field(df, "user_id"))
            for df in source_dfs
        ]
        users = reduce(
            DataFrame.union,
            user_id_dfs,
            pending.read(domain=[domain]).select("erased_user"),
        )
        users = hold(users.filter("erased_user != ''").distinct())
        pending.append(users.withColumn("domain", F.lit(domain)))
        return cls(warehouse, domain, pending, users, hold)

    def finish(self) -> None:
        steps.rebuild_sequence(self.warehouse, may_be_empty=True)
        self.pending.delete(domain=[self.domain])

    def purge_rows(self, table: Table) -> None:
        partitions = {
            name: collect_partition_values(self._erased(table.read()), name)
            for name in table.partition_by[:1]
        }
        if all(partitions.values()):
            retained_df = self._erased(table.read(**partitions), wanted=False)
            table.replace(
                retained_df if partitions else self.hold(retained_df), **partitions
            )
            enforce_checks(
                QualityCheck(
                    "users_erased",
                    self._erased(table.read(**partitions)),
                    lists_faults=True,
                )
            )

    def purge_responses(self, zone: Table, identifiers: DataFrame) -> None:
        edits = self.hold(
            self._erased(identifiers)
            .groupBy(_FILE_KEY_COLUMNS)
            .agg(F.collect_list("position").alias("positions"))
        )
        unparsed = self.hold(
            identifiers.filter("position IS NULL").select(_FILE_KEY_COLUMNS)
        )
        to_delete = self._telling_files(
            self.hold(
                zone.read_beside(unparsed).join(
                    unparsed, _FILE_KEY_COLUMNS, "left_semi"
                )
            )
        )
        self.warehouse.erased_files.append(
            to_delete.subtract(self.warehouse.erased_files.read())
        )

        days = collect_partition_values(
            edits.select("dt").union(to_delete.select("dt")), "dt"
        )
        files = (
            zone.read(dt=days)
            .join(to_delete, _FILE_KEY_COLUMNS, "left_anti")
            .join(edits, _FILE_KEY_COLUMNS, "left")
        )
        redacted = files.withColumn(
            "body", F.coalesce(without_records("body", "positions"), "body")
        )
        zone.replace(redacted.drop("positions"), dt=days)
        enforce_checks(
            QualityCheck(
                "users_erased",
                self._erased(extract_user_identifiers(zone.read(dt=days))),
                lists_faults=True,
            )
        )

    def _erased(self, df: DataFrame, wanted: bool = True) -> DataFrame:
        """Return the rows matching the domain or an erased user, or all other rows if `wanted` is False."""
        joined = df.join(
            self.users, _resolve_field(df, "user_id") == F.col("erased_user"), "left"
        )
        is_erased = _matches(df, self.domain) | F.col("erased_user").isNotNull()
        return joined.filter(is_erased == wanted).drop("erased_user")

    def _telling_files(self, files: DataFrame) -> DataFrame:
        """Return the keys of files whose body contains the domain or a quoted erased user id.

        Candidate ids are found by splitting the body on quotes and joining on the resulting tokens.
        """
        tokens = files.select(
            *_FILE_KEY_COLUMNS,
            F.explode(F.array_distinct(F.split("body", '"'))).alias("opening"),
        )
        candidates = tokens.join(
            self.users, F.col("opening") == F.substring_index("erased_user", '"', 1)
        )
        candidates = candidates.groupBy(_FILE_KEY_COLUMNS).agg(
            F.collect_set("erased_user").alias("suspects")
        )
        has_user = F.expr(
            """exists(suspects, id -> contains(body, '"' || id || '"'))"""
        )
        has_domain = ascii_lower(F.col("body")).contains(_email_suffix(self.domain))
        return self.hold(
            files.join(candidates, _FILE_KEY_COLUMNS, "left")
            .filter(has_user | has_domain)
            .select(_FILE_KEY_COLUMNS)
        )


def _resolve_field(df: DataFrame, name: str) -> Column:
    """Resolve a field from the `fields` struct or a top-level column, or return null if neither exists."""
    if dict(df.dtypes).get("fields", "").startswith("struct"):
        return F.col(f"fields.{name.upper()}")
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _matches(df: DataFrame, domain: str) -> Column:
    return (
        normalise_email(_resolve_field(df, "user_email"))
        .endswith(_email_suffix(domain))
        .eqNullSafe(True)
    )


def _email_suffix(domain: str) -> Column:
    return ascii_lower(F.lit(f"@{domain}"))
