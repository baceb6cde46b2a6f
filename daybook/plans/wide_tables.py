"""Wide tables that keep every source key, including those outside the event table's schema."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_leaves import flatten_json, flatten_record_fields
from daybook.functions.rows import null_safe_in
from daybook.operators.conform import MALFORMED_RULES, conform, select_conformed_events
from daybook.operators.flatten import pivot_in_column_groups, pivot_cells
from daybook.plans.steps import Days, select_quarantine_records
from daybook.schemas import EVENT_SCHEMA, EVENT_COLUMNS, to_ddl
from daybook.session import cached
from daybook.sources.folders import exists
from daybook.sources.responses import (
    HAS_RECORD,
    parse_responses,
    refused_files,
    response_records,
    verbatim_records,
)
from daybook.sources.warehouse import Warehouse

METADATA_KEYS = ("record_id",)
RAW_RECORDS = "wide_records"
RAW_RECORD_KEYS = ("file_name", "position", "dt")

_OPEN_METADATA_ZONE = "processed_open_events"
_STANDARD_METADATA = [name for name in EVENT_COLUMNS if name.startswith("meta_")]


def publish_wide_metadata(
    warehouse: Warehouse, web_events: DataFrame
) -> list[DataFrame]:
    """Write a `meta_` column for every metadata key; quarantine metadata that is not a JSON object.

    Return the stored column groups: `wide_metadata`, plus `wide_metadata_2` and so on if the keys overflow it.
    """
    with cached(
        web_events.withColumn("cells", flatten_json("metadata", prefix="meta_"))
    ) as flattened:
        malformed = flattened.filter("cells IS NULL AND metadata IS NOT NULL")
        warehouse.publish(
            "wide_metadata_rejects",
            malformed.selectExpr("* EXCEPT (cells)", "'bad_json' AS reason"),
        )
        return _publish_groups(
            warehouse,
            "wide_metadata",
            flattened.filter("cells IS NOT NULL"),
            METADATA_KEYS,
        )


def publish_wide_records(warehouse: Warehouse) -> list[DataFrame]:
    """Write a column for every landed response field, in column groups; sources share same-named columns."""
    records = verbatim_records(warehouse.raw_responses.read())
    with cached(
        records.select(*RAW_RECORD_KEYS, flatten_record_fields("text").alias("cells"))
    ) as flattened:
        return _publish_groups(
            warehouse, RAW_RECORDS, flattened, RAW_RECORD_KEYS, partition_by=("dt",)
        )


def process_with_open_metadata(warehouse: Warehouse, days: Days) -> None:
    """Conform the responses for `days` into partitions with the event columns and all of that day's metadata.

    Days with the same metadata schema are written in one job. Other partitions are left unchanged.
    """
    path = f"{warehouse.root}/{_OPEN_METADATA_ZONE}"
    records = response_records(parse_responses(warehouse.raw_responses.read(dt=days)))
    with cached(
        conform(
            records.withColumn("cells", flatten_json("metadata", prefix="meta_")),
            MALFORMED_RULES,
        )
    ) as conformed:
        warehouse.refused_files.replace(refused_files(conformed), dt=days)
        warehouse.rejected_records.replace(
            select_quarantine_records(conformed.filter(HAS_RECORD).drop("cells")),
            dt=days,
        )

        events = select_conformed_events(conformed.filter(HAS_RECORD), "dt", "cells")
        base_columns = [
            name for name in EVENT_COLUMNS if name not in _STANDARD_METADATA
        ]
        columns_by_day = events.selectExpr(
            "dt", "explode_outer(map_keys(cells)) AS name"
        ).groupBy("dt")
        columns_by_day = columns_by_day.agg(
            F.sort_array(F.collect_set("name")).alias("names")
        )
        empty_days = set(days)
        for metadata_columns, schema_days in (
            columns_by_day.groupBy("names").agg(F.collect_list("dt")).collect()
        ):
            wide_events = pivot_cells(
                events.filter(null_safe_in("dt", schema_days)),
                [*base_columns, "dt"],
                _STANDARD_METADATA + metadata_columns,
            )
            writer = wide_events.hint("rebalance", "dt").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(path, mode="overwrite", partitionBy="dt")
            empty_days -= set(schema_days)
        for day in empty_days:
            events.select(*EVENT_COLUMNS).limit(0).write.parquet(
                f"{path}/dt={day}", mode="overwrite"
            )


def read_with_open_metadata(warehouse: Warehouse) -> DataFrame:
    """Read all `process_with_open_metadata` partitions with a merged schema; missing columns are null."""
    path = f"{warehouse.root}/{_OPEN_METADATA_ZONE}"
    spark = warehouse.spark
    if not exists(spark, path):
        return spark.createDataFrame([], to_ddl({**EVENT_SCHEMA, "dt": "DATE"}))
    return spark.read.parquet(path, mergeSchema=True)


def _publish_groups(
    warehouse: Warehouse,
    base_name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_by: tuple[str, ...] = (),
) -> list[DataFrame]:
    table_names = itertools.chain(
        [base_name], (f"{base_name}_{number}" for number in itertools.count(2))
    )
    published = [
        warehouse.publish(next(table_names), group, partition_by)
        for group in pivot_in_column_groups(df, keys)
    ]
    for stale_table in itertools.takewhile(
        warehouse.stored_names().__contains__, table_names
    ):
        warehouse.publish(stale_table, df.select(*keys).limit(0), partition_by)
    return published
