from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook import Warehouse
from daybook.session import new_scratch_folder, scratch_tables, get_checkpoint_folder
from daybook.sources.folders import exists
from tests.support import (
    DAY,
    LOADED_AT,
    at,
    day,
    event,
    events,
    collect_rows,
    collect_values,
)


@pytest.fixture
def table(spark, warehouse):
    warehouse.events.append(
        events(spark, event("a", at(0)), event("b", at(1)), event("undated", None))
    )
    return warehouse.events


def test_append_resolves_columns_by_name_and_defaults_load_time_to_utc_now(
    spark, table
):
    table.append(
        events(spark, event("new", at(2))).select("user_id", "created_at", "id")
    )
    load_times = dict(collect_rows(table.read(), "id", "insert_dtime"))
    assert load_times["a"] == LOADED_AT
    assert abs(datetime.now(UTC).replace(tzinfo=None) - load_times["new"]) < timedelta(
        minutes=10
    )


def test_replace_clears_partition_with_no_new_rows_across_sessions(
    spark, table, open_warehouse
):
    table.replace(events(spark, event("c", at(2))), event_date=[day(1), day(2)])
    assert collect_values(table.read(), "id") == ["a", "c", "undated"]
    assert collect_values(open_warehouse().events.read(), "id") == ["a", "c", "undated"]


def test_null_date_partition_can_be_read_and_deleted(table):
    assert collect_values(table.read(event_date=[None]), "id") == ["undated"]
    table.delete(event_date=[None, day(9)])
    assert collect_values(table.read(), "id") == ["a", "b"]


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (event(None, at()), "null_id"),
        (event("x", at(), ep_label="é" * 129), "too_long"),
        (event("x", at(1)), "outside_partitions"),
        (event("x", None), "outside_partitions"),
    ],
)
def test_rejected_write_leaves_table_unchanged(spark, table, row, reason):
    with pytest.raises(Exception, match=reason):
        table.replace(events(spark, event("sound", at()), row), event_date=[DAY])
    assert collect_values(table.read(), "id") == ["a", "b", "undated"]


def test_files_are_sorted_by_time(spark, warehouse, tmp_path):
    warehouse.events.append(
        events(spark, *(event(str(hour), at(hours=hour)) for hour in (9, 3, 20, 1)))
    )
    (path,) = (tmp_path / "warehouse/event/event_date=2021-05-01").glob("*.parquet")
    assert pq.ParquetFile(path).read()["id"].to_pylist() == ["1", "3", "9", "20"]


def test_added_columns_persist_across_sessions_without_metastore(
    spark, table, open_warehouse
):
    table.add_columns({"extra": "STRING"})
    table.append(events(spark, event("c", at(2))).withColumn("extra", F.lit("kept")))
    assert (
        dict(collect_rows(open_warehouse().events.read(), "id", "extra"))["c"] == "kept"
    )


def test_publish_overwrites_schema(spark, warehouse):
    warehouse.publish(
        "report", spark.sql("SELECT 1 AS a, DATE '2021-05-01' AS dt"), ("dt",)
    )
    published_df = warehouse.publish(
        "report", spark.sql("SELECT 'x' AS b, DATE '2021-05-02' AS dt"), ("dt",)
    )
    assert collect_rows(published_df, "b", "dt") == [("x", day(1))]


def test_failed_publish_preserves_existing_table(spark, warehouse):
    warehouse.publish("report", spark.sql("SELECT 1 AS a"))
    with pytest.raises(Exception, match="no successor"):
        warehouse.publish(
            "report",
            spark.range(1).selectExpr("string(raise_error('no successor')) AS b"),
        )
    assert collect_values(spark.table(f"{warehouse.database}.report"), "a") == [1]


def test_replace_evaluates_input_once(spark, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = events(spark, event("c", at(1)))
    table.replace(input_df.mapInArrow(count_rows, input_df.schema))
    assert (rows_read.value, collect_values(table.read(), "id")) == (1, ["c"])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)


def test_two_warehouses_cannot_share_a_database(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or get_checkpoint_folder(spark)
    assert new_scratch_folder(spark).startswith(checkpoint_dir.rstrip("/"))
