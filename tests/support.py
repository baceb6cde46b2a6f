"""Helpers for building small test inputs and comparing results. All values are synthetic."""

import json
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from daybook import schemas
from daybook.sources.snapshot import TABLE_SCHEMAS

DAY = date(2021, 5, 1)
LOADED_AT = datetime(2021, 6, 1)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(days: int = 0, hours: float = 12, **timedelta_kwargs) -> datetime:
    """Return a timestamp offset from the start of `DAY`, defaulting to noon."""
    return datetime.combine(DAY, datetime.min.time()) + timedelta(
        days=days, hours=hours, **timedelta_kwargs
    )


def make_df(spark, columns, rows) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        [tuple(map(row.get, columns)) for row in rows], schemas.to_ddl(columns)
    ).coalesce(2)


def event(event_id, created_at, **columns) -> dict:
    defaults = {
        "user_id": "u",
        "device_id": "d",
        "event_type": "tap",
        "event_source": "APP",
        "insert_dtime": LOADED_AT,
    }
    return {"id": event_id, "created_at": created_at, **defaults, **columns}


def events(spark, *rows) -> DataFrame:
    return make_df(spark, schemas.STORED_EVENT_SCHEMA, rows)


def record(record_id, created_at="2021-05-01T12:00:00Z", **fields) -> dict:
    defaults = {
        "source_table": schemas.APP_TABLE,
        "stored_at": at(),
        "id": record_id,
        "user_id": "u",
    }
    return {"record_id": record_id, "created_at": created_at, **defaults, **fields}


def records(spark, *rows) -> DataFrame:
    return make_df(spark, schemas.RECORD_SCHEMA, rows)


def make_response_body(*fields, **top_level) -> str:
    """Build a JSON API response body with one record per dict of fields."""
    api_records = [{"id": f"rec-{item.get('ID')}", "fields": item} for item in fields]
    return json.dumps({"records": api_records, **top_level})


def make_response(file_name, body, **columns) -> dict:
    defaults = {"dt": DAY, "source_table": schemas.APP_TABLE, "landed_at": at(1)}
    return {"file_name": file_name, "body": body, **defaults, **columns}


def responses(spark, *rows) -> DataFrame:
    return make_df(spark, schemas.RESPONSE_SCHEMA, rows)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read by all subsequent actions."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples. Floats are excluded from the sort key because of rounding differences."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the result of `sql` in DuckDB and return the number of rows compared."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual = collect_rows(df)
    expected = sort_rows(relation.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    return len(actual)
