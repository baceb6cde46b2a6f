"""A read-only warehouse export for testing jobs without modifying the original data."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.session import configure, new_scratch_folder
from daybook.sources.records import map_payload_to_source_field, union_sources
from daybook.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    **schemas.SOURCE_TABLE_SCHEMAS,
    "raw_responses": schemas.RESPONSE_SCHEMA,
    "processed_events": schemas.PROCESSED_EVENT_SCHEMA,
    "event_inc": schemas.EVENT_SCHEMA,
    "event_target": schemas.STORED_EVENT_SCHEMA,
    "quarantined_records": schemas.QUARANTINED_RECORD_SCHEMA,
    "record_corrections": schemas.CORRECTION_SCHEMA,
}


class Snapshot:
    """A folder containing each table in `TABLE_SCHEMAS` as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from `TABLE_SCHEMAS`."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def events(self) -> DataFrame:
        """The event table."""
        return self.table("event_target")

    @property
    def staging(self) -> DataFrame:
        """The staging table for the incremental load."""
        return self.table("event_inc")

    @property
    def processed(self) -> DataFrame:
        """The processed zone."""
        return self.table("processed_events")

    @property
    def responses(self) -> DataFrame:
        """The raw API responses."""
        return self.table("raw_responses")

    @property
    def records(self) -> DataFrame:
        """The union of records from both sources."""
        return union_sources(
            self.table(schemas.APP_TABLE), self.table(schemas.WEB_TABLE)
        )

    def sandbox(
        self,
        *,
        events: bool = False,
        staging: bool = False,
        processed: bool = False,
        responses: bool = False,
        quarantine: bool = False,
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder and restore the selected tables into it."""
        warehouse = Warehouse(
            self.spark, new_scratch_folder(self.spark), f"sandbox_{uuid.uuid4().hex}"
        )
        if events:
            warehouse.events.append(self.events)
        if staging:
            warehouse.staging.append(self.staging)
        if processed:
            warehouse.processed.append(self.processed)
        if responses:
            warehouse.raw_responses.append(self.responses)
        if quarantine:
            quarantined_df = map_payload_to_source_field(
                self.table("quarantined_records")
            )
            warehouse.rejected_records.append(
                quarantined_df.selectExpr("*", "CAST(quarantined_at AS DATE) AS dt")
            )
        return warehouse
