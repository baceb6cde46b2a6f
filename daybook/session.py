"""Spark session configuration and shared scratch storage for intermediate results."""

import itertools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.folders import make_temporary_folder

# Writes an intermediate result to storage and reads it back.
MaterializeFn = Callable[[DataFrame], DataFrame]
# Reduces the partition count of a DataFrame that has too many small partitions.
CoalesceFn = Callable[[DataFrame], DataFrame]

# Applied to every session the library uses, because correctness or performance depends on them.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split oversized date partitions on write and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile larger methods, and whole-stage codegen over full event rows exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Applied only to sessions that the library builds itself.
STANDALONE_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default 100-entry cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Repartitioning adds a shuffle, which is only worthwhile if it reduces the task count by at least this factor.
_MIN_COALESCED_PARTITIONS = 4


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the master and resources from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("daybook").config(
        map={**STANDALONE_SESSION_SETTINGS, **(settings or {})}
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch has several off-heap copies, and Spark's default of 10,000 rows can be large for text data.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder. The path is deleted when the application exits."""
    app_folder = (
        f"{get_checkpoint_folder(spark)}/daybook-{spark.sparkContext.applicationId}"
    )
    make_temporary_folder(spark, app_folder)
    return f"{app_folder}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch folder as Parquet and read them back.

    This truncates lineage, survives executor loss and, unlike an RDD checkpoint, gives the planner
    accurate size statistics. Later changes to the inputs do not affect the result.
    """
    return _stored(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = new_scratch_folder(spark)
    table_ids = itertools.count()
    try:
        yield lambda rows: _stored(rows, f"{folder}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def make_coalescer(spark: SparkSession, estimated_partitions: float) -> CoalesceFn:
    """Return a function that repartitions shuffled rows to `estimated_partitions`, with at least one per core.

    Use it before a write or a Python stage, where per-task overhead is high. The upstream stage keeps its
    parallelism. It is a no-op if the reduction would be too small, or if AQE already coalesces small partitions.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(estimated_partitions)
    )
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    aqe_coalesces = all(spark.conf.get(key).lower() == "true" for key in aqe_keys)
    if aqe_coalesces or num_partitions * _MIN_COALESCED_PARTITIONS > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        return lambda rows: rows
    return lambda rows: rows.repartition(num_partitions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist them when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
