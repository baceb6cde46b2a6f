"""Hadoop file system operations that PySpark does not expose."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI. The catalog would resolve a relative path against a different base."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> bool:
    """Create a folder if it does not exist, and return whether it was created."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return not file_system.exists(path) and file_system.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's non-hidden entries, or nothing if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatusIterator(path) if file_system.exists(path) else None
    )
    while statuses and statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. An existing folder is left untouched."""
    if make_folder(spark, folder):
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
