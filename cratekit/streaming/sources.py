"""Table folders as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratekit.sources.tables import SCHEMAS, table_path


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    return _status(spark, path) is not None


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that hold a file of the path ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def _is_dir(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its parent folder, filtered to it.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
