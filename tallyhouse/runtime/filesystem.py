"""Helpers built on the Hadoop FileSystem API, so that local paths, HDFS and object stores behave the same."""

from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def count_parquet_rows(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total row count of the given Parquet files, read from their footers."""
    class_names = (
        "java.net.URI",
        "org.apache.hadoop.fs.Path",
        "org.apache.parquet.hadoop.ParquetFileReader",
    )
    uri_cls, path_cls, reader_cls = (getattr(spark._jvm, name) for name in class_names)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    row_count = 0
    for file_uri in file_uris:
        with closing(
            reader_cls.open(hadoop_conf, path_cls(uri_cls(file_uri)))
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count
