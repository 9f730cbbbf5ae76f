"""Shared storage for the intermediate tables of multi-step operators and for files that tasks access directly."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128_hexdigest

from tallyhouse.runtime.filesystem import resolve
from tallyhouse.runtime.scratch import new_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of open working spaces, and the config value to restore when the last one exits.
_cleanup_state_by_session: dict[SparkSession, tuple[int, str]] = {}
_CLEANUP_LOCK = Lock()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session until the last nested or concurrent context exits."""
    with _CLEANUP_LOCK:
        ref_count, original = _cleanup_state_by_session.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_state_by_session[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            ref_count, original = _cleanup_state_by_session.pop(spark)
            if ref_count > 1:
                _cleanup_state_by_session[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a scope that deletes scratch tables on exit, and shuffle files as soon as their table is written.

    Spark would otherwise keep every shuffle until the next garbage collection, so disk usage would grow with each step.
    """
    with _enable_shuffle_cleanup(spark), scratch_scope(spark):
        yield


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_df`` in a working space and persist only its result, as Parquet in the shared scratch directory."""
    output_dir = new_scratch_dir(spark)
    with working_space(spark):
        df = build_df()
        df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that tasks and Spark resolve to the same location.

    Spark resolves a path without a scheme against the cluster's default file system; a task would use its local disk.
    """
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString().removeprefix("file:")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its location and output stream.

    Each task attempt writes to new file names and returns them as rows. Spark keeps the rows of only one attempt,
    so orphaned files from a lost executor are never read.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    name = uuid4().hex + suffix
    return f"{folder}/{name}", file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def write_file_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file. Concurrent task attempts may safely write the same bytes."""
    temp_location, file = create_file(location.rpartition("/")[0], ".unfinished")
    with file:
        file.writelines(chunks)
    file_system, path = _resolve_filesystem(location)
    file_system.move(_resolve_filesystem(temp_location)[1], path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def memory_map_file(location: str) -> pa.Buffer:
    """Memory-map a file so that all workers on a machine share its pages.

    A remote file is first downloaded to the executor's ``SparkFiles`` directory.
    """
    file_system, path = _resolve_filesystem(location)
    if not isinstance(file_system, fs.LocalFileSystem):
        cached_path = Path(
            SparkFiles.getRootDirectory(), xxh3_128_hexdigest(location.encode())
        ).absolute()
        if not cached_path.exists():
            temp_path = f"{cached_path}.{uuid4().hex}"
            fs.copy_files(path, temp_path, source_filesystem=file_system)
            os.replace(temp_path, cached_path)
        path = str(cached_path)
    with pa.memory_map(path) as file:
        return file.read_buffer()
