"""Read WACZ web archives in place: load the indexes first, then fetch only the byte ranges of the selected records."""

import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.archives.records import (
    RECORD_SCHEMA,
    parse_index_line,
    parse_record,
)
from tallyhouse.llm.archives.writer import PACKAGE_MANIFEST
from tallyhouse.llm.archives.zip_directory import (
    STORED,
    ArchiveError,
    list_members,
    read_lines,
)
from tallyhouse.llm.storage import open_file
from tallyhouse.llm.tasks import Columns, map_partitions
from tallyhouse.runtime.filesystem import exists

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_ENTRY_SCHEMA = "package string, url string, timestamp string, mime string, digest string, offset long, length long"
_ROWS_PER_BATCH = 256


def _to_column_batches(rows: Iterator[dict[str, Any]]) -> Iterator[Columns]:
    return (
        {name: [row[name] for row in batch] for name in batch[0]}
        for batch in batched(rows, _ROWS_PER_BATCH)
    )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the WACZ files under a folder in a ``package`` column.

    If the folder has a manifest, it takes precedence, because failed task attempts may have left orphaned files.
    An incomplete manifest raises ``ArchiveError``.
    """
    if exists(spark, manifest_path := f"{folder}/{PACKAGE_MANIFEST}"):
        if not exists(spark, f"{manifest_path}/_SUCCESS"):
            raise ArchiveError(f"the writing of {folder} was not finished")
        return spark.read.parquet(manifest_path).select("package")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def _entries(package: str) -> Iterator[dict[str, Any]]:
    with open_file(package) as file:
        members = {member.name: member for member in list_members(file)}
        index_names = [
            name
            for name in members
            if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
        ]
        if not index_names:
            raise ArchiveError("there is no index")
        lines = (
            line for name in index_names for line in read_lines(file, members[name])
        )
        for entry in filter(None, map(parse_index_line, lines)):
            archive = members.get(f"archive/{entry['filename']}")
            offset, length = int(entry["offset"]), int(entry["length"])
            if (
                archive is None
                or archive.method != STORED
                or not 0 <= offset < offset + length <= archive.size
            ):
                raise ArchiveError(
                    f"{entry['filename']} is missing, compressed, or shorter than the index says"
                )
            metadata = {
                name: entry.get(name) for name in ("url", "timestamp", "mime", "digest")
            }
            yield {
                "package": package,
                **metadata,
                "offset": archive.offset + offset,
                "length": length,
            }


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for package in (
        package for batch in batches for package in batch["package"].to_pylist()
    ):
        try:
            yield from _to_column_batches(_entries(package))
        except (ValueError, zlib.error) as error:
            raise ArchiveError(f"{package}: {error}") from error


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of each distinct, non-null ``package``, with ``offset`` relative to the package's start.

    The result is a regular DataFrame that can be filtered or joined on ``url``, ``timestamp``, ``mime`` or
    ``digest`` before any record is read. A corrupt package raises an error that includes its path.
    """
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each path is tiny but expensive to process, so set the partition count explicitly rather than by data size.
    distinct_packages = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    return map_partitions(distinct_packages, _read_indexes, _INDEX_ENTRY_SCHEMA)


def _records(
    package: str, file: pa.NativeFile, locations: list[dict[str, int]]
) -> Iterator[dict[str, Any]]:
    start = locations[0]["offset"]
    data = file.read_at(
        max(location["offset"] + location["length"] for location in locations) - start,
        start,
    )
    for offset, length in (location.values() for location in locations):
        try:
            yield parse_record(data[offset - start : offset - start + length])
        except (ValueError, OSError, EOFError, zlib.error) as error:
            raise ArchiveError(f"{package}, at byte {offset}: {error}") from error


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Read the records in each byte range. Batches never span ranges, so large payloads don't accumulate in memory."""
    ranges = (
        row
        for batch in batches
        for row in zip(batch["package"].to_pylist(), batch["places"])
    )
    for package, rows in groupby(ranges, key=lambda row: row[0]):
        with open_file(package) as file:
            for _, locations in rows:
                yield from _to_column_batches(
                    _records(package, file, locations.as_py())
                )


def read_records(entries: DataFrame, range_bytes: int = 2**20) -> DataFrame:
    """Read the record for each index entry. Records starting in the same ``range_bytes`` block share a single read.

    A revisit record has no ``payload``; its ``payload_bytes`` and ``payload_digest`` describe the payload of the page
    it ``refers_to``. Ranges are distributed evenly across partitions, so a very large package is read in parallel.
    """
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = entries.select(
        "package",
        "offset",
        "length",
        F.expr(f"offset div {range_bytes}").alias("range"),
    )
    locations = F.sort_array(F.collect_list(F.struct("offset", "length"))).alias(
        "places"
    )
    ranges = (
        bucketed.repartition(num_partitions, "package", "range")
        .groupBy("package", "range")
        .agg(locations)
    )
    return map_partitions(
        ranges.sortWithinPartitions("package", "range"), _read_ranges, RECORD_SCHEMA
    )
