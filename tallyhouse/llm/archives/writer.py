"""Write web pages to WACZ packages, each with a WARC archive, a sorted index and a package descriptor."""

import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.archives.records import format_index_line, format_record
from tallyhouse.llm.storage import create_file, qualify_path, working_space
from tallyhouse.llm.tasks import Columns, iter_chunk_slices, map_partitions
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.formats import write_files

DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
PACKAGE_MANIFEST = "packages.parquet"

_ARCHIVE_NAME = "data.warc.gz"
_MANIFEST_SCHEMA = "package string, records long"


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, Any]:
    """Write a ZIP member uncompressed, so that it supports range reads, and return its resource descriptor."""
    checksum, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            checksum.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    pages: Iterator[dict], folder: str, captured_at: datetime, max_bytes: int
) -> Columns:
    """Write pages to one package until its archive reaches ``max_bytes`` or the iterator is exhausted."""
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, metadata = format_record(page, captured_at)
            location = {
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                format_index_line(metadata | location, captured_at).encode()
            )
            page_entries.append(
                {"url": metadata["url"], "ts": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"}
            )
            yield record
            offset += len(record)
            if offset >= max_bytes:
                return

    package_path, file = create_file(folder, ".wacz")
    with file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_member(package, f"archive/{_ARCHIVE_NAME}", iter_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{json.dumps(entry)}\n".encode() for entry in page_entries),
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return {"package": [package_path], "records": [len(index_lines)]}


def _write_partition(
    batches: Iterator[pa.RecordBatch], **options: Any
) -> Iterator[Columns]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        yield _write_package(chain([first_page], pages), **options)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 0,
    max_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return ``package`` and ``records`` per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id become response
    records and the rest become revisit records that refer to that id. A null id sorts lowest. Null HTML is written as
    an empty payload, a null URL as ``about:blank``, and invalid URL characters are percent-encoded. Empty input
    produces no packages. The returned manifest is also written to ``folder/packages.parquet``, which must not already
    exist. Only files listed in the manifest are guaranteed to be complete.
    """
    require_columns(pages, ("page_id", "url", "html"), "the table of pages")
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    folder = qualify_path(spark, folder)
    write_fn = partial(
        _write_partition,
        folder=folder,
        captured_at=captured_at.astimezone(UTC),
        max_bytes=max_bytes,
    )
    with working_space(spark):
        eligible = hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
        digest_groups = eligible.groupBy("digest").agg(
            F.max("page_id").alias("original_id"), F.count("*").alias("copies")
        )
        flagged = look_up(
            hashed,
            materialize(digest_groups.filter("copies > 1").drop("copies")),
            ["digest"],
        )
        flagged = flagged.withColumn(
            "is_revisit",
            F.expr("original_id is not null and not page_id <=> original_id"),
        )
        write_files(
            map_partitions(flagged, write_fn, _MANIFEST_SCHEMA),
            f"{folder}/{PACKAGE_MANIFEST}",
            "parquet",
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{PACKAGE_MANIFEST}")
