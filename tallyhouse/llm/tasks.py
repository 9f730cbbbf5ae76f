"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import sizes_to_offsets, is_run_start

Columns = Mapping[str, Any]

CHUNK_BYTES = 2**20

# Estimated per-row overhead, so that chunks of empty texts are also bounded in size.
_ROW_OVERHEAD_BYTES = 64


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship this package to the executors so that they do not need it installed."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(), uuid4().hex, f"{package.name}-tasks.zip"
    )
    archive.parent.mkdir()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    _distribute_library(df.sparkSession.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def build_text_udf_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_cols: str,
    max_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Return the output columns of an Arrow UDF that applies ``func`` to chunks of ``text`` and ``extra_cols``."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0], max_bytes)
        ]
        return pa.concat_batches(
            [pa.record_batch(result, schema=arrow_schema) for result in results]
        ).to_struct_array()

    result = F.arrow_udf(apply, schema)(F.col("text").cast("string"), *extra_cols)
    return {name: result[name] for name in arrow_schema.names}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(result, schema=arrow_schema) for result in func(batches)
        )

    return df.mapInArrow(apply, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, sizing the chunks by the ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], max_bytes)
        )

    return map_partitions(df, apply, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str, *extra_keys: str
) -> DataFrame:
    """Group by ``shard`` and ``extra_keys`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def apply(shard: pa.Table) -> pa.Table:
        return pa.table(func(shard), schema=arrow_schema)

    return df.groupBy("shard", *extra_keys).applyInArrow(apply, schema)


def compute_shard_count(df: DataFrame, total_bytes: int, shard_bytes: int) -> int:
    """Return the shard count that targets ``shard_bytes`` per shard, with at least one per shuffle partition."""
    return max(
        -(-total_bytes // shard_bytes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
