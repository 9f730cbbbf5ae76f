"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts lineage, can be read column by column, and tells the optimizer
its true size. Only folders that this module created under a random name are ever removed.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SetupError
from tallyhouse.runtime.filesystem import resolve

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_dirs: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise SetupError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return tempfile.gettempdir()


def _get_run_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    if run_key not in _run_dirs:
        file_system, path = resolve(spark, f"{shared_dir}/tallyhouse-{uuid4().hex}")
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _run_dirs[run_key] = path.toString()
    return _run_dirs[run_key]


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused scratch path."""
    return f"{_scope.get() or _get_run_dir(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in long-running applications."""
    scope_dir = new_scratch_dir(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = resolve(spark, scope_dir)
        file_system.delete(path, True)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, using ``spark`` if given or their own session."""
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    rows.write.parquet(scratch_dir, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


@contextmanager
def catalog_entry(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the fully qualified path of ``folder``, and drop the table on exit.

    The path is qualified because the catalog would otherwise resolve it against the warehouse directory.
    """
    table_name, (file_system, path) = f"tallyhouse_{uuid4().hex}", resolve(
        spark, folder
    )
    try:
        yield table_name, file_system.makeQualified(path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``keys``. A temporary catalog entry gives Spark the bucket spec."""
    spark = rows.sparkSession
    with catalog_entry(spark, new_scratch_dir(spark)) as (table_name, location):
        rows.write.bucketBy(num_buckets, *keys).saveAsTable(
            table_name, "parquet", path=location
        )
        return spark.table(table_name)
