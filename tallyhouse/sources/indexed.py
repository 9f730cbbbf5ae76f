"""Ledger files bucketed and sorted by transaction key, so joins and aggregations on it avoid shuffling the ledger.

Spark reads bucketing metadata only from its catalog. The folder remains the source of truth: a temporary external table
is registered for each write or read, and dropping an external table does not delete its files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keyed import KEY_PART, with_index
from tallyhouse.runtime.scratch import catalog_entry
from tallyhouse.schema import HOUSEHOLD, METADATA_PREFIX, TXN_KEY
from tallyhouse.sources.formats import SUCCESS_MARKER_CONF, WriteObserver

# The keys are stored as metadata columns, so readers that ignore bucketing see an ordinary table version.
_METADATA_COLUMN_NAMES = {
    name: f"{METADATA_PREFIX}{name}" for name in (TXN_KEY, KEY_PART)
}
_STORED_KEYS = [HOUSEHOLD, *_METADATA_COLUMN_NAMES.values()]


def write_indexed(
    df: DataFrame, folder: str, num_buckets: int, observer: WriteObserver
) -> None:
    """Write one sorted file per bucket. No shuffle is needed if ``df`` still has the bucketing it was read with."""
    bucketed_df = (
        with_index(df)
        .withColumnsRenamed(_METADATA_COLUMN_NAMES)
        .repartition(num_buckets, *_STORED_KEYS)
    )
    writer = (
        observer(bucketed_df)
        .write.bucketBy(num_buckets, *_STORED_KEYS)
        .sortBy(*_STORED_KEYS)
        .option(SUCCESS_MARKER_CONF, True)
    )
    with catalog_entry(df.sparkSession, folder) as (table_name, location):
        writer.saveAsTable(table_name, "parquet", path=location)


def read_indexed(spark: SparkSession, folder: str, num_buckets: int) -> DataFrame:
    """Read the output of :func:`write_indexed`, including its index columns and other metadata columns."""
    schema_ddl = spark.read.parquet(folder).schema.toDDL()
    keys = ", ".join(_STORED_KEYS)
    bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {num_buckets} BUCKETS"
    with catalog_entry(spark, folder) as (table_name, location):
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION :folder",
            {"folder": location},
        )
        df = spark.table(table_name).withColumnsRenamed(
            {stored: name for name, stored in _METADATA_COLUMN_NAMES.items()}
        )
    # While a key is qualified by the table name, Spark misses that a union with co-partitioned rows preserves bucketing.
    return df.withMetadata(HOUSEHOLD, {"buckets": num_buckets})
