"""Build memory-mapped lookup tables from DataFrames, so that tasks can look up keys without a join or broadcast."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.hash_tables import HashTable, shard_ranges
from tallyhouse.llm.storage import qualify_path, working_space
from tallyhouse.llm.tasks import Columns, map_partitions, map_shards
from tallyhouse.runtime.scratch import materialize, new_scratch_dir

ENTRIES_PER_SHARD = 2**20

# Uniformly distributed unsigned 64-bit keys, and one column of non-negative values per key.
Entries = tuple[np.ndarray, np.ndarray]


def write_hash_table(
    rows: DataFrame, extract_entries: Callable[[pa.RecordBatch], Entries], width: int
) -> HashTable:
    """Write the entries of a materialized DataFrame to a hash table in shared scratch space. Keys must be unique."""
    spark = rows.sparkSession
    value_cols = [f"value{i}" for i in range(width)]
    table = HashTable(
        qualify_path(spark, new_scratch_dir(spark)),
        rows.count() // ENTRIES_PER_SHARD + 1,
        width,
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, values in map(extract_entries, batches):
            order = np.argsort(keys)
            shard_ids = np.empty(len(keys), np.int64)
            for shard_id, key_slice in shard_ranges(keys[order], table.shards):
                shard_ids[order[key_slice]] = shard_id
            yield {
                "shard": shard_ids,
                "key": keys.view(np.int64),
                **dict(zip(value_cols, values)),
            }

    def write_shard(shard: pa.Table) -> Columns:
        entries = shard.drop_null()
        keys = entries["key"].to_numpy().view(np.uint64)
        values = np.stack([entries[name].to_numpy() for name in value_cols])
        order = np.argsort(keys)
        table.write_shard(shard["shard"][0].as_py(), keys[order], values[:, order])
        return {"entries": [len(keys)]}

    sharded = map_partitions(
        rows,
        assign_shards,
        ", ".join(f"{name} long" for name in ("shard", "key", *value_cols)),
    )
    # Add a placeholder row per shard so that a file is written even for empty shards.
    all_shards = sharded.unionByName(
        spark.range(0, table.shards, 1, 1).toDF("shard"), allowMissingColumns=True
    )
    with working_space(spark):
        materialize(map_shards(all_shards, write_shard, "entries long"))
    return table
