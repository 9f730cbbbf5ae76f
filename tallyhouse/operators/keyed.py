"""Skew-resistant deduplication and lookups by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import quoted
from tallyhouse.functions.text import trim_to_null
from tallyhouse.runtime.scratch import materialize, materialize_bucketed
from tallyhouse.runtime.sizing import (
    MAX_GROUP_ROWS,
    get_broadcast_threshold,
    input_bytes,
    is_broadcastable,
    is_bucketed_by,
    is_scan,
    is_small,
    limit,
    share,
    get_shuffle_partitions,
)
from tallyhouse.schema import TRANSACTION_KEYS, TXN_KEY

KEY_PART = "key_part"

# Trimming decodes the whole string. Nearly every id starts and ends with printable ASCII and can skip that step.
_HAS_PRINTABLE_ENDS_SQL = (
    "txn_id between '!' and '~' and substr(binary(txn_id), -1) between X'21' and X'7E'"
)

# Only the N most frequent keys are salted. Any other key holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000

# The Bloom filter has one 64-bit word for every few keys, capped at a size that is safe to broadcast.
# Beyond the cap, its false positive rate rises.
_BLOOM_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 2**21


def is_indexed(rows: DataFrame) -> bool:
    """Return whether ``rows`` still has the index columns of an indexed ledger; see :func:`with_index`."""
    return {TXN_KEY, KEY_PART} <= set(rows.columns)


def with_txn_key(rows: DataFrame) -> DataFrame:
    """Add the trimmed transaction id, which is null where the id is blank. Indexed rows already have it."""
    if is_indexed(rows):
        return rows
    return rows.withColumn(
        TXN_KEY,
        F.coalesce(
            F.expr(f"if({_HAS_PRINTABLE_ENDS_SQL}, txn_id, null)"),
            trim_to_null("txn_id"),
        ),
    )


def without_txn_key(rows: DataFrame) -> DataFrame:
    """Drop the column added by :func:`with_txn_key`, unless ``rows`` is indexed."""
    return rows if is_indexed(rows) else rows.drop(TXN_KEY)


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of salt values for each in ``_parts``."""
    salt_count = F.ceil(F.count("*") / limit(rows, MAX_GROUP_ROWS)).alias("_parts")
    skewed_keys = (
        rows.dropna(subset=keys).groupBy(*keys).agg(salt_count).filter("_parts > 1")
    )
    return F.broadcast(
        materialize(skewed_keys.orderBy(F.desc("_parts")).limit(_MAX_SALTED_KEYS))
    )


def with_index(ledger: DataFrame) -> DataFrame:
    """Add the trimmed id and a ``key_part`` salt, which together with the household bucket any ledger evenly.

    The salt is positive for rows with a skewed id, negative for rows without an id, and 0 otherwise.
    """
    if is_indexed(ledger):
        return ledger
    keyed = with_txn_key(share(ledger))
    row_hash = F.xxhash64("row_no")
    salt = F.when(F.isnull(TXN_KEY), -1 - F.pmod(row_hash, F.lit(2**31))).otherwise(
        1 + F.pmod(row_hash, F.col("_parts"))
    )
    joined = keyed.join(
        _find_skewed_keys(keyed, list(TRANSACTION_KEYS)), list(TRANSACTION_KEYS), "left"
    )
    return joined.select(
        *map(quoted, keyed.columns), F.coalesce(salt, F.lit(0)).alias(KEY_PART)
    )


def without_index(rows: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`with_index`."""
    return rows.drop(TXN_KEY, KEY_PART) if is_indexed(rows) else rows


def filter_rows_with_id(rows: DataFrame) -> DataFrame:
    """Return the rows that have a transaction id, with the trimmed id added."""
    return with_txn_key(rows).filter(F.isnotnull(TXN_KEY))


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(
        *[quoted(name) for name in rows.columns if name not in keys]
    )
    return (
        rows.groupBy(*keys)
        .agg(agg_func(value_struct, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation drops duplicates before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation drops duplicates before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def materialize_grouped(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a table that was just grouped by ``keys``, for sparse lookups on the same keys.

    If it may be too large to broadcast, each shuffle partition is written as a bucket, so that a later join only
    shuffles the other side.
    """
    if is_small(table) or input_bytes(table) <= get_broadcast_threshold(table):
        return materialize(table)
    return materialize_bucketed(table, keys, get_shuffle_partitions(table))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with skewed keys salted across several tasks, replicating their ``table`` rows for each salt value.

    Skew is detected from row counts because adaptive query execution uses compressed sizes, and misses skewed keys
    whose rows compress well.
    """
    skewed_keys = _find_skewed_keys(rows, keys)
    row_hash = F.xxhash64(
        *[quoted(name) for name, data_type in rows.dtypes if "<" not in data_type]
    )
    # Rows with a null key never match, so they can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, row_hash).otherwise(
        F.coalesce(F.pmod(row_hash, F.col("_parts")), F.lit(0))
    )
    salted = rows.join(skewed_keys, keys, "left").withColumn("_salt", salt)
    replicated = table.join(skewed_keys, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, nvl(_parts, 1) - 1))")
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _with_bloom_position(rows: DataFrame, keys: list[str], num_words: int) -> DataFrame:
    """Add the Bloom filter word index of each row's key as ``_word``, and its four bits in that word as ``_mask``."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    position_columns = {
        "_word": F.pmod("_hash", F.lit(num_words)),
        "_mask": F.expr(mask),
    }
    return (
        rows.withColumn("_hash", F.xxhash64(*keys))
        .withColumns(position_columns)
        .drop("_hash")
    )


def _bloom_filter_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join, shuffling only the rows that pass a blocked Bloom filter of the table's keys. No other row can match."""
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        # Equal keys of different types have different hashes.
        return _salted_join(rows, table, keys, how)
    num_words = min(table.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    has_key = " and ".join(f"{quoted(key)} is not null" for key in keys)
    bloom_filter = (
        _with_bloom_position(table.filter(has_key), keys, num_words)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    probed = _with_bloom_position(rows, keys, num_words).join(
        F.broadcast(materialize(bloom_filter)), "_word", "left"
    )
    might_match = F.expr(f"((_bits & _mask) = _mask and {has_key}) <=> true")
    bloom_columns = ("_word", "_mask", "_bits")
    candidates = probed.filter(might_match).drop(*bloom_columns)
    # Salting would force a shuffle of the bucketed table.
    if is_bucketed_by(table, keys) and _find_skewed_keys(candidates, keys).isEmpty():
        joined = candidates.join(table, keys, how)
    else:
        joined = _salted_join(materialize(candidates), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(*bloom_columns), allowMissingColumns=True
    )


def _bucketed_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join indexed rows on their bucket columns, replicating ``table`` rows for each salt value of a skewed id."""
    salted_keys = materialize(
        rows.filter(f"{KEY_PART} > 0").select(*keys, KEY_PART).distinct()
    )
    replicated = table.withColumn(KEY_PART, F.lit(0).cast("bigint")).unionByName(
        table.join(salted_keys, keys)
    )
    return rows.join(replicated, [*keys, KEY_PART], how)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sparse: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    If ``rows`` is large, the table is materialized first so that Spark knows its actual size, unless it is clearly
    small. A small table is broadcast and ``rows`` is never shuffled. With a large table, skewed keys are salted,
    unless ``rows`` is an indexed ledger, which is joined without being shuffled.

    Set ``sparse`` if most rows will have no match. Those rows then skip the shuffle, even if the table is large.
    This may read ``rows`` several times, so it must be deterministic. A table from :func:`materialize_grouped` is
    not shuffled either, unless one of its keys is skewed.
    """
    join_func = DataFrame.join
    if not is_small(rows) and not (is_small(table) and is_broadcastable(table)):
        can_reuse_buckets = is_bucketed_by(table, keys) and not is_indexed(rows)
        if not (is_scan(table) or can_reuse_buckets):
            table = materialize(
                table.select(*keys) if how in ("left_semi", "left_anti") else table
            )
        if not is_broadcastable(table):
            shuffle_join = _bloom_filter_join if sparse else _salted_join
            join_func = (
                _bucketed_join
                if is_indexed(rows) and tuple(keys) == TRANSACTION_KEYS
                else shuffle_join
            )
    joined = join_func(rows, table, list(keys), how)
    ordered_columns = rows.columns + [
        name for name in joined.columns if name not in rows.columns
    ]
    return (
        joined
        if joined.columns == ordered_columns
        else joined.select(*map(quoted, ordered_columns))
    )


def upsert_by_key(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all rows of each key found in ``updates`` and insert new keys. Columns from both sides are kept."""
    unchanged = look_up(
        rows, updates.select(*keys).distinct(), keys, "left_anti", sparse=True
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)
