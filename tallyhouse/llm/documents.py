"""Document keys, and helpers for joining per-document results back to the input rows.

Ids may be null or duplicated, so a document is keyed by its id and a hash of its text. Operators work on narrow tables
with that key and restore the other columns only at the end, which avoids column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.keyed import look_up

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def _text_or_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def _key_and_text_columns(docs: DataFrame) -> list[Column]:
    require_columns(docs, ("doc_id", "text"), "the table of documents")
    text = _text_or_empty("text")
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )
    # Match the stored key type exactly. Otherwise joins need a cast, which adds a second shuffle after an aggregation.
    return [key.cast(DOC_KEY_TYPE).alias("doc"), text.alias("text")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and ``text``, neither of which is null."""
    return docs.select(*_key_and_text_columns(docs))


def skew_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to a table that is unique on ``key``, salting skewed keys with a hash of ``doc``."""
    return look_up(
        rows.withColumn("draw", F.xxhash64("doc")), table, [key], "inner"
    ).drop("draw")


def join_by_doc_key(
    docs: DataFrame, doc_results: DataFrame, how: str = "left", *, once: bool = False
) -> DataFrame:
    """Join per-document results on ``doc``, adding ``text`` and packing the original columns into a ``row`` struct.

    If ``once`` is set, rows are deduplicated by key. Per-document results grow with the corpus, so they are never
    broadcast, and each text is shuffled exactly once.
    """
    key, _ = _key_and_text_columns(docs)
    rows = docs.select(key, F.struct("*").alias("row"))
    joined = (rows.dropDuplicates(["doc"]) if once else rows).join(
        doc_results.hint("merge"), "doc", how
    )
    return joined.withColumn("text", _text_or_empty("row.text"))


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the original columns from the ``row`` struct and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
