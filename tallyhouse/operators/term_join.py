"""Substring matching of many literal terms against many texts, using a q-gram join instead of a loop over the terms.

A text that contains a term also contains each of its q-grams (substrings of q bytes). Each term is therefore indexed
by a single q-gram, the one shared by the fewest other terms. Texts are joined to this index on their own q-grams,
and the resulting candidate pairs are verified. Longer terms use a larger q, which keeps the index keys selective.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize

# A term's q is the largest of these widths that does not exceed its length in bytes.
_QGRAM_WIDTHS = (24, 12, 6, 3, 2, 1)


def _explode_qgrams(rows: DataFrame, text: str, width: Column) -> DataFrame:
    """Explode a text into one row per distinct q-gram hash, ``_gram``. Slicing bytes avoids rescanning the string."""
    encoded = rows.filter(F.octet_length(text) >= width).withColumn(
        "_bytes", F.col(text).cast("binary")
    )
    offsets = F.sequence(F.lit(1), F.length("_bytes") - width + 1)
    hashes = F.transform(
        offsets, lambda offset: F.xxhash64(F.substring("_bytes", offset, width))
    )
    return encoded.withColumn("_gram", F.explode(F.array_distinct(hashes))).drop(
        "_bytes"
    )


def index_terms(terms: DataFrame) -> DataFrame:
    """Return the rows with a non-empty ``term``, adding its q as ``_width`` and its rarest q-gram's hash as ``_gram``."""
    width = F.coalesce(*[F.when(F.octet_length("term") >= q, q) for q in _QGRAM_WIDTHS])
    distinct_terms = (
        terms.filter("term <> ''").select("term").distinct().withColumn("_width", width)
    )
    qgrams = _explode_qgrams(distinct_terms, "term", F.col("_width"))
    qgram_frequencies = look_up(
        qgrams,
        qgrams.groupBy("_gram").agg(F.count("*").alias("_terms")),
        ["_gram"],
        "inner",
    )
    rarest_qgrams = qgram_frequencies.groupBy("term", "_width").agg(
        F.min(F.struct("_terms", "_gram"))["_gram"].alias("_gram")
    )
    return look_up(terms, rarest_qgrams, ["term"], "inner")


def candidates(texts: DataFrame, term_index: DataFrame) -> DataFrame:
    """Return each candidate pair of a ``_text_no`` and an indexed term once, by joining on q-gram hash.

    The texts themselves are not shuffled, and almost all q-grams missing from the index are filtered out before the join.
    """
    widths = term_index.agg(F.collect_set("_width")).first()[0] or _QGRAM_WIDTHS[:1]
    qgram_dfs = [
        _explode_qgrams(texts, "_text", F.lit(width)).select("_text_no", "_gram")
        for width in widths
    ]
    return look_up(
        reduce(DataFrame.union, qgram_dfs), term_index, ["_gram"], "inner", sparse=True
    ).drop("_gram", "_width")


def with_matched_terms(
    rows: DataFrame, text: Column, terms: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over the rows of ``terms`` whose ``term`` occurs in each row's text, or null if none match.

    Texts and terms are compared without normalization, and matches may overlap. Each distinct text is searched once.
    """
    with_text = rows.withColumn("_text", text)
    texts = materialize(
        with_text.select("_text")
        .distinct()
        .withColumn("_text_no", F.monotonically_increasing_id())
    )
    candidate_pairs = candidates(texts, materialize(index_terms(terms))).join(
        texts, "_text_no"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    matches = (
        candidate_pairs.filter(F.contains("_text", "term"))
        .groupBy("_text_no", "_text")
        .agg(*agg_exprs)
        .drop("_text_no")
    )
    return look_up(with_text, matches, ["_text"]).drop("_text")
