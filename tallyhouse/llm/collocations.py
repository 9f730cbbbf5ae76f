"""Mine collocations: phrases whose parts rarely occur without each other.

Only maximum-length n-gram windows are counted. Each word starts one window of ``lead`` columns, padded past the end of
its text segment. A shorter phrase's count equals the number of windows with that prefix, so a single ROLLUP produces
the counts for all lengths.

Nearly all windows are unique, so two lossless pruning rules truncate them early with padding. First, no phrase is more
frequent than its rarest word, so a rare word ends a window just as punctuation does. Second, a prefix must be rare if
the total count of its hash bucket is below the minimum (the PCY algorithm; Park, Chen and Yu, 1995).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import combine, sizes_to_offsets
from tallyhouse.llm.hash_tables import HashTable
from tallyhouse.llm.lookup_tables import Entries, write_hash_table
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    compute_shard_count,
)
from tallyhouse.llm.words import Words, split_words
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import top_n_per_group, with_row_number
from tallyhouse.runtime.scratch import materialize

UNKNOWN_LANGUAGE = "und"

_IS_SEGMENT_DELIMITER = bytes(chr(byte) in ".,;:!?\n\x0b\x0c\r" for byte in range(256))
_IS_WORD_BYTE = bytes(
    not _IS_SEGMENT_DELIMITER[byte] and chr(byte) not in " \t" for byte in range(256)
)
_PADDING = 0
_PHRASE_KEY = ["lang", "phrase"]
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class PhraseRules:
    """Settings for selecting candidate phrases.

    max_words: maximum phrase length in words
    min_count: minimum number of occurrences
    absorbed_percent: drop a phrase if a single longer candidate accounts for at least this percentage of its count
    words_per_task: approximate number of windows a task holds in memory at once; does not affect the result
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    words_per_task: int = 3_000_000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.words_per_task) < 1:
            raise SetupError(
                "max_words must be at least 2, and min_count and words_per_task at least 1"
            )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    require_columns(docs, ("doc_id", "text", "lang"), "the table of documents")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    return docs.select(
        F.xxhash64("doc_id", "text").alias("lot"),
        lang,
        F.col("text").cast("string").alias("text"),
    )


def _terms(chunk: pa.RecordBatch) -> tuple[Words, Columns, np.ndarray]:
    """Tokenize a chunk and return its words, its distinct (``lang``, ``word``) terms, and each word's term index."""
    words = split_words(chunk["text"], _IS_WORD_BYTE, lower=True)
    langs = chunk["lang"].dictionary_encode()
    pairs = pa.array(
        langs.indices.to_numpy().astype(np.int64)[words.owners] << 32 | words.codes
    ).dictionary_encode()
    lang_codes, word_codes = np.divmod(pairs.dictionary.to_numpy(), 2**32)
    word_strings = pc.ascii_rtrim(words.vocabulary.take(word_codes), " ").cast(
        chunk["lang"].type
    )
    return (
        words,
        {"lang": langs.dictionary.take(lang_codes), "word": word_strings},
        pairs.indices.to_numpy(),
    )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    _, terms, term_indices = _terms(chunk)
    return {**terms, "count": np.bincount(term_indices)}


def _hash_terms(terms: Columns | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term to a 64-bit key and a 63-bit fingerprint, making collisions negligible even for trillions."""
    joined = pc.binary_join_element_wise(
        terms["lang"], terms["word"], pa.scalar(" ", terms["word"].type)
    )
    digests = b"".join(
        map(
            xxh3_128_digest,
            joined.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    keys, fingerprints = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return keys.copy(), (fingerprints >> np.uint64(1)).view(np.int64)


def _entries(vocabulary: pa.RecordBatch) -> Entries:
    keys, fingerprints = _hash_terms(vocabulary)
    return keys, np.stack([vocabulary["code"].to_numpy(), fingerprints])


def _encode_words(chunk: pa.RecordBatch, vocabulary: HashTable) -> Columns:
    """Encode each text's runs of two or more frequent words within a segment. A negated code marks a run's last word."""
    words, terms, term_indices = _terms(chunk)
    keys, fingerprints = _hash_terms(terms)
    stored_codes, stored_fingerprints = vocabulary.look_up(keys)
    codes = np.append(
        (stored_codes * (stored_fingerprints == fingerprints))[term_indices], 0
    ).astype(np.int32)

    continues_run = np.append(False, (codes[:-1] > 0) & (codes[1:] > 0))
    segment_ends = np.flatnonzero(
        np.frombuffer(words.source.translate(_IS_SEGMENT_DELIMITER), bool)
    )
    continues_run[np.searchsorted(words.source_starts, segment_ends)] = False
    in_run = continues_run[:-1] | continues_run[1:]
    signed_codes = np.where(continues_run[1:], codes[:-1], -codes[:-1])[in_run]
    return {
        "lot": chunk["lot"],
        "codes": pa.LargeListArray.from_arrays(
            sizes_to_offsets(in_run)[words.offsets], signed_codes
        ),
    }


def _build_windows(
    encoded: DataFrame, num_partitions: int, max_words: int
) -> DataFrame:
    """Build a padded n-gram window ``w0``, ``w1``, ... starting at each word except the last of a run."""
    # Repartition whole texts by their hash (``lot``) so that the window function needs no additional shuffle.
    texts = encoded.repartition(num_partitions, "lot").withColumn(
        "text_no", F.monotonically_increasing_id()
    )
    words = texts.select(
        "lot", "text_no", F.posexplode("codes").alias("position", "code")
    )
    window_spec = Window.partitionBy("text_no", "lot").orderBy("position")
    lead_cols = {
        f"w{offset}": F.lead("code", offset).over(window_spec)
        for offset in range(1, max_words)
    }
    windows = (
        words.withColumns(lead_cols)
        .filter("code > 0")
        .selectExpr("lot", "code as w0", *lead_cols)
    )

    padded_cols, in_same_run = {}, F.lit(True)
    for name in lead_cols:
        padded_cols[name] = F.when(in_same_run, F.abs(name)).otherwise(_PADDING)
        in_same_run &= F.col(name) > 0
    return windows.withColumns(padded_cols)


def _prune_partition(
    batches: Iterator[pa.RecordBatch], hot_words: int, min_count: int
) -> Iterator[Columns]:
    """Pad each window from the word at which its prefix is provably rare, and drop windows left with only one word."""
    if not (all_batches := list(batches)):
        return
    windows = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(all_batches).columns]
    )
    for size in range(2, len(windows) + 1):
        eligible = np.flatnonzero(
            (windows[size - 1] != _PADDING) & (windows[:size].max(axis=0) > hot_words)
        )
        buckets = combine(windows[:size, eligible].astype(np.uint64)) >> np.uint64(
            63 - len(eligible).bit_length()
        )
        buckets = buckets.view(np.int64)
        windows[size - 1 :, eligible[np.bincount(buckets)[buckets] < min_count]] = (
            _PADDING
        )
    yield dict(
        zip(
            all_batches[0].column_names,
            windows.compress(windows[1] != _PADDING, axis=1),
        )
    )


def _prune_rare_suffixes(
    windows: DataFrame, num_partitions: int, hot_words: int, min_count: int
) -> DataFrame:
    """Repartition windows by prefix and prune them. Codes up to ``hot_words`` could each fill half a partition.

    To avoid skew, the partition key is the shortest prefix (of two or more words) that contains a non-hot word, and
    only prefixes with such a word are eligible for pruning. Windows of only hot words are partitioned by their text's
    hash and pass through unchanged.
    """
    word_cols = windows.columns[1:]
    prefixes = [word_cols[:size] for size in range(2, len(word_cols) + 1)]
    partition_key = F.coalesce(
        *[
            F.when(F.greatest(*prefix) > hot_words, F.xxhash64(*prefix))
            for prefix in prefixes
        ],
        "lot",
    )
    prune_fn = partial(_prune_partition, hot_words=hot_words, min_count=min_count)
    partitioned = windows.select(
        F.pmod(partition_key, F.lit(64 * num_partitions)).alias("address"), *word_cols
    ).repartition(num_partitions, "address")
    return map_partitions(
        partitioned.drop("address"),
        prune_fn,
        ", ".join(f"{name} int" for name in word_cols),
    )


def _count_frequent_prefixes(windows: DataFrame, min_count: int) -> DataFrame:
    """Return the ``codes`` and ``count`` of every frequent prefix of two or more words."""
    word_cols = windows.columns
    # Spark pushes this filter below the aggregation, so prefixes that contain padding are never shuffled.
    is_phrase = " and ".join(
        ["w1 is not null", *(f"not {name} <=> {_PADDING}" for name in word_cols)]
    )
    counts = (
        windows.groupBy(*word_cols)
        .count()
        .rollup(*word_cols)
        .agg(F.sum("count").alias("count"))
        .filter(is_phrase)
    )
    return counts.filter(F.col("count") >= min_count).select(
        F.array_compact(F.array(*word_cols)).alias("codes"), "count"
    )


def _decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    codes = phrases.select("*", F.posexplode("codes").alias("position", "code"))
    words = look_up(codes, vocabulary.drop("count"), ["code"], "inner")
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return words.groupBy("codes", "lang", "count").agg(
        F.array_join(ordered_words, " ").alias("phrase")
    )


def count_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return the ``lang``, ``phrase`` and ``count`` of all frequent phrases, including single words.

    Texts are lowercased (ASCII only) and split into segments at line breaks and at any of ``.,;:!?``. Words are
    delimited by spaces and tabs. A phrase never spans segments, and its occurrences may overlap. The row with the
    empty phrase holds the total word count for its language.

    A null text has no words, and a null ``lang`` defaults to "und". Every row is counted, regardless of its id and
    without deduplication. Other columns are ignored, and input with no words produces no rows.
    """
    spark = docs.sparkSession
    texts = _prepare_texts(docs)

    def compute_counts() -> DataFrame:
        partial_counts = map_chunks(
            texts.drop("lot"),
            _count_words,
            "lang string, word string, count long",
            _CHUNK_BYTES,
        )
        word_counts = materialize_result(
            spark,
            lambda: partial_counts.groupBy("lang", "word").agg(
                F.sum("count").alias("count")
            ),
        )
        frequent_words = word_counts.filter(F.col("count") >= rules.min_count)
        vocabulary = materialize(
            with_row_number(
                frequent_words, [], [F.desc("count"), "lang", "word"], "code"
            )
        )
        num_occurrences = vocabulary.agg(F.sum("count")).first()[0] or 0
        num_partitions = compute_shard_count(
            texts, num_occurrences, rules.words_per_task
        )
        hot_words = vocabulary.filter(
            F.col("count") > num_occurrences / num_partitions / 2
        ).count()

        encode_fn = partial(
            _encode_words, vocabulary=write_hash_table(vocabulary, _entries, width=2)
        )
        encoded = map_chunks(
            texts, encode_fn, "lot long, codes array<int>", _CHUNK_BYTES
        )
        windows = _prune_rare_suffixes(
            _build_windows(encoded, num_partitions, rules.max_words),
            num_partitions,
            hot_words,
            rules.min_count,
        )
        phrases = _decode_phrases(
            materialize_result(
                spark, lambda: _count_frequent_prefixes(windows, rules.min_count)
            ),
            vocabulary,
        )
        totals = word_counts.groupBy("lang").agg(
            F.lit("").alias("phrase"), F.sum("count").alias("count")
        )
        return totals.union(vocabulary.select("lang", "word", "count")).union(
            phrases.select(*totals.columns)
        )

    return materialize_result(spark, compute_counts)


def _subphrase(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def _drop_absorbed_phrases(candidates: DataFrame, rules: PhraseRules) -> DataFrame:
    spans = [
        (start, size)
        for size in range(2, rules.max_words)
        for start in range(1, rules.max_words - size + 2)
    ]
    if not spans:
        return candidates
    subphrase_cols = [
        F.when(F.size("words") >= size + max(start - 1, 1), _subphrase(start, size))
        for start, size in spans
    ]
    subphrases = candidates.select(
        "lang", F.explode(F.array(*subphrase_cols)).alias("phrase"), "count"
    ).dropna()
    superphrase_counts = subphrases.groupBy(*_PHRASE_KEY).agg(
        F.max("count").cast("decimal(20)").alias("longer")
    )
    is_absorbed = 100 * F.col("longer") >= rules.absorbed_percent * F.col("count").cast(
        "decimal(20)"
    )
    return (
        candidates.join(superphrase_counts, _PHRASE_KEY, "left")
        .filter(~is_absorbed.eqNullSafe(True))
        .drop("longer")
    )


def score_phrases(counts: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Score the multi-word phrases from :func:`count_phrases` that are not absorbed by a longer phrase.

    A phrase's ``score`` is the minimum Dice coefficient over all its two-way splits, computed with exact arithmetic,
    scaled by one million and rounded down. ``cut`` is the position of that split, with ties going to the earliest.
    ``left_count`` and ``right_count`` are the counts of the two parts, and ``total_words`` is the language's word count.
    """

    def join_subphrase_count(
        df: DataFrame, subphrase: Column, output_col: str
    ) -> DataFrame:
        keyed = df.withColumnsRenamed({"phrase": "whole", "count": "own"}).withColumn(
            "phrase", subphrase
        )
        joined = look_up(keyed, counts, _PHRASE_KEY, "inner").drop("phrase")
        return materialize(
            joined.withColumnsRenamed(
                {"count": output_col, "whole": "phrase", "own": "count"}
            )
        )

    def compute_scores() -> DataFrame:
        candidates = counts.filter(F.col("phrase").contains(" ")).withColumn(
            "words", F.split("phrase", " ")
        )
        split_positions = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
        splits = materialize(
            _drop_absorbed_phrases(candidates, rules).withColumn("cut", split_positions)
        )
        splits = join_subphrase_count(splits, _subphrase(1, F.col("cut")), "left_count")
        splits = join_subphrase_count(
            splits, _subphrase(F.col("cut") + 1, rules.max_words), "right_count"
        )
        score = F.expr(
            "2000000 * cast(count as decimal(20)) div (cast(left_count as decimal(20)) + right_count)"
        )
        weakest_split = F.min(
            F.struct(score.alias("score"), "cut", "left_count", "right_count")
        ).alias("weakest")
        scored = materialize(
            splits.groupBy(*_PHRASE_KEY, "count")
            .agg(weakest_split)
            .select(*_PHRASE_KEY, "count", "weakest.*")
        )
        return look_up(
            scored,
            counts.filter("phrase = ''").selectExpr("lang", "count as total_words"),
            ["lang"],
        )

    return materialize_result(counts.sparkSession, compute_scores)


def mine_collocations(
    docs: DataFrame, rules: PhraseRules = PhraseRules(), *, top: int = 2_000
) -> DataFrame:
    """Return the ``top`` highest-scoring rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in UTF-8 byte order.
    """
    scored = materialize_result(
        docs.sparkSession, lambda: score_phrases(count_phrases(docs, rules), rules)
    )
    return top_n_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("count"), "phrase"], top, "rank"
    )
