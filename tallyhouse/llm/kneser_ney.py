"""Text scoring with an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

N-grams are counted in Spark and written to shared storage as sorted hash arrays, without pruning. Workers memory-map
those files, so scoring needs no shuffle and no on-heap copy of the model.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import group_sums
from tallyhouse.llm.hash_tables import HashTable
from tallyhouse.llm.ngram_counts import (
    BEGIN,
    CHUNK_BYTES,
    COUNT,
    END,
    FOLLOWER_KINDS,
    FOLLOWERS,
    CountStats,
    Tokens,
    count_ngrams,
    count_vocabulary,
    hash_ngrams,
    tokenize,
)
from tallyhouse.llm.storage import (
    open_file,
    write_file_atomically,
    qualify_path,
    working_space,
)
from tallyhouse.llm.tasks import Columns, build_text_udf_columns, compute_shard_count
from tallyhouse.runtime.filesystem import list_names
from tallyhouse.runtime.scratch import new_scratch_dir

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary table and one n-gram table per order, starting with unigrams, each with its count statistics."""

    documents: int
    vocabulary: HashTable
    word_tally: CountStats
    tables: list[HashTable]
    tallies: list[CountStats]

    @property
    def tokens(self) -> int:
        """The number of training tokens: all words, plus one end token per document."""
        return self.word_tally.total + self.documents

    @property
    def outcomes(self) -> int:
        """The vocabulary size: the number of distinct training tokens, plus one for out-of-vocabulary tokens."""
        return sum(self.word_tally[1:]) + (self.documents > 0) + 1

    @classmethod
    def load(cls, folder: str) -> "LanguageModel":
        """Load a trained model from ``folder``, given as a URI or an absolute path on a mounted filesystem."""
        with open_file(f"{folder}/{_METADATA_FILE}") as file:
            n_documents, vocabulary, word_stats, tables, ngram_stats = json.loads(
                file.read()
            )
        tables, ngram_stats = [HashTable(*table) for table in tables], [
            CountStats(*stats) for stats in ngram_stats
        ]
        return cls(
            n_documents,
            HashTable(*vocabulary),
            CountStats(*word_stats),
            tables,
            ngram_stats,
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three Kneser-Ney discounts from the numbers of n-grams seen one to four times.

    Falls back to half the count when the data is too sparse to give an estimate between zero and the count.
    """
    scale = counts_of_counts[0] / max(counts_of_counts[0] + 2 * counts_of_counts[1], 1)
    discounts = []
    for count, (n_current, n_next) in enumerate(
        zip(counts_of_counts[:3], counts_of_counts[1:4]), start=1
    ):
        discount = count - (count + 1) * scale * n_next / n_current if n_current else 0
        discounts.append(discount if 0 < discount < count else count / 2)
    return discounts


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 * 2**20,
) -> LanguageModel:
    """Train a model on every n-gram in the ``text`` column. Tokens are ASCII-lowercased words plus an end token.

    A null or empty text contributes only an end token, and duplicate rows are all counted. With no input rows, every
    token is out of vocabulary and has probability one. Files are written to ``folder``, which must be empty and
    defaults to shared scratch space that lasts for the lifetime of the application. One shard is created per
    ``shard_bytes`` of text, which bounds the size of each task.
    """
    if order < 1:
        raise SetupError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    folder = qualify_path(spark, folder or new_scratch_dir(spark))
    if list_names(spark, folder):
        raise SetupError(f"{folder} is not empty")
    n_documents, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    n_shards = compute_shard_count(texts, total_bytes or 0, shard_bytes)
    with working_space(spark):
        vocabulary, word_stats = count_vocabulary(texts, n_shards, folder)
        tables, ngram_stats = zip(
            *count_ngrams(texts, n_documents, vocabulary, order, folder)
        )
    model = LanguageModel(
        n_documents, vocabulary, word_stats, list(tables), list(ngram_stats)
    )
    write_file_atomically(
        f"{folder}/{_METADATA_FILE}", [json.dumps(astuple(model)).encode()]
    )
    return model


def token_probabilities(model: LanguageModel, tokens: Tokens) -> np.ndarray:
    """Return each token's probability given its context, interpolating all orders down to the uniform distribution."""
    probabilities = np.full(len(tokens.ids), 1 / model.outcomes)
    total, n_singletons, n_doubletons, *n_three_plus = model.tallies[0]
    # Start with a synthetic table entry for the empty (order zero) context.
    values, inverse = np.array(
        [0, total, n_singletons, n_doubletons, sum(n_three_plus)]
    )[:, None], np.array([0])
    for order, (table, stats) in enumerate(zip(model.tables, model.tallies), start=1):
        # A token's context is the (n-1)-gram that ends just before it. Unseen contexts back off fully to lower orders.
        discounts, contexts, is_seen = (
            estimate_discounts(stats[1:5]),
            np.roll(inverse, 1),
            values[FOLLOWERS] > 0,
        )
        normalizers = is_seen / values[FOLLOWERS].clip(min=1)
        backoff_mass = sum(
            discount * n_types
            for discount, n_types in zip(discounts, values[FOLLOWER_KINDS])
        )
        probabilities *= np.where(is_seen, backoff_mass * normalizers, 1).take(contexts)
        values, inverse = table.look_up_distinct(hash_ngrams(tokens.ngrams(order)))
        discounted = values[COUNT] - np.take(
            [0, *discounts], values[COUNT].astype(np.int64), mode="clip"
        )
        probabilities += discounted.take(inverse) * normalizers.take(contexts)
    return probabilities


def _score(texts: pa.Array, model: LanguageModel) -> Columns:
    tokens = tokenize(texts, model.vocabulary, len(model.tables))
    is_scored = tokens.ids != BEGIN
    counts = np.where(tokens.ids == END, model.documents, tokens.counts)

    def log_likelihood(probabilities: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log10(np.where(is_scored, probabilities, 1)), tokens.offsets[:-1]
        )

    lengths = group_sums(is_scored, tokens.offsets)
    scores = log_likelihood(token_probabilities(model, tokens))
    return {
        "n_tokens": lengths,
        "n_known": group_sums(counts > 0, tokens.offsets),
        "base_score": log_likelihood((counts + 1) / (model.tokens + model.outcomes)),
        "score": scores,
        "perplexity": 10 ** (-scores / lengths),
    }


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's base-10 log probability of the whole text, and ``base_score`` is that of a unigram baseline
    with add-one smoothing. A null or empty text is scored as a single end token.
    """
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return docs.withColumns(
        build_text_udf_columns(
            docs, partial(_score, model=model), schema, max_bytes=CHUNK_BYTES
        )
    )
