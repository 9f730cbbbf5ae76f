"""Predefined queries that run each operator on a directory of tables and return a summary row per document or piece.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html). Texts, token ids and lists are reported as hashes so that runs are cheap to
compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.alignment.corpus import align_documents
from tallyhouse.llm.alignment.tokens import TokenizerPair
from tallyhouse.llm.archives.reader import read_index, read_records
from tallyhouse.llm.archives.writer import write_packages
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.kneser_ney import train_language_model, with_perplexity
from tallyhouse.llm.line_dedup import drop_common_lines
from tallyhouse.llm.packing import TokenizerConfig, assign_sequences, split_into_pieces
from tallyhouse.llm.pii.detector import with_pii_spans
from tallyhouse.llm.pii.patterns import PATTERN_KINDS
from tallyhouse.llm.quality import with_quality_metrics
from tallyhouse.llm.quality_classifier import train_quality_model, with_quality_score
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.substring_dedup import drop_repeated_passages
from tallyhouse.llm.toxicity import train_toxicity_model, with_toxicity
from tallyhouse.runtime.scratch import new_scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_word_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the lowercasing word-level BPE in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return TokenizerConfig(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=1,
        by_word=True,
    )


def get_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Return the byte-level BPE and SentencePiece tokenizers in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair(
        f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", by_word=True
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes (CRC32) to the given fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document piece, with the checksum of its token ids and its assigned sequence."""
    pieces = split_into_pieces(
        _read_documents(spark, folder), get_word_tokenizer_config(), max_length=2048
    )
    return assign_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with one of seven folds held out."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, folds=7))
    model = train_language_model(docs.filter("not held_out"), order=3)
    scored = with_perplexity(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives with payload deduplication, then read back each page's record metadata."""
    packages = write_packages(
        read_table(spark, folder, "pages"), new_scratch_dir(spark), min_revisit_bytes=0
    )
    records = read_records(read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark, and the count and hash of the matched item ids."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and the hash of the remaining text."""
    deduped = drop_common_lines(
        _read_documents(spark, folder), min_length=40, min_documents=5
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality filter."""
    return with_quality_metrics(_read_documents(spark, folder)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 20+ words; return each document's removed word count and remaining words' hash."""
    deduped = drop_repeated_passages(_read_documents(spark, folder), window=20)
    normalized_text = F.trim(
        F.regexp_replace(F.regexp_replace("text", r"[\x09-\x0D]", " "), "  +", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return with_pii_spans(_read_documents(spark, folder)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, training with one of five folds held out."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the total
    word count for the language.
    """
    top_phrases = mine_collocations(read_table(spark, folder, "documents"), top=2_000)
    count_exprs = (
        "count as a",
        "left_count as l",
        "right_count as r",
        "total_words as n",
    )
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, training with one of four folds held out."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, folds=4)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = with_quality_score(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token alignment between two tokenizers, with a hash of its alignment groups, if any."""
    aligned = align_documents(_read_documents(spark, folder), get_tokenizer_pair())
    return aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
