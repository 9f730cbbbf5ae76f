"""Five-stage pipeline that turns raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output and the table directory. All but the last preserve
their input columns. Null and empty texts fail the quality rules, duplicate rows are reduced to one by the
near-duplicate stage, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_common_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import read_table, get_word_tokenizer_config
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.storage import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and recompute ``n_chars`` if that column is present."""
    cleaned_df = drop_common_lines(
        docs, min_length=40, min_documents=5, with_counts=False
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 token ids, each with a checksum."""
    return pack_documents(
        docs, get_word_tokenizer_config(), max_length=2048
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage.

    Each intermediate result is written to the scratch space of the stage that consumes it and is deleted with that
    space, so shared storage never holds more than two versions of the corpus.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
