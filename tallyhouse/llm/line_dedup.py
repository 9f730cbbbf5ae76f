"""Line-level deduplication of boilerplate: long lines shared by many documents. No Python runs on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    join_by_doc_key,
    skew_join,
    select_keyed_texts,
    restore_columns,
)
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.words import WHITE_SPACE, lower_ascii
from tallyhouse.runtime.scratch import materialize


def _find_lines_to_drop(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        "doc", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    # With a 128-bit hash, no collisions are expected even among trillions of distinct lines.
    hashed = materialize(
        stripped.select(
            "doc", "position", F.unhex(F.md5(lower_ascii(F.col("line")))).alias("hash")
        )
    )

    line_docs = hashed.select("hash", "doc.doc_id").distinct()
    doc_counts = line_docs.groupBy("hash").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    common_lines = materialize(
        doc_counts.filter(F.col("documents") >= min_documents).select("hash", "keeper")
    )

    duplicates = skew_join(hashed, common_lines, "hash").filter(
        ~F.col("doc.doc_id").eqNullSafe(F.col("keeper"))
    )
    return duplicates.groupBy("doc").agg(F.collect_set("position").alias("dropped"))


def drop_common_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    with_counts: bool = True
) -> DataFrame:
    """Remove common lines from ``text``; ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalized line that has at least
    ``min_length`` code points and appears under at least ``min_documents`` distinct ids is kept only in the document
    with the largest id. Rows that share an id, including null, count as one document. A null or empty text counts as
    one empty line, and a document whose lines are all dropped is kept with an empty text.
    """
    lines_to_drop = materialize_result(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, min_length, min_documents)
    )
    joined = join_by_doc_key(docs, lines_to_drop).withColumn(
        "lines", F.split("text", "\n")
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    counts = {
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return restore_columns(
        joined, text=F.coalesce(cleaned_text, "text"), **(counts if with_counts else {})
    )
