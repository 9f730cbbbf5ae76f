"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMNS = ("doc", "row", "lines", "Count", "suspects", "odd.`name`")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wÉé')}{rng.randrange(vocabulary)}" for _ in range(num_words)
    )


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "One\xa0word\x1fstill one\x00 \U0001f600 İß"),
        (904, random_text(904, 30_000)),
        (905, "again " * 300),
        (906, "x" * 50_000),
        (907, random_text(907, 60)),
        (907, random_text(907, 60)),
        (908, random_text(908, 60)),
        (908, random_text(909, 70)),
        (None, random_text(910, 60)),
        (None, None),
        (-5, random_text(911, 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], extra: Sequence[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Build a documents DataFrame with a few partitions, filling each ``extra`` column with its own name."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns and sort the rows with :func:`in_order`."""
    return in_order(table.selectExpr(*columns).collect())


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the conflicting columns were passed through unchanged."""
    first_row = result_df.first().asDict()
    assert [first_row[name] for name in CONFLICTING_COLUMNS] == list(
        CONFLICTING_COLUMNS
    )
