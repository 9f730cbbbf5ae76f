"""Train the PII detector and apply it to the full text of each document in a DataFrame."""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.patterns import KINDS, Span, find_pattern_spans
from tallyhouse.llm.pii.semi_crf import SemiCRF, fit_semi_crf
from tallyhouse.llm.tasks import Columns, build_text_udf_columns
from tallyhouse.operators.cleaning import require_columns

_DETECTION_SCHEMA = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, masked_text string"


@cache
def default_detector(examples: int = 3_000) -> SemiCRF:
    """Return a detector trained on ``examples`` synthetic sentences. Training takes a few seconds, once per process."""
    return fit_semi_crf(generate_synthetic_examples(examples))


def train_detector(
    sentences: DataFrame, *, max_examples: int = 5_000, max_length: int = 500
) -> SemiCRF:
    """Train a detector on rows of ``text`` and ``spans``, a list of ``kind``, ``start`` and ``end`` in code points.

    Training runs on the driver, on a pseudo-random sample of at most ``max_examples`` rows whose text is not null and
    has at most ``max_length`` code points. Null ``spans`` are treated as an empty list.
    """
    require_columns(sentences, ("text", "spans"), "the table of labelled sentences")
    sample = (
        sentences.filter(F.length("text") <= max_length)
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    rows = sample.select("text", "spans").collect()
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in rows
    ]
    return fit_semi_crf(examples)


def _merge(text: str, learned: list[Span]) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus the model's spans that do not overlap any of them."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if learned:
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        spans += [
            (*span, False)
            for span in learned
            if not covered[span.start : span.end].any()
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_pii(texts: pa.Array, detector: SemiCRF) -> Columns:
    strings = [text or "" for text in texts.to_pylist()]
    spans = list(map(_merge, strings, detector.find(texts)))
    return {"spans": spans, "masked_text": list(map(_mask, strings, spans))}


def with_pii_spans(docs: DataFrame, detector: SemiCRF | None = None) -> DataFrame:
    """Add the PII ``spans``, sorted by start and then kind, and ``masked_text``. Does not shuffle.

    Exact pattern matches are always kept and are flagged ``by_pattern``. The detector adds what the patterns miss:
    obfuscated email addresses, national phone numbers, names, street addresses, birth dates, ID and account numbers,
    and secrets. Overlapping spans are masked as one, using the kind of the first. A null text is treated as empty and
    has no spans.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs,
            partial(_detect_pii, detector=detector or default_detector()),
            _DETECTION_SCHEMA,
        )
    )
