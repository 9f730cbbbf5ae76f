"""Tests for exact results and linear memory use on the worst-case input: one long text of short, identical words."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tallyhouse.llm import decontamination, quality, quality_classifier, simhash
from tallyhouse.llm.pii.detector import default_detector

WORD_COUNT = 1_000_000


@contextmanager
def within_fifty_times(word):
    """Yield an array holding one text of `word` repeated, and assert that peak memory is at most 50 times its size."""
    texts = pa.array([word * WORD_COUNT])
    tracemalloc.start()
    try:
        yield texts
        assert tracemalloc.get_traced_memory()[1] / texts.nbytes <= 50
    finally:
        tracemalloc.stop()


def test_simhash_fingerprint():
    with within_fifty_times("a ") as texts:
        assert simhash._compute_fingerprints(texts, 3)["fingerprint"].view(
            np.uint64
        ) == xxh64_intdigest(b"a a a", 42)


def test_repetition_metrics():
    with within_fifty_times("a ") as texts:
        metrics = quality._compute_metrics(texts, quality.QualityRules())
    assert (metrics["n_repeat_words"], metrics["longest_repeat"]) == (
        WORD_COUNT,
        WORD_COUNT - 1,
    )


def test_text_statistics():
    with within_fifty_times("a ") as texts:
        assert (
            quality_classifier.measure(texts)["distinct_word_share"] == 1 / WORD_COUNT
        )


def test_decontamination_probes_every_shingle():
    match_all_filter = decontamination._Sieve(np.full(4, -1), [3])
    with within_fifty_times("a ") as texts:
        batches = decontamination._generate_probes(
            [pa.record_batch({"doc": [1], "text": texts})], match_all_filter, 13
        )
        assert sum(len(batch["doc"]) for batch in batches) == 1 + WORD_COUNT - 2


def test_pii_detection():
    detector = default_detector()
    with within_fifty_times("1,") as texts:
        assert detector.find(texts) == [[]]
