"""End-to-end tests for the corpus pipeline and built-in reports, using directories of Parquet tables."""

import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.runtime.scratch import materialize, new_scratch_dir, scratch_scope
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text, sorted_rows

FOOTER = random_text(100, 40)
ITEM = random_text(101, 20)


def write_input_dir(path, rows):
    texts = [text for _, text in rows]
    document_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.nulls(len(rows), pa.string())
            for name in (*CONFLICTING_COLUMNS, "kept", "n_lines", "fingerprint")
        },
    }
    pq.write_table(pa.table(document_columns), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [10, 9], "text": [ITEM, ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        *((doc_id, f"{random_text(doc_id, 60)}\n{FOOTER}") for doc_id in range(1, 6)),
        (6, random_text(1, 60)),
        (7, f"{random_text(7, 60)} {ITEM}"),
        *[(8, random_text(8, 30_000))] * 2,
        (None, random_text(9, 60)),
        (20, None),
        (21, ""),
        (22, f"{FOOTER}\n{FOOTER}"),
    ]
    input_dir = write_input_dir(tmp_path, rows)
    docs, ids_by_stage = queries.read_table(spark, input_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == previous_docs.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in sorted_rows(docs, "doc_id")])
    filtered_ids = [1, 2, 3, 4, 5, 6, 7, 8, 8, None]
    assert ids_by_stage == [
        filtered_ids,
        filtered_ids,
        [1, 2, 3, 4, 5, 7, 8, None],
        [1, 2, 3, 4, 5, 8, None],
    ]
    assert sorted_rows(
        docs.filter("doc_id in (4, 5)"), "doc_id", "text", "n_chars"
    ) == [
        (4, random_text(4, 60), len(random_text(4, 60))),
        (*rows[4], len(rows[4][1])),
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(ids_by_stage[-1])
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_intermediate_result_is_deleted_after_next_stage_reads_it(
    spark, tmp_path, monkeypatch
):
    def count_scratch_tables():
        return len(list(scratch_root.rglob("_SUCCESS")))

    def increment_doc_id(spark, docs, sf_dir):
        table_counts.append(count_scratch_tables())
        return docs.selectExpr("doc_id + 1 as doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count_up", increment_doc_id)] * 4)
    with scratch_scope(spark):
        scratch_root = Path(new_scratch_dir(spark)).parent
        table_counts = []
        result = corpus_pipeline.run(spark, write_input_dir(tmp_path, [(1, "a")]))
        assert sorted_rows(result, "doc_id") == [(5,)]
        assert [*table_counts, count_scratch_tables()] == [0, 1, 1, 1, 1]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write_input_dir(tmp_path, []))
    assert sequences.collect() == [] and "sequence_id" in sequences.columns


def test_reports_return_result_digests(spark, tmp_path):
    # The email address is fictitious.
    input_dir = write_input_dir(
        tmp_path, [(1, ITEM), (2, f" a@b.c\t{ITEM}\n\x0bz "), (3, None)]
    )
    assert sorted_rows(
        queries.repeated_passages(spark, input_dir),
        "doc_id",
        "n_removed",
        "kept_sha256",
    ) == [
        (1, 0, sha256(ITEM)),
        (2, 20, sha256("a@b.c z")),
        (3, 0, sha256("")),
    ]
    assert sorted_rows(
        queries.benchmark_contamination(spark, input_dir),
        "doc_id",
        "n_items",
        "items_sha256",
    )[1:] == [
        (2, 2, sha256("10,9")),
        (3, 0, sha256("")),
    ]
    assert sorted_rows(
        queries.personal_data(spark, input_dir),
        "doc_id",
        "n_email",
        "n_ip",
        "base_sha256",
        "spans",
    )[1:] == [
        (2, 1, 0, sha256("email:1:6"), "email:1:6"),
        (3, 0, 0, sha256(""), ""),
    ]
    assert sorted_rows(queries.near_duplicates(spark, input_dir), "*")[2] == (
        3,
        "0" * 16,
        3,
    )
    assert sorted_rows(queries.common_lines(spark, input_dir), "*")[2] == (
        3,
        1,
        0,
        sha256(""),
    )
    manifest = queries.packing_manifest(spark, input_dir).filter("doc_id = 3")
    assert sorted_rows(manifest, "start", "length", "ids_crc32", "doc_tokens") == [
        (0, 1, zlib.crc32(b"\1\0\0\0"), 1)
    ]


def test_model_reports_beat_baselines_on_held_out_folds(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0

    predictions_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    ((accuracy, baseline_accuracy),) = sorted_rows(
        predictions_df.filter("held_out"),
        "avg(int(predicted = toxic))",
        "avg(1 - toxic)",
    )
    assert accuracy > baseline_accuracy and accuracy == pytest.approx(1, abs=0.05)
