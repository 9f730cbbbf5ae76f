"""Tests for files written directly by tasks: path resolution, atomic writes and idempotency under task retries."""

import os
from contextvars import Context
from pathlib import Path

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.llm.archives.reader import find_packages, read_index, read_records
from tallyhouse.llm.archives.writer import PACKAGE_MANIFEST, write_packages
from tallyhouse.llm.archives.zip_directory import ArchiveError
from tallyhouse.llm.kneser_ney import train_language_model, with_perplexity
from tallyhouse.llm.storage import write_file_atomically, qualify_path, working_space
from tests.llm.corpus import documents, in_order, random_text, sorted_rows

ROWS = [(doc_id, random_text(doc_id, 80, vocabulary=20)) for doc_id in range(30)]


def pages(spark):
    return documents(spark, ROWS).selectExpr(
        "doc_id as page_id", "'urn:page' as url", "text as html"
    )


def simulate_task_retries(monkeypatch):
    """Run each task twice and discard the first result, as happens when an executor is lost before reporting success."""
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def map_twice(df, func, schema):
        def run_twice(batches):
            batches = list(batches)
            list(func(iter(batches)))
            return func(iter(batches))

        return map_in_arrow(df, run_twice, schema)

    def apply_twice(grouped_data, func, schema):
        return apply_in_arrow(
            grouped_data, lambda table: [func(table), func(table)][1], schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", map_twice)
    monkeypatch.setattr(GroupedData, "applyInArrow", apply_twice)


def test_path_without_scheme_resolves_to_default_file_system(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    # This is a dummy address; the test never connects to it.
    hadoop_conf.set("fs.defaultFS", "hdfs://localhost:9")
    try:
        assert qualify_path(spark, "/models/a b") == "hdfs://localhost:9/models/a b"
        assert qualify_path(spark, "file:///mnt/models") == "/mnt/models"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_relative_path_resolves_to_same_directory_for_all_tasks(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path, qualify_path(spark, "."))
    assert {
        Path(row.package).parent
        for row in write_packages(pages(spark), relative_path).collect()
    } == {tmp_path}


def test_interrupted_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("lost")

    write_file_atomically(str(tmp_path / "shard"), [b"whole"])
    with pytest.raises(OSError, match="lost"):
        write_file_atomically(str(tmp_path / "shard"), failing_chunks())
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_packages_from_failed_task_attempts_are_not_listed(
    spark, tmp_path, monkeypatch
):
    simulate_task_retries(monkeypatch)
    packages = write_packages(pages(spark), str(tmp_path))
    assert len(list(tmp_path.glob("*.wacz"))) == 2 * packages.count()
    assert sorted_rows(find_packages(spark, str(tmp_path)), "package") == sorted_rows(
        packages, "package"
    )
    assert sorted_rows(
        read_records(read_index(packages)), "page_id", "string(payload)"
    ) == in_order(ROWS)


def test_rejects_incomplete_output_directory(spark, tmp_path):
    (tmp_path / PACKAGE_MANIFEST).mkdir()
    with pytest.raises(ArchiveError, match="not finished"):
        find_packages(spark, str(tmp_path))


def test_task_retries_do_not_double_count_ngrams(spark, monkeypatch):
    def compute_scores():
        docs = documents(spark, ROWS)
        return sorted_rows(
            with_perplexity(docs, train_language_model(docs)),
            "doc_id",
            "base_score",
            "score",
        )

    expected = compute_scores()
    simulate_task_retries(monkeypatch)
    assert compute_scores() == expected


def test_overlapping_working_spaces_restore_conf_on_last_exit(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spaces = [(Context(), working_space(spark)) for _ in range(2)]
    conf_values = []
    for context, space in spaces:
        context.run(space.__enter__)
    for context, space in spaces:
        context.run(space.__exit__, None, None, None)
        conf_values.append(spark.conf.get(conf_key))
    assert conf_values == ["true", "false"]
