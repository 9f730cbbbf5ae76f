"""Tests that reports with a SQL equivalent return the same rows as that query does in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, queries_sql
from tests.support import CODEGEN_CONF, assert_same_rows, settings


@pytest.mark.parametrize(
    "name",
    ["common_lines", "repeated_passages", "benchmark_contamination", "collocations"],
)
def test_report_matches_duckdb(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, f"{name.upper()}_SQL")))
    with settings(spark, CODEGEN_CONF):
        assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)
