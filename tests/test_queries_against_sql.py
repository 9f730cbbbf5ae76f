"""Check that every query with a reference SQL statement returns the same rows as that SQL does in DuckDB.

Each query runs on realistic data via the normal code paths, and on edge-case data via the large-input code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.plans.catalog import get_all_queries
from tallyhouse.runtime.sizing import SMALL_INPUT_BYTES
from tests.support import (
    LARGE_INPUT_CONF,
    CODEGEN_CONF,
    assert_same_rows,
    run_duckdb_sql,
    settings,
)

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def find_forbidden_operators(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def with_plan_check(write_method):
    """Wrap a writer method to reject forbidden operators, since most of a job's work is in intermediate writes."""

    def wrapper(writer, *args, **kwargs):
        if writer._spark.conf.get(SMALL_INPUT_BYTES, None) == "0":
            assert not find_forbidden_operators(writer._df)
        write_method(writer, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, odd_dir):
    """Yield a future per selected case. Cases run concurrently because query planning dominates on small tables."""

    def run_query(name, tables):
        data_dir, conf = (
            (sample_dir, CODEGEN_CONF)
            if tables == "realistic"
            else (odd_dir, LARGE_INPUT_CONF)
        )
        session = spark.newSession()
        with settings(session, conf):
            df = QUERIES[name](session, data_dir)
            return data_dir, df.toArrow(), find_forbidden_operators(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as monkeypatch:
        for method in ("save", "parquet"):
            monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        pool = ThreadPoolExecutor(4)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "hostile"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(runs, name, tables):
    data_dir, actual, forbidden_operators = runs.pop((name, tables)).result()
    expected = run_duckdb_sql(REFERENCE_SQL[name], data_dir)
    assert expected.num_rows
    assert_same_rows(actual, expected)
    assert not forbidden_operators
