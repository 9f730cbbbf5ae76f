"""Test queries against hand-computed results for small tables covering ties, blanks and boundary values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import get_all_queries
from tests.support import values, write_tables
from tests.worked_examples import WORKED_EXAMPLES


def as_written(column, data_type):
    if data_type in ("date", "timestamp"):
        return f"string({column})"
    return (
        f"round(double({column}), 9)"
        if data_type.startswith(("decimal", "double"))
        else column
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because query planning dominates on small tables."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = WORKED_EXAMPLES[name]
        df = get_all_queries()[name](
            spark.newSession(), write_tables(base_dir / name, **example.tables)
        )
        dtypes = dict(df.dtypes)
        return values(
            df,
            *[
                as_written(column, dtypes.get(column, ""))
                for column in example.columns.split()
            ],
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = WORKED_EXAMPLES[name].rows
    assert set(actual) == set(expected) and len(actual) == len(expected)
