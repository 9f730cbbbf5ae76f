"""Tests for the ML jobs: holdout quality, data leakage and reproducibility."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import Books, EmptySelectionError
from tallyhouse.functions.cells import is_true, parse_date
from tallyhouse.jobs import learning
from tallyhouse.plans.common_sql import TABLES_SQL, clean, label
from tallyhouse.sources.books import LEDGER
from tests.support import categories, read_csv, run_duckdb_sql, txn, values

QUARTER_START = date(2026, 7, 1)
SPENDING_SQL = "FROM ledger WHERE money < 0 AND listed_group <> 'Transfers' AND is_hidden IS NOT true"


def with_modified_ledger(spark, folder, **columns):
    """Return Books with the given ledger columns overridden and the ledger repartitioned into new files."""
    books = Books(spark, folder)
    books.stored(LEDGER).replace(books.ledger().withColumns(columns).repartition(3))
    return books


def test_suggestions_meet_merchant_baseline_without_label_leakage(spark, sample_dir):
    ground_truth = run_duckdb_sql(
        f"""{TABLES_SQL},
        rows AS (
            SELECT row_no, is_open, lower({label("merchant")}) AS merchant, nullif(name, 'Uncategorized') AS filed
            FROM ledger LEFT JOIN known_categories ON name = {clean("category")}),
        seen AS (SELECT merchant, filed, count(*) AS n FROM rows WHERE NOT is_open AND filed IS NOT NULL GROUP BY ALL)
        SELECT row_no, filed, coalesce(
            (SELECT first(filed ORDER BY n DESC, filed) FROM seen WHERE seen.merchant = rows.merchant),
            (SELECT filed FROM seen GROUP BY filed ORDER BY sum(n) DESC, filed LIMIT 1)) AS baseline
        FROM rows WHERE is_open""",
        sample_dir,
    ).to_pylist()
    job = learning.suggest_categories(Books(spark, sample_dir))
    suggestions = values(job.rows, "row_no", "suggested_category", "score")
    category_by_row = {row_no: category for row_no, category, _ in suggestions}
    assert [row[0] for row in suggestions] == sorted(
        row["row_no"] for row in ground_truth
    )
    assert all(category and 0 <= score <= 1 for _, category, score in suggestions)

    labeled_rows = [row for row in ground_truth if row["filed"]]
    accuracy = np.mean(
        [category_by_row[row["row_no"]] == row["filed"] for row in labeled_rows]
    )
    baseline_accuracy = np.mean(
        [row["baseline"] == row["filed"] for row in labeled_rows]
    )
    assert accuracy >= baseline_accuracy
    assert job.figures == pytest.approx(
        {"model_accuracy": accuracy, "baseline_accuracy": baseline_accuracy}
    )

    masked_books = with_modified_ledger(
        spark,
        sample_dir,
        category=F.when(is_true("needs_review"), "Rent").otherwise(F.col("category")),
    )
    assert (
        values(
            learning.suggest_categories(masked_books).rows,
            "row_no",
            "suggested_category",
            "score",
        )
        == suggestions
    )


def test_saved_model_scores_rows_without_retraining(make_books):
    bakery = txn("r", merchant="North Bakery")
    taxi = txn("r", merchant="City Taxi", category="Taxi", amount="-40")
    reviewed_rows = [bakery] * 5 + [taxi] * 3
    unreviewed_rows = [
        txn("seen", merchant="CITY TAXI"),
        txn("new", merchant="Harbour Taxi"),
        {"txn_id": None},
    ]
    books = make_books(
        ledger_rows=reviewed_rows
        + [row | {"needs_review": "yes"} for row in unreviewed_rows],
        category_records=categories(Daily=["Groceries", "Taxi"]),
    )
    learning.suggest_categories(books)
    books.stored(LEDGER).replace(books.ledger().where("needs_review = 'yes'"))
    job = learning.suggest_categories(books, retrain=False)
    seen, new, blank = values(job.rows, "row_no", "suggested_category", "score")
    assert [seen[1], new[1], blank[1]] == ["Taxi", "Taxi", "Groceries"]
    assert seen[2] > new[2] > blank[2]
    edit_rows = read_csv(job.written["suggested_edits.csv"])
    assert [(row["Transaction ID"], row["Category"]) for row in edit_rows] == [
        ("seen", "Taxi"),
        ("new", "Taxi"),
    ]
    with pytest.raises(EmptySelectionError):
        learning.suggest_categories(books)
    assert learning.suggest_categories(books, retrain=False).rows.count() == 3


def test_forecast_rmse_is_near_baseline_without_target_leakage(spark, sample_dir):
    ground_truth = run_duckdb_sql(
        f"""{TABLES_SQL}
        SELECT household_id, group_name, (sum(-money) FILTER (day BETWEEN '2025-07-01' AND '2026-06-30'))::DOUBLE / 4
               AS mean,
               sum(if(day BETWEEN '2026-07-01' AND '2026-09-30', -money, 0)) AS actual
        {SPENDING_SQL} GROUP BY ALL HAVING mean IS NOT NULL ORDER BY ALL""",
        sample_dir,
    ).to_pylist()
    job = learning.forecast_spend(Books(spark, sample_dir), quarter_start=QUARTER_START)
    rows = sorted(job.rows.collect())
    assert [tuple(row[:4]) for row in rows] == [
        tuple(row.values()) for row in ground_truth
    ]
    assert all(0 <= row.forecast_spend < math.inf for row in rows)
    errors = {
        f"{name}_rmse": math.sqrt(
            np.mean([(row[column] - float(row.actual_spend)) ** 2 for row in rows])
        )
        for name, column in (
            ("model", "forecast_spend"),
            ("baseline", "baseline_spend"),
        )
    }
    assert {name: job.figures[name] for name in errors} == pytest.approx(errors)
    assert errors["model_rmse"] != errors["baseline_rmse"]
    assert errors["model_rmse"] <= 1.2 * errors["baseline_rmse"]

    masked_books = with_modified_ledger(
        spark,
        sample_dir,
        amount=F.when(parse_date("txn_date") >= F.lit(QUARTER_START), "-999").otherwise(
            F.col("amount")
        ),
    )
    rerun_rows = sorted(
        learning.forecast_spend(
            masked_books, quarter_start=QUARTER_START
        ).rows.collect()
    )
    assert [row.forecast_spend for row in rerun_rows] == [
        row.forecast_spend for row in rows
    ]


@pytest.mark.parametrize("growth", [1.0, 1.3])
def test_forecast_learns_constant_growth_rate(make_books, growth):
    rows = [
        txn(
            "t",
            household_id=household,
            txn_date=f"{2023 + quarter // 4}-{quarter % 4 * 3 + 1}-1",
            amount=f"{-100 * household * growth**quarter}",
        )
        for household in range(1, 21)
        for quarter in range(15)
    ]
    books = make_books(
        ledger_rows=rows, category_records=categories(Food=["Groceries"])
    )
    forecast_df = learning.forecast_spend(books, quarter_start=QUARTER_START).rows
    assert values(forecast_df, "forecast_spend / actual_spend") == pytest.approx(
        [1] * 20, abs=0.01
    )


def test_single_series_forecast_uses_full_history_and_handles_short_history(make_books):
    def run_forecast(amounts):
        dates = [
            f"{2026 - (lag + 2) // 4}-{(1 - lag) % 4 * 3 + 1}-1"
            for lag in range(len(amounts))
        ]
        rows = [
            txn("t", txn_date=day, amount=f"-{amount}")
            for day, amount in zip(dates, reversed(amounts))
        ]
        books = make_books(
            ledger_rows=rows, category_records=categories(Food=["Groceries"])
        )
        job = learning.forecast_spend(books, quarter_start=QUARTER_START)
        return (
            *values(job.rows, "forecast_spend", "baseline_spend")[0],
            job.figures["examples"],
        )

    increasing_amounts = list(range(100, 1900, 100))
    forecast, baseline, example_count = run_forecast(increasing_amounts)
    assert (baseline, example_count) == (1650, 17) and forecast > 1750
    assert run_forecast([900, *increasing_amounts[1:]])[0] != forecast
    assert run_forecast([100]) == (25, 25, 0)


def test_category_ranked_fourth_per_token_contributes_to_score(make_books):
    def make_training_rows(token, *names):
        return [
            txn("r", merchant=None, raw_name=token, category=name)
            for name in (*names, *names, "Fourth")
        ]

    categories_by_token = {
        token: [f"{token}{rank}" for rank in range(3)]
        for token in ("alpha", "beta", "gamma")
    }
    unreviewed_row = txn(
        "new",
        merchant="Unseen",
        raw_name="alpha beta gamma",
        amount="-9999",
        needs_review="yes",
    )
    books = make_books(
        ledger_rows=[
            *(
                row
                for token, names in categories_by_token.items()
                for row in make_training_rows(token, *names)
            ),
            unreviewed_row,
        ],
        category_records=categories(
            Daily=[
                "Fourth",
                *(name for names in categories_by_token.values() for name in names),
            ]
        ),
    )
    assert values(learning.suggest_categories(books).rows, "suggested_category") == [
        "Fourth"
    ]


def test_segments_explain_spending_profile_variance(spark, sample_dir):
    spend = run_duckdb_sql(
        f"{TABLES_SQL} SELECT household_id, group_name, sum(-money)::DOUBLE AS spend {SPENDING_SQL} GROUP BY ALL",
        sample_dir,
    )
    totals = (
        spend.to_pandas()
        .pivot(index="household_id", columns="group_name", values="spend")
        .fillna(0)
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)
    job = learning.segment_households(Books(spark, sample_dir))
    segments = job.rows.toArrow().to_pandas().set_index("household_id").sort_index()
    assert set(segments.segment) == set(range(5))
    assert segments.top_group.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert np.allclose(segments.total_spend.astype(float), totals.sum(axis=1))
    assert np.allclose(
        segments.distance,
        np.linalg.norm(
            profiles - profiles.groupby(segments.segment).transform("mean"), axis=1
        ),
    )
    assert (segments.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    centroids = profiles.groupby(segments.segment).mean()
    for row in read_csv(job.written["segment_profiles.csv"]):
        assert int(row["households"]) == (segments.segment == int(row["segment"])).sum()
        assert float(row["mean_share"]) == pytest.approx(
            centroids.loc[int(row["segment"])].get(row["group_name"], 0)
        )

    rerun_job = learning.segment_households(
        with_modified_ledger(spark, sample_dir, notes=F.lit(""))
    )
    assert values(rerun_job.rows, *rerun_job.rows.columns) == values(
        job.rows, *job.rows.columns
    )


def test_identical_profiles_share_a_segment(make_books):
    rows = [
        txn("t", household_id=household, amount=f"-{household}")
        for household in (1, 2, 3)
    ]
    books = make_books(
        ledger_rows=[*rows, txn("t", household_id=4, category="Rent")],
        category_records=categories(Food=["Groceries"], Home=["Rent"]),
    )
    actual = values(
        learning.segment_households(books).rows, "household_id", "segment", "distance"
    )
    assert actual[0][1] == actual[1][1] == actual[2][1] != actual[3][1]
    assert {distance for _, _, distance in actual} == {0}
