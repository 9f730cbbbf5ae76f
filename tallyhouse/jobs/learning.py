"""Machine learning jobs that train on the ledger."""

from datetime import date

from pyspark.sql import functions as F

from tallyhouse.errors import EmptySelectionError
from tallyhouse.functions.literals import collection_literal
from tallyhouse.jobs.outputs import JobResult, Outputs, log
from tallyhouse.operators.cleaning import unreviewed
from tallyhouse.operators.dimensions import category_groups, collect_group_names
from tallyhouse.operators.keyed import filter_rows_with_id
from tallyhouse.operators.models import categories as suggestions
from tallyhouse.operators.models import forecast, segments
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HEADERS, HOUSEHOLD, TRANSFER_GROUP, TXN_KEY
from tallyhouse.sources.books import CATEGORIES, Books

CATEGORY_MODEL = "category_model"

_SUGGESTION_COLUMNS = ("suggested_category", "score")


def suggest_categories(books: Books, *, retrain: bool = True) -> JobResult:
    """Suggest a category for every unreviewed row and write the suggestions as an edit file.

    Accuracy is evaluated against those rows' existing categories, which are held out from the model.

    retrain: retrain on the reviewed rows even if a stored model exists
    """
    ledger = books.ledger(["category", "needs_review"])
    categories = books.read(CATEGORIES)
    training_df = suggestions.get_training_rows(ledger, categories)
    model_table = books.stored(CATEGORY_MODEL)
    out = Outputs(books)
    if retrain or not model_table.current():
        if training_df.isEmpty():
            raise EmptySelectionError(
                "no reviewed row has a known category to learn from"
            )
        with out:
            out.write(CATEGORY_MODEL, suggestions.train_category_model(training_df))
    scored = suggestions.suggest(
        suggestions.with_usable_category(unreviewed(ledger), categories),
        model_table.read(),
    )
    scored = materialize(
        scored.select(
            "row_no", HOUSEHOLD, "txn_id", "merchant", "filed_as", *_SUGGESTION_COLUMNS
        )
    )
    with out:
        edits = (
            filter_rows_with_id(scored)
            .orderBy(HOUSEHOLD, "row_no")
            .select(HOUSEHOLD, TXN_KEY, *_SUGGESTION_COLUMNS)
        )
        out.write(
            "suggested_edits.csv",
            edits.toDF(HOUSEHOLD, HEADERS["txn_id"], HEADERS["category"], "Score"),
            "csv",
        )
        out.measure(
            suggestions.with_baseline(
                scored.filter("filed_as is not null"), training_df
            ),
            model_accuracy="avg(int(suggested_category = filed_as))",
            baseline_accuracy="avg(int(baseline_category = filed_as))",
        )
    return out.result(scored.select("row_no", HOUSEHOLD, *_SUGGESTION_COLUMNS))


def forecast_spend(books: Books, *, quarter_start: date) -> JobResult:
    """Forecast a quarter's spend per household and group using only earlier data, and compare it with actuals.

    quarter_start: any date in the first of the three months to forecast
    """
    ledger = books.ledger(["txn_date", "amount", "category"])
    quarterly_spend = materialize(
        forecast.compute_quarterly_spend(ledger, books.read(CATEGORIES), quarter_start)
    )
    model = forecast.fit(quarterly_spend)
    if not model.examples:
        log.warning(
            "no earlier quarter follows a year with spending, so the forecast is the baseline"
        )
    forecasts = forecast.predict(quarterly_spend, model)
    with Outputs(books) as out:
        out.write("spend_forecast", forecasts)
        out.measure(
            forecasts,
            model_rmse="sqrt(avg(pow(forecast_spend - actual_spend, 2)))",
            baseline_rmse="sqrt(avg(pow(baseline_spend - actual_spend, 2)))",
        )
    return out.result(forecasts, examples=model.examples)


def segment_households(books: Books, *, segment_count: int = 5) -> JobResult:
    """Cluster households by spending mix and write each segment's size and mean profile.

    segment_count: number of segments to create
    """
    categories = books.read(CATEGORIES)
    groups = [
        name
        for name in collect_group_names(category_groups(categories))
        if name != TRANSFER_GROUP
    ]
    profiles = materialize(
        segments.build_spending_profiles(
            books.ledger(["amount", "category"]), categories, groups
        )
    )
    segmented = materialize(segments.with_segment(profiles, segment_count))
    centroids = segments.compute_segment_means(segmented, groups)
    households = segments.with_distance(segmented, centroids).drop("profile")
    share_by_group = F.map_from_arrays(
        collection_literal(groups, "array<string>"), "mean_profile"
    )
    shares = centroids.select(
        "segment",
        "households",
        F.explode(share_by_group).alias("group_name", "mean_share"),
    )
    with Outputs(books) as out:
        out.write(
            "segment_profiles.csv", shares.orderBy("segment", "group_name"), "csv"
        )
        out.write("household_segments", households)
    return out.result(households)
