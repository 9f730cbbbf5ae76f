"""Forecast next quarter's spend per household and category group.

The baseline is the mean of the last four quarters. A single robust ridge regression, pooled over all households and
earlier quarters, predicts a correction factor from features of those four quarters (``shape``). Both the features and
the target are scale-invariant, so households with very different spending levels can share one model.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.models.spending import get_group_expenses
from tallyhouse.schema import HOUSEHOLD

_NUM_LAGS = 4

# Ridge penalty: the strength of the zero-correction prior, measured in examples of average weight.
_PRIOR_EXAMPLES = 0.5

# Huber loss threshold, in multiples of the baseline. Larger errors, such as a rare huge purchase, are penalized linearly.
_HUBER_DELTA = 2
_IRLS_ITERATIONS = 3

_FEATURE_EXPRS = (
    "1D",
    "lags[0] / level - 1",
    "lags[1] / level - 1",
    "lags[3] / level - 1",
    "(sort_array(lags)[1] + sort_array(lags)[2]) / (2 * level) - 1",
    "array_min(lags) / level - 1",
    f"{_NUM_LAGS} / quarters_kept - 1",
)


@dataclass(frozen=True)
class ForecastModel:
    """Linear model of the relative correction to the baseline, with its number of training examples."""

    coefficients: tuple[float, ...] = (0.0,) * len(_FEATURE_EXPRS)
    examples: int = 0

    @property
    def correction(self) -> str:
        """The predicted correction as a SQL expression over the ``shape`` feature column."""
        return " + ".join(
            f"{coefficient}D * shape[{i}]"
            for i, coefficient in enumerate(self.coefficients)
        )


def compute_quarterly_spend(
    ledger: DataFrame, categories: DataFrame, quarter_start: date
) -> DataFrame:
    """Return ``spent``, the baseline (``level``) and features (``shape``) for each quarter after a year with spending.

    ``back`` is the offset in quarters: 0 for the three months from the month of ``quarter_start``, 1 for the prior three.
    """
    month_offset_sql = f"{quarter_start.year * 12 + quarter_start.month} - 12 * year(txn_date) - month(txn_date)"
    expenses = get_group_expenses(ledger, categories, dated=True).withColumn(
        "back", F.expr(f"ceil(({month_offset_sql}) / 3)")
    )
    quarters = (
        expenses.filter("back >= 0")
        .groupBy(HOUSEHOLD, "group_name", "back")
        .agg(F.sum("flow").alias("flow"))
    )

    lagged = quarters.withColumn(
        "lag", F.explode(F.expr(f"sequence(0, least(back, {_NUM_LAGS}))"))
    )
    trailing_years = lagged.groupBy(
        HOUSEHOLD, "group_name", F.expr("back - lag as back")
    ).agg(
        money_sum("flow", F.expr("lag = 0")).alias("spent"),
        F.array(
            *[
                money_sum("flow", F.col("lag") == lag + 1).cast("double")
                for lag in range(_NUM_LAGS)
            ]
        ).alias("lags"),
        (money_sum("flow", F.expr("lag > 0")).cast("double") / _NUM_LAGS).alias(
            "level"
        ),
        F.max("lag").alias("reach"),
    )
    # Track history length, because the four-quarter mean underestimates spend for a household with a short history.
    with_history = trailing_years.withColumn(
        "quarters_kept", F.max("reach").over(Window.partitionBy(HOUSEHOLD, "back"))
    )
    features_sql = f"array({', '.join(_FEATURE_EXPRS)}) as shape"
    return with_history.filter("level > 0").selectExpr(
        HOUSEHOLD, "group_name", "back", "spent", "level", features_sql
    )


def fit(quarterly_spend: DataFrame) -> ForecastModel:
    """Fit the model on earlier quarters using iteratively reweighted least squares. Quarter 0 is held out.

    With few examples, regularization keeps forecasts close to the baseline. With none, they equal the baseline.
    """
    num_features = len(_FEATURE_EXPRS)
    model = ForecastModel()
    examples = quarterly_spend.filter("back > 0").selectExpr(
        "level", "array_append(shape, spent / level - 1) as shape"
    )
    moment_exprs = [
        f"sum(weight * shape[{i}] * shape[{j}])"
        for i in range(num_features)
        for j in range(num_features + 1)
    ]
    for _ in range(_IRLS_ITERATIONS):
        weight = F.expr(
            f"level / greatest(1, abs({model.correction} - shape[{num_features}]) / {_HUBER_DELTA})"
        )
        weighted = examples.withColumn("weight", weight)
        num_examples, mean_weight, *moments = weighted.selectExpr(
            "count(*)", "avg(weight)", *moment_exprs
        ).first()
        if not num_examples:
            break
        moments = np.reshape(moments, (num_features, num_features + 1))
        coefficients = np.linalg.solve(
            moments[:, :num_features]
            + _PRIOR_EXAMPLES * mean_weight * np.eye(num_features),
            moments[:, num_features],
        )
        # Round for reproducibility: the low-order digits depend on the order in which partial sums are merged.
        model = ForecastModel(tuple(coefficients.round(4).tolist()), num_examples)
    return model


def predict(quarterly_spend: DataFrame, model: ForecastModel) -> DataFrame:
    """Return baseline, actual and forecast spend for each household and group with an expense in the last four quarters."""
    return quarterly_spend.filter("back = 0").selectExpr(
        HOUSEHOLD,
        "group_name",
        "level as baseline_spend",
        "spent as actual_spend",
        f"level * greatest(0, 1 + {model.correction}) as forecast_spend",
    )
