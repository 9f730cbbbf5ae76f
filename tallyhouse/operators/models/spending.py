"""Select the expenses used as input for forecasts and household profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import expenses, drop_hidden_rows
from tallyhouse.operators.dimensions import only_grouped
from tallyhouse.schema import TRANSFER_GROUP


def get_group_expenses(
    ledger: DataFrame, categories: DataFrame, *, dated: bool
) -> DataFrame:
    """Return visible expenses that have a category group, excluding transfers between a household's own accounts."""
    grouped = only_grouped(drop_hidden_rows(ledger), categories).filter(
        F.col("group_name") != TRANSFER_GROUP
    )
    return expenses(grouped, dated=dated)
