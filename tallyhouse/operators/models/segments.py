"""Cluster households into segments by their share of spend in each category group."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.models.spending import get_group_expenses
from tallyhouse.schema import HOUSEHOLD

_PROFILES_PER_TASK = 200_000


def build_spending_profiles(
    ledger: DataFrame, categories: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return each household's total spend, top group and ``profile``, its share of spend in each of ``groups``."""
    expenses = get_group_expenses(ledger, categories, dated=False)
    group_spend = expenses.groupBy(HOUSEHOLD, "group_name").agg(
        F.sum("flow").alias("spend")
    )
    household_spend = group_spend.groupBy(HOUSEHOLD).agg(
        money_sum("spend").alias("total_spend"),
        F.expr("min_by(group_name, struct(-spend, group_name)) as top_group"),
        F.expr(
            "map_from_entries(collect_list(struct(group_name, double(spend * 100)))) as cents"
        ),
    )
    shares_sql = "transform(groups, name -> coalesce(try_element_at(cents, name), 0) / double(total_spend * 100))"
    return household_spend.withColumn(
        "groups", collection_literal(list(groups), "array<string>")
    ).selectExpr(HOUSEHOLD, "total_spend", "top_group", f"{shares_sql} as profile")


def with_segment(
    profiles: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Assign each profile a ``segment``, fitting one k-means model per seed and using the one with the lowest cost."""
    num_households = profiles.count()
    if not num_households:
        return profiles.withColumn("segment", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # K-means initialization samples per partition, so reproducible results need deterministic partitioning and order.
    partitioned = vectors.repartition(
        num_households // _PROFILES_PER_TASK + 1, HOUSEHOLD
    ).sortWithinPartitions(HOUSEHOLD)
    models = [
        KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
            partitioned
        )
        for seed in seeds
    ]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")


def compute_segment_means(segmented: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each segment's size and ``mean_profile``. Shares are averaged as decimals, so row order does not matter."""
    means_sql = ", ".join(
        f"double(avg(cast(profile[{i}] as decimal(18, 17))))"
        for i in range(len(groups))
    )
    return segmented.groupBy("segment").agg(
        F.count("*").alias("households"),
        F.expr(f"cast(array({means_sql}) as array<double>) as mean_profile"),
    )


def with_distance(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each household's Euclidean ``distance`` to its segment's centroid. ``centroids`` has one row per segment."""
    squared_diffs_sql = (
        "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    )
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square))"
    )
    return segmented.join(F.broadcast(centroids), "segment").select(
        *segmented.columns, distance.alias("distance")
    )
