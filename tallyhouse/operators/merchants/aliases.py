"""Cluster merchant aliases that share the same normalized bank statement text."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import filter_named_merchants
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import with_group_totals
from tallyhouse.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` in the undirected edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node merges into the node with the lowest hash among itself and its neighbours, with a new hash seed per
    iteration. The graph shrinks by a constant factor per iteration even if it is one long chain, and never gains edges.
    """
    mappings = []
    edges = materialize(edges.filter("a <> b").distinct())
    for seed in count():
        neighbors = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) as (node, choice)"
        )
        representative = F.min_by(
            "choice", F.struct(F.xxhash64(F.lit(seed), "choice"), "choice")
        )
        mapping = materialize(
            neighbors.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = look_up(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) as a", "greatest(new_a, new_b) as b"
        )
        edges = materialize(contracted.filter("a <> b").distinct())
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = look_up(mapping, labels.toDF("component", "final"), ["component"])
        labels = joined.selectExpr("node", "coalesce(final, component) as component")
    return labels


def cluster_merchant_aliases(ledger: DataFrame) -> DataFrame:
    """Cluster merchant names across households, and propose each cluster's most frequent name as its canonical name.

    Two names are linked if they occur with the same *stem*: the lowercased statement text with non-letters removed.
    Each name is linked only to the alphabetically first name of its stem, which yields the same components as
    linking all pairs.
    """
    stem = F.regexp_replace(F.lower("raw_name"), r"\P{L}+", "").alias("stem")
    stem_counts = materialize(
        filter_named_merchants(ledger, fold=True)
        .groupBy("merchant", stem)
        .agg(F.count("*").alias("rows"))
    )
    edges = with_group_totals(
        stem_counts.filter("stem <> ''"), ["stem"], hub=F.min("merchant")
    )
    components = connected_components(
        edges.selectExpr("hub as a", "merchant as b")
    ).toDF("merchant", "component")
    names = (
        stem_counts.groupBy("merchant")
        .agg(F.sum("rows").alias("row_count"))
        .join(components, "merchant", "left")
    )
    clustered = with_group_totals(
        names.withColumn("component", F.coalesce("component", "merchant")),
        ["component"],
        canonical_name=F.expr("min_by(merchant, struct(-row_count, merchant))"),
        cluster_names=F.count("*"),
        cluster_rows=F.sum("row_count"),
    )
    return clustered.select(
        "merchant", "canonical_name", "row_count", "cluster_names", "cluster_rows"
    )
