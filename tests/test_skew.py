"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.keyed import (
    first_per_key,
    last_per_key,
    look_up,
    upsert_by_key,
)
from tallyhouse.operators.merchants.similarity import join_on_blocking_keys
from tallyhouse.runtime.scratch import materialize
from tests.support import settings, values


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    keys = (
        ["hot"] * 400
        + ["warm"] * 21
        + ["edge"] * 20
        + [f"k{rng.randint(0, 60)}" for _ in range(200)]
        + ["one"]
    )
    return [
        {"key": key, "value": rng.randint(0, 90), "number": number}
        for number, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, records):
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(records)).repartition(5)
    )


def groups(records):
    sorted_records = sorted(
        records, key=lambda record: (record["key"], -record["value"], record["number"])
    )
    return [
        list(group)
        for _, group in groupby(sorted_records, key=lambda record: record["key"])
    ]


def order():
    return [F.desc("value"), "number"]


def test_row_number_per_group(rows, records, either_size):
    expected = sorted(
        (record["number"], pos)
        for group in groups(records)
        for pos, record in enumerate(group, 1)
    )
    assert (
        values(ordered.with_row_number(rows, ["key"], order()), "number", "pos")
        == expected
    )


def test_row_number_without_partition_keys(rows, records, either_size):
    numbered_df = ordered.with_row_number(rows, [], [F.desc("number")])
    assert values(numbered_df, "number + pos") == [len(records)] * len(records)


def test_null_keys_form_one_group(rows, either_size):
    keyed_df = rows.withColumn("key", F.nullif("key", F.lit("hot")))
    assert values(
        ordered.with_row_number(keyed_df, ["key"], order()).filter("key is null"), "pos"
    ) == list(range(1, 401))


@pytest.mark.parametrize("count", [3, 5000])
def test_top_n_per_group(rows, records, either_size, count):
    expected = sorted(
        record["number"] for group in groups(records) for record in group[:count]
    )
    assert (
        values(ordered.top_n_per_group(rows, ["key"], order(), count), "number")
        == expected
    )


def test_lag_and_lead(rows, records, either_size):
    expected = []
    for group in groups(records):
        numbers = {pos: record["number"] for pos, record in enumerate(group, 1)}
        expected += [
            (numbers[pos], pos, numbers.get(pos - 2), numbers.get(pos + 1), len(group))
            for pos in numbers
        ]
    result_df = ordered.with_lag_lead(
        rows,
        ["key"],
        order(),
        {"back": ("number", -2), "ahead": ("number", 1)},
        size="size",
    )
    assert values(result_df, "number", "pos", "back", "ahead", "size") == sorted(
        expected
    )


def test_group_totals(rows, records, either_size):
    expected = sorted(
        (record["number"], len(group)) for group in groups(records) for record in group
    )
    assert (
        values(
            ordered.with_group_totals(rows, ["key"], size=F.count("*")),
            "number",
            "size",
        )
        == expected
    )


@pytest.mark.parametrize("column", ["value", "number"])
def test_median_per_group(rows, records, either_size, column):
    expected = [
        (group[0]["key"], statistics.median(row[column] for row in group), len(group))
        for group in groups(records)
    ]
    medians_df = ordered.aggregate_with_median(
        rows, ["key"], column, "median", F.count("*").alias("size")
    )
    assert values(medians_df, "key", "median", "size") == expected


def test_skewed_group_is_spread_across_tasks(rows, as_if_large):
    numbered_df = ordered.with_row_number(rows, ["key"], order()).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(values(numbered_df.filter("key = 'hot'").groupBy("task").count(), "count"))
        < 200
    )


def test_appended_rows_are_numbered_in_order_after_existing_rows(rows, as_if_large):
    appended = values(
        ordered.append_numbered(
            rows, rows.withColumnRenamed("number", "old"), "number", ["old"]
        ),
        "number",
        "old",
    )
    assert [old for _, old in appended] == list(range(len(appended)))
    assert appended[0][0] >= len(appended) == len({number for number, _ in appended})


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 3, None), ("a", 1, None), ("b", 4, "y")],
        "key string, n int, v string",
    )
    assert values(first_per_key(df, ["key"], "n"), "n", "v") == [(1, None), (4, "y")]
    assert values(last_per_key(df, ["key"], "n"), "n", "v") == [(3, None), (4, "y")]


def test_upsert_replaces_all_rows_for_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x")],
        "key string, n int, `odd.name` string",
    )
    updates_df = spark.createDataFrame([("a", 9), ("c", 8)], "key string, n int")
    assert values(upsert_by_key(df, updates_df, ["key"]), "key", "n", "`odd.name`") == [
        ("a", 9, None),
        ("b", 3, "x"),
        ("c", 8, None),
    ]


def test_multiple_orderings_match_individual_row_numbers(rows, either_size):
    df = ordered.with_row_numbers(
        rows, ["key"], ["value", "number"], {"pos": order(), "arrival": ["number"]}
    )
    assert values(df, "number", "pos") == values(
        ordered.with_row_number(rows, ["key"], order()), "number", "pos"
    )
    assert values(df.filter("key = 'hot'"), "arrival - number") == [1] * 400


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_join_key_is_spread_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, how
):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "case id % 3 when 0 then 0 when 1 then id end as key", "id"
    )
    lookup_df = spark.range(600).groupBy((F.col("id") % 500).alias("key")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = look_up(df, lookup_df, ["key"], how)
        actual = values(joined_df, *joined_df.columns, "spark_partition_id()")
    assert [row[:-1] for row in actual] == values(
        df.join(lookup_df, "key", how), *joined_df.columns
    )
    assert max(Counter((row[0], row[-1]) for row in actual).values()) < 150


def test_skewed_blocking_key_is_spread_across_tasks(spark):
    signatures_df = spark.range(1500).selectExpr(
        "1L as household_id",
        "if(id % 3 = 0, id, 1) as signature",
        "9 as room",
        "9 as size",
        "string(id) as merchant",
    )
    task_counts = values(
        join_on_blocking_keys(signatures_df, "true")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(task_counts) == 1000 * 1000 and max(task_counts) < 600 * 1000
