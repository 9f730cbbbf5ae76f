"""Find near-duplicate merchant names within a household by the Jaccard similarity of their trigrams.

This is an exact similarity join with an extended prefix filter (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012) and a positional filter (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). With each name's trigrams sorted rarest first, two similar names must share *two* trigrams in
their prefixes. Names are therefore blocked on pairs of their rarest trigrams, never on common ones like "the".
Each candidate pair is verified in the task that generates it, first by a bitmap filter (Sandes, Teodoro and Melo,
2020) and then exactly, so only the similar pairs are ever shuffled.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.text import trigrams
from tallyhouse.operators.cleaning import evaluate_once, filter_named_merchants
from tallyhouse.operators.ordered import route_by_group_size, with_group_totals
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import share, partitions_for_row_count
from tallyhouse.schema import HOUSEHOLD

# Names with more trigrams than this would generate too many pairs. They are rare enough to block on single trigrams.
_MAX_PAIRED_LENGTH = 64

_NAMES_PER_TASK = 250


def _min_ratio_sql(numerator: str, denominator: str, ratio: Fraction) -> str:
    """Build a SQL predicate for ``numerator / denominator >= ratio`` using exact integer arithmetic."""
    return f"{numerator} * {ratio.denominator}L >= {denominator} * {ratio.numerator}L"


def _with_window_totals(
    rows: DataFrame, by: list[str], **aggregates: Column
) -> DataFrame:
    return rows.withColumns(
        {
            name: aggregate.over(Window.partitionBy(*by))
            for name, aggregate in aggregates.items()
        }
    )


def _with_ranked_trigrams(
    names: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Add each name's trigrams, sorted by ascending frequency within the household."""
    exploded = names.withColumn("gram", F.explode(trigrams("merchant")))
    counted = with_totals(exploded, [HOUSEHOLD, "gram"], uses=F.count("*"))
    return counted.groupBy(*names.columns).agg(
        F.expr("sort_array(collect_list(struct(uses, gram))).gram as grams")
    )


def _generate_blocking_keys(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the blocking keys of each name. Any two names that meet the threshold share at least one key.

    ``room`` is an upper bound on the overlap with another name if the key holds their first common trigrams.
    ``bitmap`` sets one bit per trigram, so the Hamming distance between two bitmaps is a lower bound on the number
    of trigrams in which the names differ.
    """
    min_overlap = f"int((size * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator})"
    pairs_with_later_grams = "transform(slice(front, i + 2, size), (b, j) -> struct(xxhash64(a, b), size - i - j))"
    pair_keys = f"flatten(transform(front, (a, i) -> {pairs_with_later_grams}))"
    single_keys = "transform(slice(front, 1, size - overlap + 1), (a, i) -> struct(xxhash64(a), size - i))"
    needs_single_keys = (
        f"overlap = 1 or {_min_ratio_sql('size', str(_MAX_PAIRED_LENGTH), threshold)}"
    )
    signatures = f"concat(if(size <= {_MAX_PAIRED_LENGTH}, {pair_keys}, array()), if({needs_single_keys}, {single_keys}, array()))"
    bitmap = (
        "aggregate(grams, 0L, (bits, gram) -> bits | shiftleft(1L, hash(gram) & 63))"
    )
    return (
        names.withColumn("size", F.size("grams"))
        .withColumn("overlap", F.expr(min_overlap))
        .withColumn("front", F.expr("slice(grams, 1, size - overlap + 2)"))
        .withColumn("bitmap", F.expr(bitmap))
        .selectExpr(
            HOUSEHOLD,
            f"inline({signatures}) as (signature, room)",
            "size",
            "merchant",
            "rows",
            "bitmap",
        )
    )


def _get_names_with_blocking_keys(ledger: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct name with its row count, once for every blocking key that another name may share.

    A household whose trigrams fit in one task is repartitioned before its names are exploded, so its trigrams and
    keys are counted without another shuffle.
    """
    names = (
        filter_named_merchants(ledger, fold=True)
        .groupBy(HOUSEHOLD, "merchant")
        .agg(F.count("*").alias("rows"))
    )
    names, size_sql = (
        share(names.filter("length(merchant) >= 3")),
        "sum(length(merchant))",
    )

    def process_small_groups(df: DataFrame) -> DataFrame:
        ranked = _with_ranked_trigrams(
            df.repartition(partitions_for_row_count(names, size_sql), HOUSEHOLD),
            _with_window_totals,
        )
        counted = _with_window_totals(
            _generate_blocking_keys(ranked, threshold),
            [HOUSEHOLD, "signature"],
            names=F.count("*"),
        )
        return counted.filter("names > 1").drop("names")

    def process_large_groups(df: DataFrame) -> DataFrame:
        return _generate_blocking_keys(
            _with_ranked_trigrams(df, with_group_totals), threshold
        )

    return route_by_group_size(
        names, [HOUSEHOLD], process_small_groups, process_large_groups, size_sql
    )


def join_on_blocking_keys(keyed_names: DataFrame, probe_condition: str) -> DataFrame:
    """Join the names that satisfy ``probe_condition`` to all names with the same blocking key.

    Keys are counted first. Nearly all belong to a single name and are dropped; skewed keys are salted across tasks.
    """
    join_keys = [HOUSEHOLD, "signature"]
    blocks = with_group_totals(keyed_names, join_keys, names=F.count("*")).filter(
        "names > 1"
    )
    blocks = materialize(
        blocks.withColumn("parts", F.ceil(F.col("names") / _NAMES_PER_TASK))
    )
    salt = F.pmod(F.xxhash64("merchant"), F.col("parts")).alias("part")
    value_columns = [name for name in keyed_names.columns if name not in join_keys]
    probes = blocks.filter(probe_condition).select(*join_keys, salt, *value_columns)
    aliased_columns = [f"{name} as other_{name}" for name in value_columns]
    replicated = blocks.selectExpr(
        *join_keys, "explode(sequence(0, parts - 1)) as part", *aliased_columns
    )
    # Skewed blocks are small in bytes but expensive to join, so Spark must not broadcast them or coalesce partitions.
    num_partitions = int(
        keyed_names.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return probes.repartition(num_partitions, *join_keys, "part").join(
        replicated.hint("merge"), [*join_keys, "part"]
    )


def _generate_candidate_pairs(keyed_names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the positional and bitmap filters, once per qualifying blocking key.

    The shorter name is the probe side, which needs fewer keys.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    max_overlap = "((size + other_size - bit_count(bitmap ^ other_bitmap)) div 2)"
    return (
        join_on_blocking_keys(
            keyed_names, _min_ratio_sql("room", "2 * size", min_overlap_ratio)
        )
        .filter(
            "size < other_size or (size = other_size and merchant < other_merchant)"
        )
        .filter(
            _min_ratio_sql(
                "least(room, other_room)", "(size + other_size)", min_overlap_ratio
            )
        )
        .filter(_min_ratio_sql(max_overlap, "(size + other_size)", min_overlap_ratio))
    )


def find_similar_names(ledger: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Return every pair of a household's merchant names with at least ``min_similarity``, and each name's row count."""
    if not 0 < min_similarity <= 1:
        raise SetupError("the similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    candidates = _generate_candidate_pairs(
        _get_names_with_blocking_keys(ledger, threshold), threshold
    )
    name_structs = "struct(merchant as name, rows), struct(other_merchant as name, other_rows as rows)"
    return (
        evaluate_once(
            candidates,
            shared=F.size(
                F.array_intersect(trigrams("merchant"), trigrams("other_merchant"))
            ),
        )
        .withColumn("either", F.expr("size + other_size - shared"))
        .filter(_min_ratio_sql("shared", "either", threshold))
        .selectExpr(
            HOUSEHOLD,
            f"least({name_structs}) as a",
            f"greatest({name_structs}) as b",
            "shared / either as similarity",
        )
        .select(HOUSEHOLD, "a.name", "b.name", "similarity", "a.rows", "b.rows")
        .toDF(HOUSEHOLD, "name_a", "name_b", "similarity", "rows_a", "rows_b")
        .distinct()
    )
