"""Suggest categories based on reviewed transactions with the same features.

The model is a DataFrame, so it scales to any number of merchants. For each feature (a merchant, a statement
token, an amount bucket on an account, ...), hashed into the ``trait`` column, it stores votes for the categories
observed with it. A feature's votes are weighted by its frequency and its category purity. Votes are integers, so
their sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_false, parse_amount
from tallyhouse.functions.text import trim_to_null, label, extract_words
from tallyhouse.operators.dimensions import get_known_names
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import share

UNCATEGORIZED = "Uncategorized"

_PROFILE_COLUMNS = ["_merchant", "_statement", "_account", "_size"]

# Feature type -> (profile columns, weight). "any" matches every row and acts as a fallback.
_FEATURE_SPECS = {
    "merchant and size": (("_merchant", "_size"), 3.0),
    "merchant": (("_merchant",), 8.0),
    "statement": (("_statement",), 2.0),
    "account and size": (("_account", "_size"), 0.3),
    "size": (("_size",), 0.2),
    "any": ((), 0.01),
}
_WORD_WEIGHT = 1.5
_VOTE_SCALE = 1_000_000

# Approximate limits on the number of model votes to broadcast and the number of vote sums per task.
_MAX_BROADCAST_VOTES = 500_000
_SUMS_PER_TASK = 1_000_000


def with_usable_category(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``filed_as``: the row's category if it is known and not ``UNCATEGORIZED``, otherwise null."""
    usable_categories = get_known_names(categories, "category").filter(
        F.col("entry_name") != UNCATEGORIZED
    )
    keyed = ledger.withColumn("_category", trim_to_null("category"))
    category_lookup = usable_categories.selectExpr(
        "entry_name as _category", "entry_name as filed_as"
    )
    return look_up(keyed, category_lookup, ["_category"]).drop("_category")


def get_training_rows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the reviewed rows that have a usable category."""
    return with_usable_category(
        ledger.filter(is_false("needs_review")), categories
    ).filter("filed_as is not null")


def _with_profile(rows: DataFrame) -> DataFrame:
    """Add the model's input columns. Many rows share a profile, so features are extracted once per profile."""
    return rows.withColumn("_size", parse_amount("amount")).withColumns(
        {
            "_merchant": F.lower(label("merchant")),
            "_statement": F.array_join(extract_words("raw_name", 3), " "),
            "_account": F.lower(label("account")),
            "_size": F.expr(
                "coalesce(int(sign(_size) * ceil(log2(1 + abs(_size)))), 0)"
            ),
        }
    )


def _explode_features() -> Column:
    profile_features_sql = ", ".join(
        f"struct(xxhash64({', '.join([repr(feature_type), *columns])}) as trait, {weight}D as weight)"
        for feature_type, (columns, weight) in _FEATURE_SPECS.items()
    )
    word_features = F.transform(
        extract_words(F.concat_ws(" ", "_merchant", "_statement"), 3),
        lambda word: F.struct(
            F.xxhash64(word).alias("trait"), F.lit(_WORD_WEIGHT).alias("weight")
        ),
    )
    return F.inline(F.concat(F.expr(f"array({profile_features_sql})"), word_features))


def train_category_model(training_rows: DataFrame) -> DataFrame:
    """Return the model: one row per feature (``trait``), with ``votes`` for each category observed with it."""
    profiles = (
        _with_profile(training_rows)
        .groupBy(*_PROFILE_COLUMNS, "filed_as")
        .agg(F.count("*").alias("rows"))
    )
    features = profiles.select(_explode_features(), "filed_as", "rows")
    category_counts = features.groupBy("trait", "weight", "filed_as").agg(
        F.sum("rows").alias("rows")
    )
    # The collected list is bounded: at most one entry per known category.
    ranked_categories_sql = "sort_array(collect_list(struct(-rows, filed_as, rows)))"
    feature_stats = category_counts.groupBy("trait", "weight").agg(
        F.expr(f"{ranked_categories_sql} as leaders"),
        F.expr("sum(rows) as total"),
    )
    vote_sql = f"ceil({_VOTE_SCALE} * weight * pow(leaders[0].rows / total, 2) * leader.rows / (total + 1))"
    votes_sql = f"transform(leaders, leader -> struct(leader.filed_as as category, {vote_sql} as vote))"
    return feature_stats.selectExpr("trait", f"{votes_sql} as votes")


def _sum_votes(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Return the total ``vote`` per ``_profile`` and ``category``.

    Broad features, such as an amount bucket or a bank's boilerplate word, match most profiles and vote for most
    categories. Their votes are broadcast-joined after repartitioning by profile, so they are never shuffled.
    """
    max_vote_count = model.agg(F.max(F.size("votes"))).first()[0] or 1
    broad_keys = (
        model.orderBy(F.size("votes").desc(), "trait")
        .limit(_MAX_BROADCAST_VOTES // max_vote_count)
        .select("trait")
    )
    broad_votes = materialize(model.join(F.broadcast(broad_keys), "trait", "left_semi"))
    broad_votes = F.broadcast(broad_votes.withColumnRenamed("votes", "_broad_votes"))
    features = share(profiles.select("_profile", _explode_features()).drop("weight"))
    narrow_votes = look_up(
        features.join(broad_votes, "trait", "left_anti"), model, ["trait"], "inner"
    )
    num_partitions = max(
        profiles.sparkSession.sparkContext.defaultParallelism,
        profiles.count() * max_vote_count // _SUMS_PER_TASK,
    )
    return (
        narrow_votes.unionByName(
            features.join(broad_votes, "trait", "left_semi"), allowMissingColumns=True
        )
        .repartition(num_partitions, "_profile")
        .join(broad_votes, "trait", "left")
        .select("_profile", F.inline(F.coalesce("votes", "_broad_votes")))
        .groupBy("_profile", "category")
        .agg(F.sum("vote").alias("vote"))
    )


def suggest(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and a confidence ``score`` that approaches 1 given ample, unanimous evidence."""
    profiled = share(_with_profile(rows))
    distinct_profiles = profiled.select(*_PROFILE_COLUMNS).distinct()
    profiles = materialize(
        distinct_profiles.withColumn("_profile", F.monotonically_increasing_id())
    )
    predictions = (
        _sum_votes(profiles, share(model))
        .groupBy("_profile")
        .agg(
            F.expr("min_by(category, struct(-vote, category)) as suggested_category"),
            F.expr(f"max(vote) / (sum(vote) + {_VOTE_SCALE}) as score"),
        )
    )
    return look_up(
        profiled,
        profiles.join(predictions, "_profile").drop("_profile"),
        _PROFILE_COLUMNS,
    ).drop(*_PROFILE_COLUMNS)


def with_baseline(rows: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Add ``baseline_category``: the merchant's most frequent category, falling back to the most frequent overall."""
    merchant = F.lower(label("merchant"))
    counts = share(
        training_rows.groupBy(merchant.alias("_merchant"), "filed_as").agg(
            F.count("*").alias("rows")
        )
    )
    frequency_order = [F.desc("rows"), "filed_as"]
    merchant_modes = top_n_per_group(
        counts, ["_merchant"], frequency_order, 1
    ).selectExpr("_merchant", "filed_as as _usual")
    category_counts = counts.groupBy("filed_as").agg(F.sum("rows").alias("rows"))
    global_mode = category_counts.orderBy(*frequency_order).limit(1).select("filed_as")
    joined = look_up(
        rows.withColumn("_merchant", merchant), merchant_modes, ["_merchant"]
    )
    return joined.withColumn(
        "baseline_category", F.coalesce("_usual", global_mode.scalar())
    ).drop("_merchant", "_usual")
