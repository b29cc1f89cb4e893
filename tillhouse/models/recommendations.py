"""Recommend products a customer hasn't purchased, using association rules mined from co-purchases.

Candidates are limited to products associated with the customer's purchases and to unpurchased best sellers. The
cost therefore scales with the number of purchases rather than the customer-product cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    xxhash64,
)

from tillhouse.models.evaluation import report
from tillhouse.operators.companions import find_frequent_pairs
from tillhouse.operators.frames import spread, top_per_group
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_surrogate_key
from tillhouse.operators.votes import score_top_candidates
from tillhouse.scratch import short_lived_shuffles, stage

_CUSTOMER_PRODUCT_KEYS = ["cliente_key", "producto_key"]

# Pseudocount added to each product's visit count to down-weight chance co-occurrences with rare products.
_SHRINKAGE = 5
_MIN_SHARED_VISITS = 3

_RANKS_PER_ROW = 1000


def recommend(
    sales: DataFrame, limit: int = 10, min_confidence: float = 0.1
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``limit`` recommendations per customer and a report of hits against a best-seller baseline.

    Each repeat customer's last purchase day is held out; ``is_hit`` flags products purchased on that day.
    Candidates are scored by the confidence of association rules from the customer's purchased products, using
    rules that meet ``min_confidence``. Remaining slots are filled with best sellers, which have negative scores.
    """
    with short_lived_shuffles(sales.sparkSession):
        return _recommend(sales, limit, min_confidence)


def _recommend(
    sales: DataFrame, limit: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    train_df, test_df = _hold_out_last_visit(sales)
    purchased = stage(
        train_df.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(sqrt(count("*")).alias("liking"))
    )
    best_sellers = stage(_get_unpurchased_best_sellers(purchased, limit))
    interactions = purchased.toDF("owner", "a", "weight")
    rules = _mine_association_rules(train_df, min_confidence).toDF("a", "b", "weight")
    rule_candidates = stage(
        _top_k_per_customer(
            score_top_candidates(interactions, rules, limit).toDF(
                *_CUSTOMER_PRODUCT_KEYS, "score"
            ),
            limit,
        )
    )
    candidates = (
        rule_candidates.unionByName(best_sellers)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
    )
    recommendations = stage(_with_hits(_top_k_per_customer(candidates, limit), test_df))
    hits = count_if("is_hit")
    summary = report(recommendations, hits=hits).unionByName(
        report(_with_hits(best_sellers, test_df), baseline_hits=hits)
    )
    return recommendations, summary


def _hold_out_last_visit(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    purchases = sales.select(*_CUSTOMER_PRODUCT_KEYS, "date").distinct()
    last_visits = sales.groupBy("cliente_key").agg(
        nullif(F.max("date"), F.min("date")).alias("last_visit")
    )
    is_held_out = col("date").eqNullSafe(col("last_visit")).alias("is_held_out")
    flagged = stage(
        lookup_join(purchases, last_visits, ["cliente_key"]).select(
            *purchases.columns, is_held_out
        )
    )
    return flagged.filter(~col("is_held_out")), flagged.filter("is_held_out").select(
        *_CUSTOMER_PRODUCT_KEYS
    )


def _mine_association_rules(train_df: DataFrame, min_confidence: float) -> DataFrame:
    basket_items = train_df.select(
        xxhash64("cliente_key", "date").alias("group"),
        col("producto_key").alias("item"),
    )
    confidence = col("shared") / (col("count") + _SHRINKAGE)
    rules = find_frequent_pairs(basket_items, _MIN_SHARED_VISITS, min_confidence)
    return stage(
        rules.filter(confidence >= min_confidence).select(
            "a", "b", confidence.alias("confidence")
        )
    )


def _get_unpurchased_best_sellers(purchased: DataFrame, limit: int) -> DataFrame:
    """Return each customer's top unpurchased products by buyer count, breaking ties by lowest product key.

    For a customer who has purchased ``n`` products, only the top ``n + limit`` ranks need to be checked.
    """
    product_stats = purchased.groupBy("producto_key").agg((-count("*")).alias("rarity"))
    ranking = with_surrogate_key(
        product_stats, "rank", ["rarity", "producto_key"]
    ).drop("rarity")
    max_ranks = purchased.groupBy("cliente_key").agg(
        (count("*") + limit).alias("reach")
    )
    rank_ranges = max_ranks.withColumn(
        "start", explode(sequence(lit(1), "reach", lit(_RANKS_PER_ROW)))
    )
    range_end = least(col("start") + _RANKS_PER_ROW - 1, "reach")
    ranks = spread(rank_ranges, "cliente_key", "start").select(
        "cliente_key", explode(sequence("start", range_end)).alias("rank")
    )
    unpurchased = lookup_join(
        lookup_join(ranks, ranking, ["rank"], "inner"),
        purchased,
        _CUSTOMER_PRODUCT_KEYS,
        "anti",
    )
    return _top_k_per_customer(
        unpurchased.select(
            *_CUSTOMER_PRODUCT_KEYS, (-col("rank")).cast("double").alias("score")
        ),
        limit,
    )


def _top_k_per_customer(scored: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        scored, ["cliente_key"], [desc("score"), "producto_key"], limit
    )


def _with_hits(recommendations: DataFrame, test_df: DataFrame) -> DataFrame:
    flagged = recommendations.join(
        test_df.withColumn("is_hit", lit(True)), _CUSTOMER_PRODUCT_KEYS, "left"
    )
    return flagged.select(
        "cliente_key",
        "place",
        "producto_key",
        "score",
        isnotnull("is_hit").alias("is_hit"),
    )
