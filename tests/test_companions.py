"""Test frequent pair mining and candidate scoring against brute force, and shuffle volume for large baskets."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.samples import make_df
from tests.support import assert_same_rows
from tests.usage import measured
from tillhouse.models.recommendations import recommend
from tillhouse.operators.companions import TILE_ITEMS, find_frequent_pairs
from tillhouse.operators.frames import top_per_group
from tillhouse.operators.votes import score_top_candidates


@pytest.mark.parametrize(
    ("min_count", "min_share", "tile_items"), [(3, 0.25, TILE_ITEMS), (2, 0.0, 900)]
)
def test_frequent_pairs_match_brute_force(spark, min_count, min_share, tile_items):
    rng = random.Random(1)
    groups = [
        range(700),
        range(600),
        *(rng.sample(range(40), rng.randrange(1, 9)) for _ in range(90)),
    ]
    members_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(groups) for item in items],
        "group int, item bigint",
    )
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in permutations(items, 2))
    expected = [
        (a, b, n, item_counts[a])
        for (a, b), n in pair_counts.items()
        if n >= max(min_count, min_share * item_counts[a])
    ]
    assert_same_rows(
        find_frequent_pairs(members_df, min_count, min_share, tile_items), expected
    )


def test_top_candidate_scores_match_naive_join(spark):
    rng = random.Random(3)

    def make_weighted_pairs(schema):
        pairs = rng.sample(list(permutations(range(50), 2)), 250)
        return make_df(
            spark, [(*pair, rng.choice([0.1, 0.2, 0.3])) for pair in pairs], schema
        )

    holdings = make_weighted_pairs("owner int, a bigint, weight double")
    rules = make_weighted_pairs("a bigint, b bigint, weight double")
    score = F.round(F.sum(holdings["weight"] * rules["weight"]), 9).alias("score")
    scores_df = holdings.join(rules, "a").groupBy("owner", "b").agg(score)
    naive_df = scores_df.join(
        holdings.toDF("owner", "b", "weight"), ["owner", "b"], "anti"
    )
    tiled_df = score_top_candidates(holdings, rules, 4, tile_rows=100)
    assert_same_rows(
        *(
            top_per_group(df, ["owner"], [desc("score"), "b"], 4)
            for df in (tiled_df, naive_df)
        )
    )


def test_recommend_does_not_shuffle_item_pairs_of_large_baskets(spark):
    rng = random.Random(2)
    lines = [
        (1, rng.randrange(4000), dt.date(2024, 1, 1) + dt.timedelta(i % 200))
        for i in range(20_000)
    ]
    sales_df = make_df(
        spark, lines, "cliente_key bigint, producto_key bigint, date date"
    )
    with measured(spark) as usage:
        recommend(sales_df, min_confidence=0.5)
    assert 0 < usage.shuffled_rows < 20 * len(lines)
