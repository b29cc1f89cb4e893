"""Test set similarity search against brute-force results on data with skewed item frequencies."""

import random

import pytest
from tests.support import assert_same_rows
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.similar_sets import find_most_similar_sets


def _make_skewed_sets(count):
    rng = random.Random(1)
    return [
        {0, *(int(2000 ** rng.random()) for _ in range(rng.randrange(25)))}
        for _ in range(count)
    ]


@pytest.mark.parametrize("shard_items", [4_000, 1_000_000])
def test_most_similar_sets_match_brute_force(spark, shard_items):
    item_sets = [*_make_skewed_sets(900), set(range(2000)), {-1}]
    values = [(key, sorted(items), key % 7 > 0) for key, items in enumerate(item_sets)]
    sets_df = create_small_dataframe(
        spark, values, "id bigint, items array<bigint>, is_seeking boolean"
    )
    expected = []
    for a, query_set in enumerate(item_sets):
        overlaps = (
            (b, len(query_set & candidate))
            for b, candidate in enumerate(item_sets)
            if a % 7 and a != b
        )
        scored_pairs = [
            (a, b, n, n / (len(query_set) + len(item_sets[b]) - n))
            for b, n in overlaps
            if n
        ]
        expected += sorted(scored_pairs, key=lambda row: (-row[3], row[1]))[:5]
    assert_same_rows(
        find_most_similar_sets(sets_df, 5, shard_items=shard_items), expected
    )
