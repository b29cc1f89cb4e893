"""Test that the edit-distance join finds typos without broadcasting its exploded tables."""

import random

from tests import brute_force
from tests.samples import make_df
from tests.support import assert_same_rows, final_plan, rows
from tillhouse.operators.edit_distance import find_similar_pairs


def test_edit_distance_join_does_not_broadcast_small_inputs(spark):
    pairs = find_similar_pairs(
        make_df(spark, [("TEA CUP",), ("TEA CAP",), ("SAUCER",)], "text string")
    )
    assert "Broadcast" not in final_plan(pairs)
    assert rows(pairs) == [("TEA CAP", "TEA CUP", 1)]


def test_finds_pairs_with_two_edits_at_any_positions(spark):
    rng = random.Random(1)

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", "A", "B", "C"])
            + text[pos + rng.randrange(2) :]
        )

    originals = ["".join(rng.choices("ABC", k=14)) for _ in range(60)]
    texts = {
        *originals,
        *(apply_random_edit(apply_random_edit(text)) for text in originals * 4),
    }
    assert_same_rows(
        find_similar_pairs(make_df(spark, list(zip(texts)), "text string")),
        brute_force.near_pairs(texts),
    )
