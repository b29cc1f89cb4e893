"""Test the generic operators against brute-force results, including skewed groups that span several tasks."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, row_number

from tests import brute_force
from tests.samples import make_df
from tests.support import assert_same_rows, rows, settings
from tillhouse.operators import ordered, quantiles
from tillhouse.operators.communities import find_communities
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.edit_distance import (
    find_similar_pairs,
    build_signatures,
    with_branch_points,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_sliced_windows_match_native_windows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 6 + list("abcxyz")
    values = [
        (rng.choice(keys), i, rng.randint(-9, 9), rng.choice([None] * 90 + ["p", "q"]))
        for i in range(900)
    ]
    df = make_df(spark, values, "key string, turn int, amount bigint, note string")
    sliced = ordered.Ordered.of(df, ["key"], ["turn"]).with_columns(
        position=ordered.position(),
        running_sum=ordered.running_sum("amount"),
        group_sum=ordered.group_sum("amount"),
        running_max=ordered.running_max("note"),
        latest=ordered.last_non_null("note"),
        previous=ordered.lag_value("amount"),
        following=ordered.lead_value("note"),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("turn")
    expected = df.select(
        "*",
        row_number().over(ordered_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(group_window),
        F.max("note").over(ordered_window),
        last("note", ignorenulls=True).over(ordered_window),
        lag("amount").over(ordered_window),
        lead("note").over(ordered_window),
    )
    assert_same_rows(sliced.rows, expected)


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_surrogate_keys_have_no_gaps(spark, size):
    values = random.Random(2).sample(range(-5000, 5000), size)
    keyed = ordered.with_surrogate_key(
        make_df(spark, [(value,) for value in values], "n int"), "key", ["n"], after=10
    )
    assert_same_rows(keyed, enumerate(sorted(values), start=11))


def test_source_order_follows_file_and_block_order(spark, tmp_path):
    texts = [f"{number:04d}" for number in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(texts[:200]))
    (tmp_path / "b.txt").write_text("\n".join(texts[200:]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "800",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered = ordered.with_source_order(spark.read.text(str(tmp_path)))
    assert [text for _, text in sorted(dict(rows(numbered)).items())] == texts


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, 3, 10],
        [7] * 50 + [8],
        [1000 + step * 1e-9 for step in range(999)],
        list(np.random.default_rng(3).standard_cauchy(2000)),
    ],
    ids=["interpolated", "tied", "crowded", "spread"],
)
def test_exact_quantiles_match_numpy(spark, values):
    df = make_df(
        spark, [(value,) for value in [*values, None, float("nan")]], "x double"
    )
    probabilities = [0, 0.25, 0.75, 1]
    count, actual = quantiles.exact_quantiles(df, "x", probabilities)
    assert (count, actual) == (
        len(values),
        pytest.approx(list(np.quantile(values, probabilities)), rel=1e-14),
    )


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "hot": rng.normal(size=900),
        None: rng.integers(5, size=40) * 1.0,
        "single": [2.5],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    actual = quantiles.compute_grouped_quantiles(
        df, ["key"], "x", {"low": 0.25, "high": 0.99}
    )
    assert_same_rows(
        actual,
        [
            (key, *map(float, np.quantile(values, [0.25, 0.99])))
            for key, values in groups.items()
        ],
    )


@pytest.fixture(scope="module")
def groups():
    """Return many small groups, several large enough to require chunking, and one containing every item."""
    rng = random.Random(5)
    return [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 25, 18, 12, 9, 1, *[4] * 40]
    ]


def _make_membership_df(spark, groups):
    return make_df(
        spark,
        [(n, item) for n, items in enumerate(groups) for item in items],
        "group int, item bigint",
    )


def test_communities_converge_to_local_modularity_optimum(spark):
    rng = random.Random(9)
    edges = {
        tuple(sorted(rng.sample(range(60), 2))): rng.choice([1.0, 1.0, 2.5])
        for _ in range(150)
    }
    edges_df = make_df(
        spark,
        [(*pair, weight) for pair, weight in edges.items()],
        "a int, b int, weight double",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        labels = dict(rows(find_communities(edges_df)))

    def compute_modularity(community):
        volumes = Counter()
        total_weight = sum(edges.values())
        for pair, weight in edges.items():
            for node in pair:
                volumes[community[node]] += weight
        internal_weight = sum(
            weight for (a, b), weight in edges.items() if community[a] == community[b]
        )
        return internal_weight / total_weight - sum(
            (volume / total_weight / 2) ** 2 for volume in volumes.values()
        )

    candidates = (
        labels | {node: labels[neighbour]}
        for pair in edges
        for node, neighbour in (pair, pair[::-1])
    )
    assert max(map(compute_modularity, candidates)) <= compute_modularity(labels) + 1e-9


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(6)
    base = "".join(rng.choices("AB ", k=150)) + "AB" * 100
    texts = {
        "".join(rng.choices("AÑ\U0001f375", k=rng.randrange(9))) for _ in range(400)
    }
    texts |= {
        base,
        base[1:],
        base[2:],
        f"X{base}X",
        base[:90] + "X" + base[91:-1],
        base[:-3],
        base[:200] + base[201:],
    }
    actual = find_similar_pairs(
        make_df(spark, [(text,) for text in texts], "text string")
    )
    assert_same_rows(actual, brute_force.near_pairs(texts))


def test_signature_count_grows_at_most_linearly_with_pair_count(spark):
    rng = random.Random(10)
    text = "".join(rng.choices("ABCDEFGH ", k=600))
    signatures_per_pair = []
    for num_variants in (100, 400):
        texts = [
            text,
            *(
                f"{text[:pos]}?{text[pos + 1 :]}"
                for pos in rng.sample(range(len(text)), num_variants)
            ),
        ]
        df = make_df(spark, list(zip(texts)), "text string")
        num_pairs = num_variants * (num_variants + 1) // 2
        assert find_similar_pairs(df).count() == num_pairs
        signatures_per_pair.append(
            build_signatures(with_branch_points(df)).count() / num_pairs
        )
    assert signatures_per_pair[1] <= 1.05 * signatures_per_pair[0] < 25


def test_long_common_prefix_causes_no_signature_collisions(spark):
    rng = random.Random(11)
    texts = [
        ("THE SAME OPENING " * 6 + "".join(rng.choices("ABCDEFGHIJ", k=20)),)
        for _ in range(500)
    ]
    signatures = (
        build_signatures(with_branch_points(make_df(spark, texts, "text string")))
        .toDF("id", "signature")
        .distinct()
    )
    assert signatures.groupBy("signature").count().filter("count > 1").isEmpty()


def test_finds_similar_pairs_of_very_long_strings(spark):
    text = "".join(random.Random(7).choices("ABCÉ ", k=200_000))
    texts = make_df(
        spark,
        [(1, text), (2, f"{text[:-1]}!"), (3, f"?{text[:-3]}???")],
        "n int, text string",
    )
    assert rows(
        find_similar_pairs(texts).select(col("n_a") + col("n_b"), "distance")
    ) == [(3, 1)]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 500]
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, edges, "a int, b int")), expected
    )
