"""Test SimHash fingerprints and groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    random_text,
    shared_dir,
    read_shared_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows
from tillhouse.llm import jobs
from tillhouse.llm.hamming_trie import Trie, cluster_by_hamming_distance
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tillhouse.operators.frames import create_small_dataframe


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(keys, max_distance):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(keys[:, None] ^ keys) <= max_distance, 1)
            )
        )
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def expected_groups(docs):
    keys = np.array([fingerprint(text) for _, text in docs], np.uint64)
    groups = connected_components(range(len(docs)), close_pairs(keys, 4))
    ids = [
        [docs[member][0] for member in groups[row] if docs[member][0] is not None]
        for row in range(len(docs))
    ]
    return [
        (doc_id, key, min(members, default=None))
        for (doc_id, _), key, members in zip(docs, keys, ids)
    ]


def clustered_keys(seed):
    """Generate unique 64-bit keys: random values, chains of near-duplicates and one dense cluster."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]

    def flip_random_bits(key, bits, max_flips):
        return key ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
        )

    for _ in range(600):
        keys.append(flip_random_bits(rng.choice(keys), range(64), 6))
    keys += [flip_random_bits(keys[3], range(0, 64, 3), 9) for _ in range(600)]
    return np.unique(np.array(keys, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_finds_each_close_pair_once(budget):
    keys = clustered_keys(budget)
    actual = [
        tuple(sorted(pair))
        for pairs in Trie.of(keys).close_pairs(budget)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == sorted(close_pairs(keys, budget))


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_pruning_connected_nodes_preserves_clusters(budget):
    keys = clustered_keys(budget)
    groups = connected_components(range(len(keys)), close_pairs(keys, budget))
    assert cluster_by_hamming_distance(keys, budget).tolist() == [
        min(groups[node]) for node in range(len(keys))
    ]


def test_clustering_dense_near_duplicates_skips_most_pairs(monkeypatch):
    flips = np.random.default_rng(0).random((200_000, 64)) < np.where(
        np.arange(64) % 3, 0, 0.2
    )
    keys = np.unique(np.packbits(flips, axis=1).view(np.uint64))[:4096]
    original_close_pairs = Trie.close_pairs
    batch_sizes = []

    def close_pairs_spy(*args):
        for left, right in original_close_pairs(*args):
            batch_sizes.append(len(left))
            yield left, right

    total_pairs = sum(len(left) for left, _ in Trie.of(keys).close_pairs(4))
    monkeypatch.setattr(Trie, "close_pairs", close_pairs_spy)
    assert not cluster_by_hamming_distance(keys, 4).any()
    assert sum(batch_sizes) < total_pairs / 5


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 7), (2, 100), (13, 500), (0, 50)]
)
def test_tiling_preserves_connected_components(
    spark, many_partitions, distance, tile_size
):
    keys = clustered_keys(distance)
    signed_keys = keys.view(np.int64).tolist()
    edges = rows(
        find_fingerprint_edges(
            create_small_dataframe(spark, zip(signed_keys), "fingerprint long"),
            distance,
            tile_size,
        )
    )
    expected_edges = (
        (signed_keys[src], signed_keys[dst]) for src, dst in close_pairs(keys, distance)
    )
    assert connected_components(signed_keys, edges) == connected_components(
        signed_keys, expected_edges
    )


def test_simhash_job_matches_brute_force(spark):
    expected = expected_groups(
        read_shared_rows("documents", "doc_id", "text", tables="sf0.001")
    )
    assert any(doc_id != group for doc_id, _, group in expected)
    expected_hex = [(doc_id, f"{key:016x}", group) for doc_id, key, group in expected]
    assert_same_rows(jobs.simhash_groups(spark, shared_dir("sf0.001")), expected_hex)


def test_grouping_handles_edge_case_rows_and_long_text(spark, many_partitions):
    rng = random.Random(0)
    long_text = random_text(rng, 70_000)
    short_text = random_text(rng, 30, "abc")
    docs = with_edge_case_rows(
        [
            short_text,
            short_text.upper(),
            random_text(rng, 9),
            random_text(rng, 4),
            long_text,
            f"{long_text} more",
        ]
    )
    expected = [
        (doc_id, int(key.view(np.int64)), group)
        for doc_id, key, group in expected_groups(docs)
    ]
    assert_same_rows(
        near_duplicate_groups(
            documents(spark, docs).selectExpr("*", "1 AS fingerprint")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    a, b, c, d = (random_text(rng, 2000) for _ in range(4))
    docs = [
        (5, a),
        (3, f"{a} again"),
        (None, a),
        (7, b),
        (7, b),
        (8, b),
        (7, c),
        (None, d),
        (None, d),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*docs, (10, "")]).selectExpr("*", "1 AS root", "2 AS `a.b`")
    )
    assert deduped_df.columns == ["doc_id", "text", "root", "a.b"]
    assert_same_rows(
        deduped_df,
        [
            (*doc, 1, 2)
            for doc in [(3, f"{a} again"), (7, b), (7, c), (None, d), (9, None)]
        ],
    )
