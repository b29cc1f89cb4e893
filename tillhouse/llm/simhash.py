"""Near-duplicate document detection using SimHash fingerprints and a self-join of binary tries.

A single trie over all fingerprints would prune poorly near its root. However, fingerprints within a small Hamming
distance match exactly on most bit blocks, so one trie is built per combination of blocks, with those blocks permuted
into a prefix that must match exactly. Range partitioning splits each trie into tiles of adjacent leaves. Each task
joins a tile with itself or with another tile, and tile pairs are pruned by their trie paths like any node pair.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.hamming_trie import KEY_BITS, cluster_by_hamming_distance
from tillhouse.llm.tasks import Columns, map_batches, sanitize_text, with_computed
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

# A block is a half-open bit range [low, high). A layout is a permutation of all blocks, most significant first.
Block = tuple[int, int]
Layout = Sequence[Block]

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_NUM_SALTS = 16


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace a ``fingerprint`` column holding the 64-bit SimHash of the full ``text``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Text shorter than ``shingle_words`` forms a single shingle; null or blank text gets 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            np.frombuffer(
                b"".join(
                    _compute_simhash(text, shingle_words) for text in texts.to_pylist()
                ),
                "<i8",
            )
        ]

    return with_computed(
        docs, sanitize_text().cast("binary"), compute_fingerprints, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for every row, including
    duplicates. Other columns are ignored. A row with a null id can link other rows but never supplies the group's id.
    """
    return _group_near_duplicates(
        docs.select("doc_id", "text"), shingle_words, max_distance
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to one row with the smallest id, preserving all columns."""
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    groups_df = _group_near_duplicates(
        keyed_df.select("doc_id", "text_hash", "row.text"), shingle_words, max_distance
    )
    min_id_groups = groups_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).groupBy("root", "doc_id")
    canonical_df = stage(
        min_id_groups.agg(
            F.min("text_hash").alias("text_hash"), (count("*") > 1).alias("tied")
        ).drop("root")
    )
    join_keys = ["doc_id", "text_hash"]
    deduped_df = lookup_join(
        keyed_df, canonical_df.filter("NOT tied"), join_keys, "semi"
    )
    if not canonical_df.filter("tied").isEmpty():
        deduped_df = deduped_df.union(
            lookup_join(
                keyed_df, canonical_df.filter("tied"), join_keys, "semi"
            ).dropDuplicates(join_keys)
        )
    return deduped_df.select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return a sparse edge list over distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``. Each task emits
    fewer edges than it has fingerprints, regardless of how many pairs match.
    """
    layouts, exact_bits = _choose_layouts(fingerprints.count(), max_distance)
    tiles_df = _build_tiles(fingerprints, layouts, exact_bits, tile_size)
    candidates_df = tiles_df.select("trie", "keys").union(
        _build_tile_pairs(tiles_df, max_distance)
    )
    join_fn = partial(
        _join_tiles, layouts=layouts, exact_bits=exact_bits, max_distance=max_distance
    )
    return map_batches(spread(candidates_df), join_fn, "fingerprint long, leader long")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted_df = stage(with_fingerprint(docs, shingle_words).drop("text"))
    distinct_df = stage(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = find_connected_components(
        find_fingerprint_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        fingerprinted_df,
        lookup_join(components_df, component_ids_df, ["root"]).drop("first_id"),
        ["fingerprint"],
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(KEY_BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8), bitorder="little")
            .reshape(-1, KEY_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _choose_layouts(
    num_fingerprints: int, max_distance: int
) -> tuple[list[Layout], int]:
    """Return each trie's block layout and the number of prefix bits a matching pair shares in at least one trie.

    Larger inputs get more tries and longer prefixes, so that about 64 or fewer fingerprints share a prefix by chance.
    """
    if not 0 <= max_distance < KEY_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {KEY_BITS // 4 - 1}")
    min_prefix_bits, num_prefix_blocks = (
        min(num_fingerprints.bit_length() - 6, KEY_BITS // 2),
        1,
    )
    while (
        num_prefix_blocks * KEY_BITS // (num_prefix_blocks + max_distance)
        < min_prefix_bits
    ):
        num_prefix_blocks += 1
    num_blocks = num_prefix_blocks + max_distance
    blocks = list(pairwise(KEY_BITS * i // num_blocks for i in range(num_blocks + 1)))
    layouts = [
        [*prefix, *(block for block in blocks if block not in prefix)]
        for prefix in combinations(blocks, num_prefix_blocks)
    ]
    return layouts, sum(sorted(high - low for low, high in blocks)[:num_prefix_blocks])


def _iter_block_offsets(layout: Layout) -> Iterator[tuple[int, int, int]]:
    """Yield each block's bit offset in the fingerprint, bit offset in the permuted key, and width."""
    key_offset = KEY_BITS
    for low, high in layout:
        key_offset -= high - low
        yield low, key_offset, high - low


def _key(layout: Layout) -> Column:
    def shift_block(source: int, target: int, width: int) -> Column:
        block = shiftrightunsigned(
            shiftleft("fingerprint", KEY_BITS - source - width), KEY_BITS - width
        )
        return shiftleft(block, target)

    return reduce(
        lambda key, block: key.bitwiseOR(block),
        (shift_block(*offsets) for offsets in _iter_block_offsets(layout)),
    )


def _keys_to_fingerprints(keys: np.ndarray, layout: Layout) -> np.ndarray:
    blocks = (
        (keys >> target & (1 << width) - 1) << source
        for source, target, width in _iter_block_offsets(layout)
    )
    return reduce(operator.or_, blocks).view(np.int64)


def _build_tiles(
    fingerprints: DataFrame, layouts: list[Layout], exact_bits: int, tile_size: int
) -> DataFrame:
    """Split each trie's sorted ``keys`` into tiles, with their bitwise AND/OR masks and first and last prefixes."""
    keys_df = fingerprints.select(
        posexplode(array(*map(_key, layouts))).alias("trie", "key")
    )
    numbered_df = stage(
        keys_df.orderBy("trie", "key").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    tile_id = col("number") - col("number") % tile_size
    return stage(
        numbered_df.groupBy("trie", tile_id.alias("tile")).agg(
            collect_list("key").alias("keys"),
            bit_and("key").alias("always"),
            bit_or("key").alias("ever"),
            shiftright(F.min("key"), KEY_BITS - exact_bits).alias("first_branch"),
            shiftright(F.max("key"), KEY_BITS - exact_bits).alias("last_branch"),
        )
    )


def _build_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Concatenate the ``keys`` of tile pairs that share a prefix, pruning pairs known to exceed ``max_distance``."""
    tile_summary = struct("tile", "always", "ever")
    left_df = tiles.select(
        "trie",
        col("last_branch").alias("branch"),
        pmod(F.hash("tile"), lit(_NUM_SALTS)).alias("salt"),
        tile_summary.alias("one"),
    )
    right_df = tiles.select(
        "trie",
        col("first_branch").alias("branch"),
        explode(sequence(lit(0), lit(_NUM_SALTS - 1))).alias("salt"),
        tile_summary.alias("other"),
    )
    distance_lower_bound = bit_count(
        expr("one.always & ~other.ever | other.always & ~one.ever")
    )
    pairs_df = left_df.join(right_df, ["trie", "branch", "salt"])
    pairs_df = pairs_df.filter(
        (col("one.tile") < col("other.tile")) & (distance_lower_bound <= max_distance)
    )
    exploded_df = pairs_df.select(
        "trie", array("one.tile", "other.tile").alias("pair")
    ).withColumn("tile", explode("pair"))
    grouped_by_pair = lookup_join(
        exploded_df, tiles.select("trie", "tile", "keys"), ["trie", "tile"], "inner"
    ).groupBy("trie", "pair")
    return grouped_by_pair.agg(flatten(collect_list("keys")).alias("keys")).drop("pair")


def _join_tiles(
    batches: Iterator[pa.RecordBatch],
    layouts: list[Layout],
    exact_bits: int,
    max_distance: int,
) -> Iterator[Columns]:
    for batch in batches:
        for trie_id, tile in zip(batch["trie"].to_pylist(), batch["keys"]):
            keys = np.sort(tile.values.to_numpy().view(np.uint64))
            root_keys = keys[
                cluster_by_hamming_distance(keys, max_distance, exact_bits)
            ]
            if (is_non_root := root_keys != keys).any():
                yield _keys_to_fingerprints(
                    keys[is_non_root], layouts[trie_id]
                ), _keys_to_fingerprints(root_keys[is_non_root], layouts[trie_id])
