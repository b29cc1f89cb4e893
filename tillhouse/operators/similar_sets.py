"""For every set, the few others with the highest Jaccard index, with no limit on the candidates of any set.

The sets are dealt into shards of bounded size, and the seekers into blocks. A task indexes one shard by item and
searches it for one block, so candidates are never shuffled or stored: only each seeker's best few leave the task.

A seeker meets all sets that share one of its rarer items, which gives it a floor. Of those that share only popular
items, it meets just the ones small enough to reach that floor (prefix and length filtering, Bayardo et al., 2007).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.tasks import Columns, map_shards
from tillhouse.operators.frames import top_per_group
from tillhouse.scratch import stage, stage_result

SHARD_ITEMS = 1 << 22

# Each set's share of the most popular items of its shard is kept as a bitmap of this many 64-bit words.
_BITSET_WORDS = 4


def find_most_similar_sets(
    sets: DataFrame, limit: int, accuracy: float = 1.0, shard_items: int = SHARD_ITEMS
) -> DataFrame:
    """Up to ``limit`` sets ``b`` for each set ``a`` that ``is_seeking``, with exact ``shared`` and ``similarity``.

    ``sets`` has an ``id`` and an array of distinct ``items``. Ties go to the lower id. With an ``accuracy`` below 1,
    a true neighbour may be replaced by one with at least that share of its similarity.
    """
    return stage_result(
        sets.sparkSession, partial(_search, sets, limit, accuracy, shard_items)
    )


def _search(
    sets: DataFrame, limit: int, accuracy: float, shard_items: int
) -> DataFrame:
    size = F.size("items")
    sets = stage(
        sets.filter(isnotnull("id") & (size > 0)).select("id", "items", "is_seeking")
    )
    totals = sets.agg(F.sum(size), F.sum(when(col("is_seeking"), size))).first()
    shards, blocks = (math.ceil((total or 1) / shard_items) for total in totals)
    blocks = max(
        blocks, math.ceil(sets.sparkSession.sparkContext.defaultParallelism / shards)
    )

    def dealt(
        rows: DataFrame, is_seeker: bool, first: Column, step: int, copies: int
    ) -> DataFrame:
        tiles = sequence(first, first + step * (copies - 1), lit(step))
        return rows.select(
            explode(tiles).alias("shard"),
            "id",
            "items",
            lit(is_seeker).alias("is_seeker"),
        )

    members = dealt(sets, False, pmod(F.hash("id"), lit(shards)) * blocks, 1, blocks)
    seekers = dealt(
        sets.filter("is_seeking"), True, pmod(F.hash("id"), lit(blocks)), blocks, shards
    )
    id_type = dict(sets.dtypes)["id"]
    schema = f"a {id_type}, b {id_type}, shared bigint, similarity double"
    found = map_shards(
        members.union(seekers),
        shards * blocks,
        partial(_search_tile, limit, accuracy),
        schema,
    )
    return top_per_group(found, ["a"], [desc("similarity"), "b"], limit).drop("place")


def _search_tile(limit: int, accuracy: float, tile: pa.Table) -> Iterator[Columns]:
    seekers = tile.filter(pc.field("is_seeker"))
    members = tile.filter(~pc.field("is_seeker"))
    if not len(seekers) or not len(members):
        return
    index = _InvertedIndex(members)
    codes = (
        pc.index_in(pc.list_flatten(seekers["items"]), index.items)
        .fill_null(-1)
        .to_numpy()
    )
    bounds = pairwise(
        lengths_to_offsets(pc.list_value_length(seekers["items"]).to_numpy()).tolist()
    )
    selves = pc.index_in(seekers["id"], index.ids).fill_null(-1).to_pylist()
    b, shared, similarity = (
        np.zeros((len(seekers), limit), kind)
        for kind in (np.int64, np.int64, np.float64)
    )
    for a, ((start, end), itself) in enumerate(zip(bounds, selves)):
        for column, values in zip(
            (b, shared, similarity),
            index.nearest(codes[start:end], itself, limit, accuracy),
        ):
            column[a, : len(values)] = values
    filled = shared.nonzero()
    yield seekers["id"].combine_chunks().take(filled[0]), index.ids.take(
        b[filled]
    ), shared[filled], similarity[filled]


class _InvertedIndex:
    """The sets of one shard by item. Sets are numbered from the smallest up, and items from the most popular down."""

    def __init__(self, sets: pa.Table) -> None:
        sets = sets.take(pc.sort_indices(pc.list_value_length(sets["items"])))
        self.ids = sets["id"].combine_chunks()
        self._id_order = pc.rank(self.ids).to_numpy()
        self._sizes = pc.list_value_length(sets["items"]).to_numpy().astype(np.int64)
        items = pc.list_flatten(sets["items"])
        self.items = (
            pc.value_counts(items).sort("descending", by="counts").field("values")
        )
        codes = pc.index_in(items, self.items).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(np.bincount(codes))
        entries = np.sort(
            codes * len(sets) + np.repeat(np.arange(len(sets)), self._sizes)
        )
        self._holders = (entries % len(sets)).astype(np.int32)
        self._popular = min(64 * _BITSET_WORDS, len(self.items))
        self._popular_entries = entries[: self._starts[self._popular]].copy()
        self._bitmaps = np.zeros((_BITSET_WORDS, len(sets)), np.uint64)
        for code, (start, end) in enumerate(
            pairwise(self._starts[: self._popular + 1])
        ):
            self._bitmaps[code // 64, self._holders[start:end]] |= np.uint64(
                1 << code % 64
            )

    def nearest(
        self, codes: np.ndarray, itself: int, limit: int, accuracy: float
    ) -> tuple[np.ndarray, ...]:
        """The numbers, shared items and similarities of a seeker's best sets. What the shard lacks is given as -1."""
        size = len(codes)
        codes = np.sort(codes).astype(np.int64)
        first_popular, first_rare = codes.searchsorted([0, self._popular])
        popular = codes[first_popular:first_rare]
        rare = codes[first_rare:]
        words = [0] * _BITSET_WORDS
        for code in popular.tolist():
            words[code // 64] |= 1 << code % 64

        def with_popular(sets: np.ndarray, shared: np.ndarray) -> np.ndarray:
            for bitmap, word in zip(self._bitmaps, words):
                if word:
                    shared += np.bitwise_count(bitmap.take(sets) & np.uint64(word))
            return shared

        def best(sets: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
            similarity = shared / (size + self._sizes.take(sets) - shared)
            last = (
                np.partition(similarity, -limit - 1)[-limit - 1]
                if len(sets) > limit
                else 0
            )
            short = np.flatnonzero((similarity >= last) & (sets != itself))
            short = short[
                np.lexsort((self._id_order[sets[short]], -similarity[short]))[:limit]
            ]
            return sets[short], shared[short], similarity[short]

        sets, shared = self._tally(self._starts[rare], self._starts[rare + 1])
        sets, shared, similarity = best(sets, with_popular(sets, shared))

        # A set whose rarest common item is the seeker's n-th most popular shares at most n items.
        most_shared = np.arange(1, len(popular) + 1)
        starts = self._starts[popular]
        stride = 256
        while True:
            ends = self._starts[popular + 1]
            if len(sets) == limit:
                largest = (
                    most_shared * (1 + accuracy / similarity[-1]) - size + 1e-6
                ).astype(np.int64)
                too_large = self._sizes.searchsorted(largest, "right")
                ends = self._popular_entries.searchsorted(
                    popular * len(self._sizes) + too_large
                )
            ends = np.minimum(ends, starts + stride)
            if (ends <= starts).all():
                return sets, shared, similarity
            met, _ = self._tally(starts, ends)
            met = met[(met != sets[:, None]).all(axis=0)]
            counted = with_popular(met, np.zeros(len(met), np.int64))
            sets, shared, similarity = best(
                np.concatenate([sets, met]), np.concatenate([shared, counted])
            )
            starts = np.maximum(starts, ends)
            stride = 8 * stride

    def _tally(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        stretches = (
            self._holders[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return np.unique(
            np.concatenate([self._holders[:0], *stretches]), return_counts=True
        )
