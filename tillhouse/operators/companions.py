"""Exact co-occurrence counts of frequent item pairs, computed without shuffling the pairs.

The co-occurrence matrix is partitioned into tiles. Each tile receives its part of every group as arrays, so it can
compute the final counts one item at a time and emit only the pairs that meet the thresholds.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.tasks import Columns, map_shards
from tillhouse.operators.frames import spread
from tillhouse.scratch import stage

TILE_ITEMS = 1 << 23

# A binary search for one item in a group costs about as much as counting this many items.
_PROBE_COST = 8


def find_frequent_pairs(
    group_items: DataFrame,
    min_count: int,
    min_share: float,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return frequent item pairs ``a``, ``b`` with the number of groups ``shared`` and the group ``count`` of ``a``.

    ``group_items`` has one row per ``group`` and ``item``. A pair must co-occur in at least ``min_count`` groups and
    in at least ``min_share`` of the groups containing ``a``. The grid is sized for about ``tile_items`` items per tile.
    """
    groups = stage(
        spread(group_items, "group")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    size_histogram = groups.groupBy(F.size("items")).count().collect()
    num_rows, num_columns = _choose_grid_shape(
        size_histogram,
        group_items.sparkSession.sparkContext.defaultParallelism,
        tile_items,
    )

    def hash_to_bucket(item: Column, num_buckets: int) -> Column:
        return pmod(F.hash(item), lit(num_buckets))

    def filter_to_bucket(bucket_column: str, num_buckets: int) -> Column:
        return (
            F.filter(
                "items",
                lambda item: hash_to_bucket(item, num_buckets) == col(bucket_column),
            )
            if num_buckets > 1
            else col("items")
        )

    tiled_groups = (
        groups.withColumn(
            "row",
            explode(
                array_distinct(
                    transform("items", lambda item: hash_to_bucket(item, num_rows))
                )
            ),
        )
        .withColumn("lefts", filter_to_bucket("row", num_rows))
        .withColumn("column", explode(sequence(lit(0), lit(num_columns - 1))))
        .select(
            (col("row") * num_columns + col("column")).alias("shard"),
            "lefts",
            filter_to_bucket("column", num_columns),
        )
        .toDF("shard", "lefts", "rights")
    )
    item_type = dict(group_items.dtypes)["item"]
    schema = f"a {item_type}, b {item_type}, shared bigint, count bigint"
    return map_shards(
        tiled_groups,
        num_rows * num_columns,
        partial(_count_tile_pairs, min_count, min_share),
        schema,
    )


def _choose_grid_shape(
    size_histogram: list[tuple[int, int]], num_rows: int, tile_items: int
) -> tuple[int, int]:
    """Return the number of rows and columns in the tile grid, given a histogram of group sizes.

    A group is replicated to every row in which it has an item, so only columns split very large groups.
    """
    while True:
        num_columns = max(
            1,
            math.ceil(
                sum(
                    size * min(size, num_rows) * count for size, count in size_histogram
                )
                / num_rows
                / tile_items
            ),
        )
        if num_columns == 1 or 32 * num_columns <= num_rows:
            return num_rows, num_columns
        num_rows += max(1, num_rows // 4)


def _count_tile_pairs(
    min_count: int, min_share: float, tile: pa.Table
) -> Iterator[Columns]:
    left_items, right_items = (
        pc.list_flatten(tile[side]) for side in ("lefts", "rights")
    )
    items = pc.unique(
        pa.chunked_array([*left_items.chunks, *right_items.chunks], left_items.type)
    ).sort()
    left_items, right_items = (
        pc.index_in(side, items).to_numpy() for side in (left_items, right_items)
    )
    offsets = lengths_to_offsets(pc.list_value_length(tile["rights"]).to_numpy())
    group_indices = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["lefts"]).to_numpy()
    )[np.argsort(left_items)]
    starts = offsets[group_indices]
    ends = offsets[group_indices + 1]
    frequent_pairs = []
    codes, counts = np.unique(left_items, return_counts=True)
    for a, count, end in zip(codes.tolist(), counts.tolist(), counts.cumsum().tolist()):
        min_support = max(1, min_count, math.ceil(min_share * count - 1e-6))
        if count < min_support:
            continue
        item_slice = slice(end - count, end)
        b, shared = _find_frequent_items(
            [
                right_items[i:j]
                for i, j in zip(starts[item_slice].tolist(), ends[item_slice].tolist())
            ],
            min_support,
        )
        if (is_other_item := b != a).any():
            frequent_pairs.append(
                np.stack(
                    np.broadcast_arrays(
                        a, b[is_other_item], shared[is_other_item], count
                    )
                )
            )
    if frequent_pairs:
        a, b, shared, count = np.concatenate(frequent_pairs, axis=1)
        yield items.take(a), items.take(b), shared, count


def _find_frequent_items(
    groups: list[np.ndarray], min_support: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur in at least ``min_support`` of the sorted groups, and their counts.

    Each such value must occur outside the ``min_support - 1`` largest groups. If those are much larger than the rest,
    they are probed by binary search instead of being scanned.
    """
    groups.sort(key=len)
    total_size = sum(map(len, groups))
    suffix_size = 0
    num_scanned = len(groups)
    for index in range(len(groups) - 1, len(groups) - min_support, -1):
        suffix_size += len(groups[index])
        if len(groups[index]) > _PROBE_COST * (total_size - suffix_size):
            num_scanned = index
    values = np.sort(np.concatenate(groups[:num_scanned]))
    shifted = values[min_support - 1 - len(groups[num_scanned:]) :]
    candidates = np.unique(shifted[shifted == values[: len(shifted)]])
    counts = values.searchsorted(candidates, "right") - values.searchsorted(candidates)
    for group in groups[num_scanned:]:
        counts += group.take(group.searchsorted(candidates), mode="clip") == candidates
    return candidates[counts >= min_support], counts[counts >= min_support]
