"""Exact top-k item recommendation scores per owner, computed without shuffling individual score contributions.

Owners are hash-partitioned into blocks, and candidate items into shards. Each task gets one block's interactions and
their association rules for one shard. It aggregates one owner's scores at a time and emits only the top candidates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.tasks import Columns, map_shards
from tillhouse.operators.frames import spread, union_all
from tillhouse.scratch import stage

TILE_ROWS = 1 << 22

# Round scores so that floating-point summation order doesn't break ties.
_DECIMALS = 9


def score_top_candidates(
    interactions: DataFrame, rules: DataFrame, limit: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return a ``score`` for items ``b`` that an ``owner`` lacks, covering at least the top ``limit`` and all ties.

    ``interactions`` has ``owner``, ``a`` and ``weight``, and ``rules`` has ``a``, ``b`` and ``weight``. A score sums the
    product of the two positive weights over the owner's items ``a``. Both inputs are read more than once.
    """
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (rules, interactions)
    )
    num_blocks = max(
        num_blocks,
        math.ceil(rules.sparkSession.sparkContext.defaultParallelism / num_shards),
    )
    interactions = interactions.withColumn(
        "block", pmod(F.hash("owner"), lit(num_blocks))
    )
    rules = rules.withColumn("part", pmod(F.hash("b"), lit(num_shards)))

    def collect_items(df: DataFrame, item_col: str, *keys: str) -> DataFrame:
        grouped = (
            spread(df, *keys)
            .groupBy(*keys)
            .agg(collect_list(struct(item_col, "weight")).alias("entries"))
        )
        return grouped.selectExpr(
            *keys, f"entries.{item_col} AS items", "entries.weight AS weights"
        )

    blocks_by_item = interactions.groupBy("a").agg(collect_set("block").alias("blocks"))
    grouped_rules = stage(
        collect_items(rules, "b", "a", "part").join(blocks_by_item.hint("merge"), "a")
    )
    owners = collect_items(interactions, "a", "owner", "block").withColumn(
        "part", expr(f"explode(sequence(0, {num_shards - 1}))")
    )
    tiles = union_all(
        [owners, grouped_rules.withColumn("block", explode("blocks"))]
    ).select(
        (col("block") * num_shards + col("part")).alias("shard"),
        "owner",
        "a",
        "items",
        "weights",
    )
    schema = f"owner {dict(interactions.dtypes)['owner']}, b {dict(rules.dtypes)['b']}, score double"
    scored = map_shards(
        tiles, num_blocks * num_shards, partial(_score_tile, limit), schema
    )
    return scored.withColumn("score", F.round("score", _DECIMALS))


def _score_tile(limit: int, tile: pa.Table) -> Iterator[Columns]:
    flat_items = pc.list_flatten(tile["items"])
    items = pc.unique(flat_items)
    item_codes = pc.index_in(flat_items, items).to_numpy()
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["items"]).to_numpy())
    is_rule = tile["a"].is_valid().to_numpy()
    rule_starts, rule_lengths = np.zeros((2, len(items)), np.int64)
    antecedents = pc.index_in(tile["a"].drop_null(), items).to_numpy()
    rule_starts[antecedents], rule_lengths[antecedents] = (
        offsets[:-1][is_rule],
        np.diff(offsets)[is_rule],
    )
    totals, results = np.zeros(len(items)), []
    for row_index, (start, end) in enumerate(pairwise(offsets.tolist())):
        if is_rule[row_index]:
            continue
        owned_codes = item_codes[start:end]
        rule_counts = rule_lengths[owned_codes]
        rule_indices = np.repeat(
            rule_starts[owned_codes] + rule_counts - rule_counts.cumsum(), rule_counts
        )
        rule_indices += np.arange(len(rule_indices))
        candidates = item_codes[rule_indices]
        np.add.at(
            totals,
            candidates,
            np.repeat(weights[start:end], rule_counts) * weights[rule_indices],
        )
        totals[owned_codes] = 0
        candidates.sort()
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        scores = totals[candidates]
        totals[candidates] = 0
        cutoff = np.partition(scores, -limit)[-limit] if len(scores) > limit else 0
        top_indices = np.flatnonzero(scores > max(0, cutoff - 2 / 10**_DECIMALS))
        results.append(
            (
                np.full(len(top_indices), row_index),
                candidates[top_indices],
                scores[top_indices],
            )
        )
    if results:
        row_indices, candidates, scores = map(np.concatenate, zip(*results))
        yield tile["owner"].combine_chunks().take(row_indices), items.take(
            candidates
        ), scores
