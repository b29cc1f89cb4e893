"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Each shard stores one list of rows per dimension, sorted by that component. A query scans each list from the end that
contributes most to its score and scores the rows it visits. The last components read give an upper bound on the
score of any unvisited row, and the scan terminates when that bound falls below the k-th best score.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc_nulls_last,
    floor,
    format_string,
    raise_error,
    transform,
    when,
)

from tillhouse.llm.arrays import index_in_run
from tillhouse.llm.tasks import Columns
from tillhouse.llm.vector_shards import Arrays, ShardedIndex, clean_vectors

_INDEX_KIND = "threshold_index"
# Half the range of a long, leaving headroom for rounding error in bounds computed as doubles.
_MAX_SAFE_SCORE = 2.0**62
_OVERFLOW_MESSAGE = (
    "the score of query %s and vector %s doesn't fit into a long; use a smaller scale"
)
_NO_SCORE = -(2**63 - 1)


@dataclass(frozen=True)
class ThresholdIndex:
    """An index for maximum inner product search over vectors quantized as ``floor(scale * x)``.

    Vectors and queries have the columns ``vec_id`` and ``embedding``; other columns are ignored. Rows dropped by
    ``clean_vectors`` are excluded; all others are included, regardless of magnitude.
    Duplicate rows count once.
    """

    shards: ShardedIndex
    scale: float

    @classmethod
    def build(
        cls, embeddings: DataFrame, scale: float = 64, shard_rows: int = 16384
    ) -> Self:
        """Quantize the embeddings and build the sorted lists for every shard."""
        return cls(
            ShardedIndex.build(_quantize(embeddings, scale), sort_lists, shard_rows),
            scale,
        )

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load the latest index saved in ``index_dir``."""
        shards, settings = ShardedIndex.load(spark, index_dir, _INDEX_KIND)
        return cls(shards, settings["scale"])

    def save(self, index_dir: str) -> None:
        """Save the index so that later applications can search it without rebuilding it."""
        self.shards.save(index_dir, _INDEX_KIND, scale=self.scale)

    def highest(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the ``k`` highest-scoring vectors for each query, or all of them if there are fewer.

        The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. Ties go to the smaller
        id, and the vector with the query's own id is excluded. The result is empty if there are no vectors or no
        queries. The search fails if a score in the result overflows a long.
        """
        search_fn = partial(search_lists, k=k)
        top_k_df = self.shards.top_k(
            _quantize(queries, self.scale),
            search_fn,
            k,
            "long",
            desc_nulls_last("score"),
        )
        overflow_error = raise_error(
            format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id")
        )
        return top_k_df.withColumn("score", coalesce("score", overflow_error))


def sort_lists(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Build one shard's index. Column ``d`` of ``lists`` holds row indices sorted by component ``d``, descending."""
    return {
        "ids": ids,
        "vectors": vectors,
        "lists": np.argsort(-vectors, axis=0, kind="stable").astype(np.int32),
    }


def search_lists(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Columns:
    """Return query ids, vector ids and scores for each query's top ``k`` in one shard.

    Scores below the minimum long value are returned as null.
    """
    ids, vectors = shard["ids"], shard["vectors"]
    max_magnitudes = np.abs(
        np.take_along_axis(vectors, shard["lists"][[0, -1]], axis=0)
    ).max(axis=0)
    with np.errstate(over="ignore"):
        fits_int64 = (
            np.abs(queries) @ max_magnitudes.astype(np.float64) < _MAX_SAFE_SCORE
        )
    rows, scores, _ = run_threshold_algorithm(
        shard | {"vectors": _clip_to_int64(vectors)},
        query_ids[fits_int64],
        _clip_to_int64(queries[fits_int64]),
        k,
    )
    has_score = scores != _NO_SCORE
    columns = (
        np.repeat(query_ids[fits_int64], has_score.sum(axis=1)),
        ids[rows[has_score]],
        scores[has_score],
    )
    if fits_int64.all():
        return columns
    fallback_results = _brute_force_search(
        shard, query_ids[~fits_int64], queries[~fits_int64], k
    )
    return [
        column.tolist() + [row[i] for row in fallback_results]
        for i, column in enumerate(columns)
    ]


def run_threshold_algorithm(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices, their scores, and the list depth at which its scan terminated.

    Queries scan in lockstep, doubling the step size each iteration, and share one set of visited rows.
    """
    ids = shard["ids"]
    vectors = shard["vectors"]
    sorted_lists = shard["lists"]
    num_rows = len(ids)
    dimensions = np.arange(vectors.shape[1])
    best_rows = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    depths = np.zeros(len(queries), np.int64)
    unvisited = np.ones(num_rows, bool)
    active, depth = np.arange(len(queries)), 0
    while len(active) and unvisited.any():
        weights = queries[active]
        next_depth = min(2 * depth + 1, num_rows)
        head_rows = sorted_lists[depth:next_depth, (weights >= 0).any(axis=0)]
        tail_rows = sorted_lists[
            num_rows - next_depth : num_rows - depth, (weights < 0).any(axis=0)
        ]
        rows = np.union1d(
            head_rows[unvisited[head_rows]], tail_rows[unvisited[tail_rows]]
        )
        unvisited[rows] = False
        depths[active] = depth = next_depth

        scores = _inner_products(weights, vectors[rows])
        scores[query_ids[active, None] == ids[rows]] = _NO_SCORE
        candidate_rows = np.hstack(
            [best_rows[active], np.broadcast_to(rows, scores.shape)]
        )
        best_rows[active], best_scores[active] = _select_top_k(
            candidate_rows, np.hstack([best_scores[active], scores]), k
        )

        max_components = vectors[sorted_lists[depth - 1], dimensions]
        min_components = vectors[sorted_lists[num_rows - depth], dimensions]
        upper_bound = (
            weights * np.where(weights >= 0, max_components, min_components)
        ).sum(axis=1)
        # Continue on equality: a row that ties the k-th score may still rank higher with a smaller id.
        active = active[upper_bound >= best_scores[active, -1]]
    return best_rows, best_scores, depths


def _brute_force_search(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple]:
    """Return ``search_lists`` rows for queries that may overflow int64, scoring every vector with Python integers."""
    to_python_ints = np.frompyfunc(int, 1, 1)
    ids = shard["ids"].tolist()
    vectors = to_python_ints(shard["vectors"])
    results = []
    for query_id, query in zip(query_ids.tolist(), to_python_ints(queries)):
        candidates = (pair for pair in zip(ids, vectors @ query) if pair[0] != query_id)
        for vec_id, score in heapq.nsmallest(
            k, candidates, key=lambda pair: (-pair[1], pair[0])
        ):
            if score >= 2**63:
                raise OverflowError(_OVERFLOW_MESSAGE % (query_id, vec_id))
            # Emit null on negative overflow, which is only an error if the row reaches the global top k.
            results.append((query_id, vec_id, score if score >= -(2**63) else None))
    return results


def _quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Scale and floor each component. Results are stored as doubles, which hold them exactly beyond the long range."""

    def quantize_component(component: Column) -> Column:
        scaled = component * scale
        overflow_error = raise_error(
            format_string(
                "vector %s is infinite when scaled; use a smaller scale", "vec_id"
            )
        )
        floored = when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled).otherwise(overflow_error)

    return clean_vectors(embeddings).withColumn(
        "embedding", transform("embedding", quantize_component)
    )


def _clip_to_int64(components: np.ndarray) -> np.ndarray:
    # For queries that pass the overflow check, any clipped component is multiplied by zero, so scores stay exact.
    return components.clip(-_MAX_SAFE_SCORE, _MAX_SAFE_SCORE).astype(np.int64)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # Matrix multiplication is much faster in float64, and is exact as long as no sum can reach 2 ** 53.
    if (
        int(np.abs(queries).sum(axis=1, dtype=np.float64).max())
        * int(np.abs(vectors).max(initial=0))
        < 2**53
    ):
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and scores for each query, breaking ties by lowest row index."""
    query_indices, candidate_indices = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    )
    rows = rows[query_indices, candidate_indices]
    scores = scores[query_indices, candidate_indices]
    top_indices = np.lexsort((rows, -scores, query_indices))[
        index_in_run(query_indices) < k
    ]
    return rows[top_indices].reshape(-1, k), scores[top_indices].reshape(-1, k)
