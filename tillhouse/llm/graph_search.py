"""Approximate nearest neighbour search on robust-pruned directed graphs, one per shard.

Implements the graph from Subramanya et al., "DiskANN" (2019). A greedy search finds candidate neighbours for each
vector, and pruning keeps an edge only if no nearer neighbour is much closer to its destination, so that a node's few
edges point in different directions. Queries run a beam search on every shard's graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, exists

from tillhouse.llm.arrays import lengths_to_offsets, index_in_run, concat_ranges
from tillhouse.llm.tasks import Columns
from tillhouse.llm.vector_shards import Arrays, ShardedIndex, clean_vectors

_KIND = "graph_index"
# Padding sentinel for node lists. It indexes the last node, so it is safe to look up and mask afterwards.
_NO_NODE = -1
_NODES_PER_BATCH = 256


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree after pruning. A node may have 1.5 times as many edges between prunings.
        build_width: Beam width used to search for candidate neighbours.
        relaxation: An edge is pruned if a selected neighbour is this many times closer to its destination.
        shard_rows: Average number of vectors per shard.
    """

    degree: int = 32
    build_width: int = 48
    relaxation: float = 1.2
    shard_rows: int = 8192


@dataclass(frozen=True)
class GraphIndex:
    """Approximate nearest neighbour index using Euclidean distance.

    Vectors and queries have the columns ``vec_id`` and ``embedding``; other columns are ignored. Zero vectors and
    rows dropped by ``clean_vectors`` are excluded. Duplicate rows count once.
    """

    shards: ShardedIndex

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: GraphSettings = GraphSettings()
    ) -> Self:
        """Build an index over the embeddings."""
        return cls(
            ShardedIndex.build(
                _filter_nonzero_vectors(embeddings),
                partial(build_graph, settings=settings),
                settings.shard_rows,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the index most recently saved in ``folder``."""
        shards, _ = ShardedIndex.load(spark, folder, _KIND)
        return cls(shards)

    def save(self, folder: str) -> None:
        """Save the index so that later applications can search it without rebuilding it."""
        self.shards.save(folder, _KIND)

    def nearest(self, queries: DataFrame, k: int = 10, width: int = 96) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours for each query. A wider beam improves recall.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the
        smaller id, and the query's own id is excluded. The result is empty if there are no vectors or no queries.
        """
        search = partial(search_graph, k=k, width=max(width, k + 1))
        return self.shards.top_k(
            _filter_nonzero_vectors(queries), search, k, "double", asc("score")
        )


def build_graph(
    ids: np.ndarray, vectors: np.ndarray, settings: GraphSettings
) -> Arrays:
    """Build one shard's graph. Duplicate vectors share a node, so they can't displace useful edges."""
    points, row_to_node, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    edges = np.full((len(points), settings.degree * 3 // 2), _NO_NODE, np.int32)
    medoid = _squared_norms(points - points.mean(axis=0)).argmin(keepdims=True)
    rng = np.random.default_rng(0)
    for relaxation in (1.0, settings.relaxation):
        for nodes in _growing_batches(rng.permutation(len(points))):
            _, visited = _beam_search(
                points, edges, medoid, points[nodes], settings.build_width
            )
            _prune(
                points,
                edges,
                nodes,
                np.hstack([visited, edges[nodes]]),
                settings.degree,
                relaxation,
            )
            _add_reverse_edges(points, edges, nodes, settings.degree, relaxation)
    return {
        "points": points,
        "edges": edges,
        "entries": _find_entry_points(edges, medoid),
        "ids": ids[np.argsort(row_to_node.ravel(), kind="stable")],
        "id_offsets": lengths_to_offsets(counts),
    }


def search_graph(
    graph: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int, width: int
) -> Columns:
    """Beam-search one shard and return the query ids, vector ids and distances of each query's top ``k`` matches."""
    beam, _ = _beam_search(
        graph["points"], graph["edges"], graph["entries"], queries, width
    )
    query_idx, slot = np.nonzero(beam != _NO_NODE)
    nodes = beam[query_idx, slot]
    distances = np.sqrt(
        np.square(graph["points"][nodes] - queries[query_idx]).sum(axis=1)
    )

    # A node's ids are sorted, so only its first k + 1 can be in the top k once the self-match is excluded.
    counts = np.minimum(np.diff(graph["id_offsets"])[nodes], k + 1)
    ids = graph["ids"][concat_ranges(graph["id_offsets"][nodes], counts)]
    query_idx = np.repeat(query_idx, counts)
    distances = np.repeat(distances, counts)
    order = np.lexsort((ids, distances, query_idx))
    non_self = order[ids[order] != query_ids[query_idx[order]]]
    top_k = non_self[index_in_run(query_idx[non_self]) < k]
    return query_ids[query_idx[top_k]], ids[top_k], distances[top_k]


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return clean_vectors(
        embeddings.filter(exists("embedding", lambda component: component != 0))
    )


def _growing_batches(nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches that are small relative to the nodes already inserted, as nodes in a batch can't find each other."""
    offset = 0
    while offset < len(nodes):
        size = min(offset // 8 + 1, _NODES_PER_BATCH)
        yield nodes[offset : offset + size]
        offset += size


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search for all queries in lockstep, expanding the nearest unexpanded node of each beam until none remain.

    Returns the final beams, sorted by distance, and the expanded nodes.
    """
    beam = np.full((len(queries), width), _NO_NODE, np.int32)
    distances = np.full(beam.shape, np.inf)
    unexpanded = np.zeros(beam.shape, bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, _NO_NODE] = True
    visited = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        unseen = ~seen[active[:, None], candidates]
        query_idx = np.repeat(active, unseen.sum(axis=1))
        node = candidates[unseen]
        seen[query_idx, node] = True
        candidate_distances = np.full(candidates.shape, np.inf)
        candidate_distances[unseen] = _squared_norms(points[node] - queries[query_idx])

        merged = np.hstack([distances[active], candidate_distances])
        top_idx = (
            np.argsort(merged, axis=1, kind="stable")[:, :width]
            + np.arange(len(active))[:, None] * merged.shape[1]
        )
        distances[active] = merged.take(top_idx)
        beam[active] = np.hstack([beam[active], candidates]).take(top_idx)
        unexpanded[active] = np.hstack([unexpanded[active], unseen]).take(top_idx)

        active = np.flatnonzero(unexpanded.any(axis=1))
        slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, slot] = False
        expanded = np.full(len(queries), _NO_NODE, np.int32)
        expanded[active] = beam[active, slot]
        visited.append(expanded)
        candidates = edges[expanded[active]]
    return beam, np.column_stack(visited)


def _prune(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Replace the nodes' edges in place: select the nearest candidate, drop those it makes redundant, and repeat."""
    deltas = points[candidates] - points[nodes, None]
    sq_dists = _squared_norms(deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    remaining = np.where(
        (candidates == _NO_NODE) | (candidates == nodes[:, None]), np.inf, sq_dists
    )
    rows = np.arange(len(nodes))
    edges[nodes] = _NO_NODE
    for slot in range(degree):
        nearest = remaining.argmin(axis=1)
        selected = np.where(
            np.isfinite(remaining[rows, nearest]), candidates[rows, nearest], _NO_NODE
        )
        edges[nodes, slot] = selected
        sq_dists_to_selected = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * dot_products[rows, nearest]
        )
        remaining[
            (relaxation**2 * sq_dists_to_selected <= sq_dists)
            | (candidates == selected[:, None])
        ] = np.inf


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add reverse edges from the nodes' new neighbours, and prune any adjacency list that exceeds its capacity."""
    row, slot = np.nonzero(edges[nodes] != _NO_NODE)
    dst, src = nodes[row], edges[nodes[row], slot]
    missing = np.flatnonzero((edges[src] != dst[:, None]).all(axis=1))
    missing = missing[np.argsort(src[missing], kind="stable")]
    unique_src, src_idx = np.unique(src[missing], return_inverse=True)

    capacity = edges.shape[1]
    extended = np.hstack(
        [edges[unique_src], np.full((len(unique_src), len(nodes)), _NO_NODE, np.int32)]
    )
    extended[
        src_idx,
        (edges[unique_src] != _NO_NODE).sum(axis=1)[src_idx] + index_in_run(src_idx),
    ] = dst[missing]
    edges[unique_src] = extended[:, :capacity]
    out_degrees = (extended != _NO_NODE).sum(axis=1)
    over_capacity = np.flatnonzero(out_degrees > capacity)
    for start in range(0, len(over_capacity), _NODES_PER_BATCH):
        batch = over_capacity[start : start + _NODES_PER_BATCH]
        _prune(
            points,
            edges,
            unique_src[batch],
            extended[batch, : out_degrees[batch].max()],
            degree,
            relaxation,
        )


def _find_entry_points(edges: np.ndarray, medoid: np.ndarray) -> np.ndarray:
    """Return the search entry points: the medoid, plus any others needed to make every node reachable."""
    reached = np.zeros(len(edges) + 1, bool)
    reached[_NO_NODE] = True
    entry_points, frontier = [], medoid
    while len(frontier):
        entry_points.append(frontier[0])
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~reached[neighbours]]
        frontier = np.flatnonzero(~reached)[:1]
    return np.array(entry_points, np.int32)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
