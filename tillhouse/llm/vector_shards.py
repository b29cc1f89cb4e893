"""Sharded vector indexes, searched by running each block of queries against every shard independently.

Rows are hash-partitioned by id, so shards stay balanced no matter how many vectors are similar.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.tasks import Columns, map_shards
from tillhouse.operators.frames import get_shuffle_partitions, top_per_group, union_all
from tillhouse.scratch import stage
from tillhouse.sources.journal import Journal

Arrays = dict[str, np.ndarray]

_SHARD_SCHEMA = "shard int, dimensions int, arrays binary"
_QUERIES_PER_BLOCK = 8192
_QUERY_BATCH_SIZE = 128
_MAX_CELLS = 2**31 - 1


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Cast ``embedding`` to doubles and deduplicate by ``vec_id``, keeping the lexicographically smallest vector.

    Rows are dropped if the id is null or the vector is null, empty, or contains a null, NaN or infinite value.
    """
    typed_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & (size("embedding") > 0) & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class ShardedIndex:
    """An index with one row per shard and vector length: ``shard``, ``dimensions`` and the serialized ``arrays``."""

    table: DataFrame
    count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        index_fn: Callable[[np.ndarray, np.ndarray], Arrays],
        shard_rows: int,
    ) -> Self:
        """Hash-partition the vectors into shards of about ``shard_rows`` rows and index each shard.

        ``index_fn`` receives the ids and vectors in ascending id order.
        """
        vectors = stage(vectors)
        num_shards = max(1, math.ceil(vectors.count() / shard_rows))

        def build_shard(rows: pa.Table) -> Iterator[Columns]:
            for dimensions, group in _group_by_dimensions(rows):
                buffer = io.BytesIO()
                np.savez(buffer, **index_fn(*_to_ids_and_matrix(group)))
                yield [rows["shard"][0].as_py()], [dimensions], [buffer.getvalue()]

        sharded_df = vectors.withColumns(
            {"shard": _id_hash_bucket(num_shards), "dimensions": size("embedding")}
        )
        return cls(
            stage(map_shards(sharded_df, num_shards, build_shard, _SHARD_SCHEMA)),
            num_shards,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, index_dir: str, kind: str
    ) -> tuple[Self, dict[str, Any]]:
        """Load the latest index of the given ``kind`` from ``index_dir``, along with its settings."""
        journal = Journal(spark, index_dir)
        if kind not in journal.state:
            raise FileNotFoundError(f"no {kind} has been saved in {index_dir}")
        metadata = journal.state[kind]
        return (
            cls(journal.read([metadata["path"]], _SHARD_SCHEMA), metadata["count"]),
            metadata["settings"],
        )

    def save(self, index_dir: str, kind: str, **settings: Any) -> None:
        """Save the index for use by later applications. Readers see the previous version until the commit completes."""
        journal = Journal(self.table.sparkSession, index_dir)
        journal.commit(
            **{
                kind: {
                    "path": journal.write(self.table, kind),
                    "count": self.count,
                    "settings": settings,
                }
            }
        )

    def top_k(
        self,
        queries: DataFrame,
        search_fn: Callable[[Arrays, np.ndarray, np.ndarray], Columns],
        k: int,
        score_type: str,
        score_order: Column,
    ) -> DataFrame:
        """Run ``search_fn`` on every shard and return the global top ``k`` for each query.

        ``search_fn`` returns query ids, vector ids and scores. Each task processes one cell (a shard paired with a
        block of queries) at a time. Queries are only compared with vectors of the same length.
        """
        queries = stage(queries)
        num_blocks = min(
            max(1, math.ceil(queries.count() / _QUERIES_PER_BLOCK)),
            _MAX_CELLS // self.count,
        )
        first_cell_id = _id_hash_bucket(num_blocks) * self.count
        query_cell_ids = sequence(first_cell_id, first_cell_id + self.count - 1)
        shard_cell_ids = sequence(
            "shard", lit(num_blocks * self.count - 1), lit(self.count)
        )
        replicated_queries_df = queries.select(
            "*",
            size("embedding").alias("dimensions"),
            explode(query_cell_ids).alias("shard"),
        )
        cells_df = union_all(
            [
                self.table.withColumn("shard", explode(shard_cell_ids)),
                replicated_queries_df,
            ]
        )

        def search_cell(rows: pa.Table) -> Iterator[Columns]:
            for _, group in _group_by_dimensions(rows):
                serialized_index = group["arrays"].drop_null()
                query_block = group.filter(pc.field("vec_id").is_valid())
                if len(serialized_index) and len(query_block):
                    arrays = dict(np.load(io.BytesIO(serialized_index[0].as_py())))
                    query_ids, query_matrix = _to_ids_and_matrix(query_block)
                    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
                        yield search_fn(
                            arrays, query_ids[batch_slice], query_matrix[batch_slice]
                        )

        num_partitions = min(
            num_blocks * self.count,
            max(self.count, get_shuffle_partitions(queries.sparkSession)),
        )
        candidates_df = map_shards(
            cells_df,
            num_partitions,
            search_cell,
            f"query_id long, vec_id long, score {score_type}",
        )
        top_k_df = top_per_group(
            candidates_df, ["query_id"], [score_order, "vec_id"], k
        )
        return top_k_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )


def _id_hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _group_by_dimensions(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for dimensions in pc.unique(rows["dimensions"]).to_pylist():
        yield dimensions, rows.filter(pc.field("dimensions") == dimensions)


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_rows = rows.select(["vec_id", "embedding"]).sort_by("vec_id")
    return sorted_rows["vec_id"].to_numpy(), pc.list_flatten(
        sorted_rows["embedding"]
    ).to_numpy().reshape(len(rows), -1)
