"""Incremental corpus index built from suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a sparse suffix array, which is merge-scanned against the existing levels and then
added as a new level. Levels with equal batch counts are merged, so ``n`` batches occupy at most ``log2(n) + 1``
levels, and each suffix is rewritten at most that many times.

All arrays are co-partitioned into shards by a hash of each suffix's leading bytes. Only the new batch is shuffled:
each task reads its shard of every level directly from shared storage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from tillhouse.llm import parcels
from tillhouse.llm.arrays import find_sorted, flat_bytes, run_starts
from tillhouse.llm.suffix_sampling import SuffixSampler, hash_strings, substrings
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    resolve_file_system,
    sanitize_text,
)
from tillhouse.operators.frames import union_all
from tillhouse.scratch import ScratchDirectory, unique_path, short_lived_shuffles, stage
from tillhouse.sources import files
from tillhouse.sources.journal import Journal

_SCAN_RESULT_SCHEMA = (
    "shard int, suffixes binary, doc_id array<long>, offset array<int>, seed array<int>"
)


@dataclass(frozen=True)
class Level:
    """A suffix array at ``path`` covering a number of ``batches``. ``own_folder`` is its scratch directory, if any."""

    path: str
    batches: int
    own_folder: ScratchDirectory | None = None


class SuffixIndex:
    """Incrementally finds all candidate positions where documents may share a substring of ``min_length`` bytes.

    Suffixes are deduplicated by their leading bytes, so frequent passages do not skew shard sizes.
    Size ``shards`` for the final corpus; a task needs memory for about five times its share of the text.
    """

    def __init__(self, spark: SparkSession, shards: int, min_length: int = 50) -> None:
        self._spark = spark
        self.shards = shards
        self.sampling = SuffixSampler(min_length)
        self.levels: list[Level] = []

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load the latest index saved in ``index_dir`` to resume indexing."""
        state = Journal(spark, index_dir).state
        index = cls(spark, state["shards"], state["min_length"])
        index.levels = [Level(path, batches) for path, batches in state["levels"]]
        return index

    def save(self, index_dir: str) -> None:
        """Save the index for use by later applications. Previously saved levels are referenced, not copied."""
        for i, level in enumerate(self.levels):
            if level.own_folder:
                path = files.qualify_path(self._spark, unique_path(index_dir, "level"))
                _write_level(self._merged([level]), path)
                self.levels[i] = Level(path, level.batches)
                level.own_folder.release()
        levels = [(level.path, level.batches) for level in self.levels]
        Journal(self._spark, index_dir).commit(
            shards=self.shards, min_length=self.sampling.window, levels=levels
        )

    def add(self, batch: DataFrame) -> DataFrame:
        """Index the ``text`` of every row with a non-null ``doc_id`` and return both sides of each new match.

        Each output row has a ``doc_id`` from this or an earlier batch, the suffix's byte ``offset``, and ``seed``, a
        hash of the matched bytes. If earlier batches contain those bytes several times, only one is returned again.
        """
        texts_df = batch.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        ).dropna(subset=["doc_id"])
        runs_df = map_batches(
            texts_df,
            partial(_build_sorted_runs, sampling=self.sampling, shards=self.shards),
            parcels.SHUFFLE_BLOCK_SCHEMA,
        )
        scan_fn = partial(
            _scan_shard,
            levels=[level.path for level in self.levels],
            sampling=self.sampling,
        )
        # Write a file for every shard, even an empty one, so that a missing file always indicates data loss.
        scanned_df = map_shards(
            union_all([runs_df, self._every_shard(1)]),
            self.shards,
            scan_fn,
            _SCAN_RESULT_SCHEMA,
        )
        with short_lived_shuffles(self._spark):
            self.levels.append(self._new_level(scanned_df, 1))
        matches_df = stage(
            self._spark.read.schema(_SCAN_RESULT_SCHEMA)
            .parquet(self.levels[-1].path)
            .drop("shard", "suffixes")
        )
        self._merge_equal_levels()
        return matches_df.select(inline(arrays_zip("doc_id", "offset", "seed")))

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1 and self.levels[-2].batches == self.levels[-1].batches
        ):
            levels_to_merge = self.levels[-2:]
            self.levels[-2:] = [
                self._new_level(
                    self._merged(levels_to_merge), 2 * levels_to_merge[0].batches
                )
            ]
            for level in levels_to_merge:
                if level.own_folder:
                    level.own_folder.release()

    def _merged(self, levels: list[Level]) -> DataFrame:
        merge_fn = partial(
            _merge_shards,
            levels=[level.path for level in levels],
            sampling=self.sampling,
        )
        return map_batches(
            self._every_shard(self.shards), merge_fn, "shard int, suffixes binary"
        )

    def _every_shard(self, num_partitions: int) -> DataFrame:
        return self._spark.range(0, self.shards, 1, num_partitions).select(
            col("id").cast("int").alias("shard")
        )

    def _new_level(self, shards: DataFrame, batches: int) -> Level:
        scratch_dir = ScratchDirectory(self._spark, "level")
        _write_level(shards, scratch_dir.path)
        return Level(
            files.qualify_path(self._spark, scratch_dir.path), batches, scratch_dir
        )


def compute_seed_hashes(prefixes: np.ndarray) -> np.ndarray:
    """Hash the leading bytes of each suffix to the 32-bit seed that identifies a match."""
    return hash_strings(prefixes).astype(np.int32)


def _suffix_dtype(sampling: SuffixSampler) -> np.dtype:
    # The source text is unavailable during merges, so each record stores its sort key in the "head" field.
    return np.dtype(
        [("head", f"S{sampling.depth}"), ("doc_id", "<i8"), ("offset", "<i4")]
    )


def _write_level(shards: DataFrame, path: str) -> None:
    options = {"compression": "none", "parquet.column.statistics.enabled": "false"}
    shards.write.options(**options).partitionBy("shard").parquet(path)


def _read_shard(level_path: str, shard_id: int, sampling: SuffixSampler) -> np.ndarray:
    file_system, path = resolve_file_system(level_path)
    table = pq.read_table(
        f"{path}/shard={shard_id}",
        columns=["suffixes"],
        filesystem=file_system,
        use_threads=False,
    )
    return parcels.unpack_records(table["suffixes"], _suffix_dtype(sampling))


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[np.ndarray]:
    for batch in batches:
        (data, offsets), doc_ids = flat_bytes(batch["text"]), batch["doc_id"].to_numpy()
        for anchors in sampling.anchors(data, offsets):
            suffixes = np.empty(len(anchors.row), _suffix_dtype(sampling))
            suffixes["head"] = substrings(data, sampling.depth)[anchors.position]
            suffixes["doc_id"] = doc_ids[anchors.row]
            suffixes["offset"] = anchors.position - offsets[anchors.row]
            yield suffixes


def _sort_and_deduplicate(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted and deduplicated by ``head``, plus all suffixes whose ``head`` is not unique.

    Already sorted runs in the input are merged.
    """
    order = np.argsort(suffixes["head"], kind="stable")
    is_first = run_starts(suffixes["head"][order])
    is_unique = is_first & np.roll(is_first, -1)
    return suffixes.take(order[is_first]), suffixes.take(np.sort(order[~is_unique]))


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampler, shards: int
) -> Iterator[Columns]:
    for suffixes in parcels.coalesce_batches(
        _extract_suffixes(batches, sampling), shards
    ):
        sorted_run, duplicates = _sort_and_deduplicate(suffixes)
        yield parcels.partition_records(
            sorted_run, hash_strings(sorted_run["head"]), duplicates, shards
        )


def _scan_shard(
    received: pa.Table, levels: list[str], sampling: SuffixSampler
) -> Iterator[Columns]:
    shard_id = received["shard"][0].as_py()
    dtype = _suffix_dtype(sampling)
    new_suffixes, batch_duplicates = _sort_and_deduplicate(
        parcels.unpack_records(received["undecided"], dtype)
    )
    match_chunks = [
        parcels.unpack_records(received["decided"], dtype),
        batch_duplicates,
    ]
    for level_path in levels:
        existing_suffixes = _read_shard(level_path, shard_id, sampling)
        positions = find_sorted(existing_suffixes["head"], new_suffixes["head"])
        match_chunks += [
            existing_suffixes.take(positions[positions >= 0]),
            new_suffixes.compress(positions >= 0),
        ]
        new_suffixes = new_suffixes.compress(positions < 0)
    matches = parcels.concat_records(match_chunks, dtype)
    yield [shard_id], [parcels.pack(new_suffixes)], [matches["doc_id"].copy()], [
        matches["offset"].copy()
    ], [compute_seed_hashes(matches["head"])]


def _merge_shards(
    batches: Iterator[pa.RecordBatch], levels: list[str], sampling: SuffixSampler
) -> Iterator[Columns]:
    for batch in batches:
        for shard_id in batch["shard"].to_pylist():
            arrays = [
                _read_shard(level_path, shard_id, sampling) for level_path in levels
            ]
            merged, _ = _sort_and_deduplicate(
                parcels.concat_records(arrays, _suffix_dtype(sampling))
            )
            yield [shard_id], [parcels.pack(merged)]
