"""Shuffle billions of small numpy records as compressed blocks, one Spark row per shard for every few megabytes."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.tasks import Columns

# ``undecided`` records must be compared within their shard. ``decided`` records are final results passed through.
SHUFFLE_BLOCK_SCHEMA = "shard int, undecided binary, decided binary"

# Each task buffers enough records for blocks of this size, within the memory bounds below.
_SHUFFLE_BLOCK_BYTES = 4 << 10
_LEAST_GATHERED = 24 << 20
_MOST_GATHERED = 512 << 20


def pack(records: np.ndarray) -> bytes:
    """Compress records in columnar layout. Numeric fields are byte-shuffled, since their high bytes rarely vary."""

    def encode_column(name: str) -> bytes:
        values = np.ascontiguousarray(records[name])
        return (
            values
            if values.dtype.kind == "S"
            else values.view(np.uint8).reshape(len(values), -1).T
        ).tobytes()

    return (
        zstandard.compress(b"".join(map(encode_column, records.dtype.names)), level=1)
        if len(records)
        else b""
    )


def unpack_records(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress a column of shuffle blocks into one record array, preserving order."""
    return concat_records(
        [_unpack_block(block, dtype) for block in blocks.to_pylist() if block], dtype
    )


def concat_records(arrays: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate record arrays."""
    return np.concatenate(
        [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    ).view(dtype)


def coalesce_batches(
    batches: Iterable[np.ndarray], shards: int
) -> Iterator[np.ndarray]:
    """Coalesce small record batches into ones large enough to partition efficiently across ``shards`` shards."""
    buffer = []
    buffered_bytes = 0
    target_bytes = min(
        max(shards * _SHUFFLE_BLOCK_BYTES, _LEAST_GATHERED), _MOST_GATHERED
    )
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            records = concat_records(buffer, batch.dtype)
            buffer = []
            buffered_bytes = 0
            yield records
    if buffered_bytes:
        yield concat_records(buffer, buffer[0].dtype)


def partition_records(
    undecided: np.ndarray, hashes: np.ndarray, decided: np.ndarray, shards: int
) -> Columns:
    """Partition records into ``SHUFFLE_BLOCK_SCHEMA`` rows.

    Undecided records are hash-partitioned, preserving order. Decided records are spread evenly over the same shards.
    """
    shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    target_shards, starts = np.unique(shard_ids[order], return_index=True)
    if not len(target_shards):
        block = pack(decided)
        return [zlib.crc32(block) % shards], [b""], [block]
    undecided_blocks = [
        pack(undecided.take(order[start:stop]))
        for start, stop in pairwise([*starts, len(order)])
    ]
    return (
        target_shards,
        undecided_blocks,
        list(map(pack, np.array_split(decided, len(target_shards)))),
    )


def _unpack_block(block: bytes, dtype: np.dtype) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    records = np.empty(len(data) // dtype.itemsize, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        column = data[
            offset * len(records) : (offset + field_dtype.itemsize) * len(records)
        ]
        records[name] = (
            column
            if field_dtype.kind == "S"
            else column.reshape(field_dtype.itemsize, -1).T.ravel()
        ).view(field_dtype)
    return records
