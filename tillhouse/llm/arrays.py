"""NumPy helpers for ragged arrays within a task: strings or lists stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def index_in_run(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    return concat_ranges(0, np.diff(run_offsets(keys)))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    positions = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[positions] == targets, positions, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the collision-free SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of an Arrow string or binary array, which must have no nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
