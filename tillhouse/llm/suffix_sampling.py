"""Minimizer sampling that selects the suffixes a sparse suffix array needs in order to find every long match.

Each sliding window selects its minimizer: the suffix whose leading bytes have the lowest hash (Roberts et al., 2004;
Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Selection depends only on the window's
content, so identical windows select suffixes with the same prefix, and most adjacent windows share a minimizer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import run_starts, splitmix64

_WINDOW_BATCH_SIZE = 1 << 16
_WORD_BYTES = 8


class Anchors(NamedTuple):
    """Each sampled suffix's ``row`` and ``position``, the ``first`` window to select it, and its ``windows`` count."""

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes so that every ``window``-byte match contains a ``depth``-byte match between sampled suffixes."""

    window: int

    def __post_init__(self) -> None:
        if self.depth < _WORD_BYTES:
            raise ValueError(f"matches must be at least {2 * _WORD_BYTES} bytes long")

    @property
    def depth(self) -> int:
        """The length in bytes of the prefix used as the sort key, about half a window."""
        return self.window // (2 * _WORD_BYTES) * _WORD_BYTES

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield batches of anchors for the texts in ``data`` delimited by ``offsets``. No window spans two texts."""
        boundaries = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        for start in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            minimizers = self._elect(
                data[start : start + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            is_run_start = run_starts(minimizers)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [start, start + len(minimizers)])
                    )
                ]
                - start
            ] = True
            first_windows = np.flatnonzero(is_run_start)
            run_lengths = np.diff(first_windows, append=len(minimizers))
            rows = np.searchsorted(offsets, first_windows + start, "right") - 1
            in_bounds = first_windows + start + self.window <= offsets[rows + 1]
            yield Anchors(
                rows[in_bounds],
                minimizers[first_windows[in_bounds]] + start,
                first_windows[in_bounds] + start,
                run_lengths[in_bounds],
            )

    def _elect(self, block: np.ndarray) -> np.ndarray:
        """Return the minimizer position for each window in ``block``, breaking hash ties by leftmost position."""
        words = substrings(block, _WORD_BYTES).view("<u8").copy()
        num_suffixes = len(block) - self.depth + 1
        multipliers = splitmix64(np.arange(self.depth // _WORD_BYTES)) | np.uint64(1)
        hashes = sum(
            words[i * _WORD_BYTES :][:num_suffixes] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
        rolling_min = hashes >> 32 << 32 | np.arange(num_suffixes, dtype=np.uint64)
        span = 1
        num_candidates = self.window - self.depth + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span += step
        return (rolling_min & 0xFFFFFFFF).view(np.int64)


def substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding-window view whose element ``i`` is the ``length`` bytes starting at position ``i``."""
    return np.ndarray((len(data) - length + 1,), f"S{length}", data, strides=(1,))


def hash_strings(strings: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each fixed-width string, for hash partitioning into shards."""
    padded = strings.astype(f"S{-(-strings.itemsize // _WORD_BYTES) * _WORD_BYTES}")
    words = padded.view("<u8").reshape(len(strings), padded.itemsize // _WORD_BYTES)
    return splitmix64(
        words @ (splitmix64(np.arange(words.shape[1]) + _WORD_BYTES) | np.uint64(1))
    )
