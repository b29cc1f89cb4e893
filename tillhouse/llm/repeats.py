"""Exact substring deduplication: remove long passages that also occur in an earlier document.

The suffix index locates long matches between documents. Only the text windows around those offsets are then
compared byte by byte, to determine exactly which of them also occur in a document with a smaller id.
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
    collect_set,
    lit,
    octet_length,
    percentile_approx,
    shiftleft,
    struct,
)

from tillhouse.llm import parcels
from tillhouse.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    segment_sums,
    slices_by_size,
)
from tillhouse.llm.suffix_index import SuffixIndex, compute_seed_hashes
from tillhouse.llm.suffix_sampling import SuffixSampler, hash_strings, substrings
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    sanitize_text,
    with_computed,
)
from tillhouse.operators.frames import get_shuffle_partitions, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import short_lived_shuffles, stage, stage_result

_WINDOWS_PER_BATCH = 1 << 18
_MIN_HOT_MATCHES = 1000
# This byte never occurs in UTF-8, so fragments of different lengths remain distinct after padding.
_PADDING = 0xFF

# Documents are keyed by id and text hash, since ids may not be unique.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("end", "<i4")]
)


def remove_repeats(
    docs: DataFrame, min_length: int = 50, batches: int = 3, shard_bytes: int = 24 << 20
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are evaluated on the original input and never span texts. Documents are added to a new ``SuffixIndex`` in
    ``batches`` batches of ascending ids, with one shard per ``shard_bytes`` of text. Neither affects the result; for
    terabytes of text, raise ``shard_bytes`` as far as memory allows. See ``remove_spans`` for the output columns.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, and all of them
    are returned. A row with a null id keeps its text and causes no removals from other rows.
    """
    spark, doc_id = docs.sparkSession, col("doc_id")
    quantiles = percentile_approx(doc_id, [i / batches for i in range(1, batches + 1)])
    text_bytes, id_bounds = docs.agg(F.sum(octet_length("text")), quantiles).first()
    shards = max(
        get_shuffle_partitions(spark), math.ceil((text_bytes or 0) / shard_bytes)
    )
    above_bounds = [
        lit(True),
        *(doc_id > bound for bound in sorted(set((id_bounds or [])[:-1]))),
        lit(False),
    ]

    def find_matches() -> DataFrame:
        index = SuffixIndex(spark, shards, min_length)
        return union_all(
            [
                index.add(docs.filter(above_lower & ~above_upper))
                for above_lower, above_upper in pairwise(above_bounds)
            ]
        )

    with short_lived_shuffles(spark):
        spans = stage(
            find_repeated_spans(
                docs, stage_result(spark, find_matches), shards, min_length
            )
        )
    return remove_spans(docs, spans)


def find_repeated_spans(
    docs: DataFrame, matches: DataFrame, shards: int, min_length: int = 50
) -> DataFrame:
    """Return the byte ranges (``start``, ``end``) to remove per ``doc_id`` and ``text_hash``. Ranges may overlap.

    ``matches`` is the output of a ``SuffixIndex`` for all of ``docs``.
    """
    sampling = SuffixSampler(min_length)
    offsets_df = matches.groupBy("doc_id").agg(collect_set("offset").alias("offsets"))
    matched_df = lookup_join(
        _select_with_doc_key(docs, sanitize_text().alias("text")),
        offsets_df,
        ["doc_id"],
        "inner",
    )
    partition_fn = partial(
        _partition_fragments,
        sampling=sampling,
        shards=shards,
        hot_seeds=_find_hot_seeds(matches, shards),
    )
    compare_fn = partial(_compare_fragments, sampling=sampling)
    blocks_df = map_batches(matched_df, partition_fn, parcels.SHUFFLE_BLOCK_SCHEMA)
    return map_shards(
        blocks_df, shards, compare_fn, "doc_id long, text_hash int, start int, end int"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` after removing ``spans``.

    ``n_spans`` counts maximal removed runs. A run may end inside a multi-byte character, so ``kept_text`` is also
    added, containing only the intact characters. Existing columns with these names are replaced.
    """
    bounds = collect_set(shiftleft(col("start").cast("long"), 32) + col("end")).alias(
        "bounds"
    )
    bounds_df = spans.groupBy("doc_id", "text_hash").agg(bounds)
    joined_df = lookup_join(
        _select_with_doc_key(docs, struct("*").alias("row")),
        bounds_df,
        ["doc_id", "text_hash"],
    )
    added_schema = (
        "n_bytes long, n_removed long, n_spans long, kept binary, kept_text string"
    )
    result_df = with_computed(
        joined_df,
        sanitize_text("row.text"),
        _remove_spans,
        added_schema,
        more=[col("bounds")],
    )
    added_cols = result_df.columns[len(joined_df.columns) :]
    return result_df.select(
        *(col("row")[name].alias(name) for name in docs.drop(*added_cols).columns),
        *added_cols,
    )


def _select_with_doc_key(docs: DataFrame, column: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("text_hash"), column
    )


def _find_hot_seeds(matches: DataFrame, shards: int) -> np.ndarray:
    """Return the skewed seeds that would each fill over a quarter of a shard. There are fewer than ``4 * shards``."""
    threshold = max(matches.count() // (4 * shards), _MIN_HOT_MATCHES)
    hot_seeds_df = matches.groupBy("seed").count().filter(col("count") > threshold)
    return np.array([row.seed for row in hot_seeds_df.collect()], np.int32)


def _fragment_dtype(sampling: SuffixSampler) -> np.dtype:
    """Return the fragment dtype: a span over the windows that sample one suffix, its bytes and the suffix's offset."""
    return np.dtype(
        [
            ("text", f"S{2 * sampling.window - sampling.depth}"),
            *_SPAN_DTYPE.descr,
            ("anchor", "<i4"),
        ]
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[np.ndarray]:
    fragment_dtype = _fragment_dtype(sampling)
    width = fragment_dtype["text"].itemsize
    for batch in map(_deduplicate_rows, batches):
        data, offsets = flat_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        text_hashes = batch["text_hash"].to_numpy()
        match_offsets = batch["offsets"]
        match_positions = np.sort(
            offsets[pc.list_parent_indices(match_offsets).to_numpy()]
            + match_offsets.flatten().to_numpy()
        )
        for anchors in sampling.anchors(data, offsets):
            is_matched = (
                match_positions.take(
                    np.searchsorted(match_positions, anchors.position), mode="clip"
                )
                == anchors.position
            )
            if not is_matched.any():
                continue
            rows, positions, starts, window_counts = (
                column[is_matched] for column in anchors
            )
            fragments = np.empty(len(rows), fragment_dtype)
            fragments["doc_id"], fragments["text_hash"] = (
                doc_ids[rows],
                text_hashes[rows],
            )
            fragments["start"], fragments["anchor"] = (
                starts - offsets[rows],
                positions - starts,
            )
            fragments["end"] = fragments["start"] + window_counts + sampling.window - 1
            padded_data = np.pad(data[starts[0] : starts[-1] + width], (0, width))
            fragments["text"] = substrings(padded_data, width)[starts - starts[0]]
            yield _pad_fragments(fragments)


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one of each run of rows with the same id and text. They share spans and cannot eliminate each other."""
    is_first = run_starts(batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy())
    return batch if is_first.all() else batch.filter(is_first)


def _pad_fragments(fragments: np.ndarray) -> np.ndarray:
    width = fragments.dtype["text"].itemsize
    texts = fragments.view(np.uint8).reshape(len(fragments), fragments.itemsize)[
        :, :width
    ]
    np.putmask(
        texts,
        np.arange(width, dtype=np.int32)
        >= (fragments["end"] - fragments["start"])[:, None],
        _PADDING,
    )
    return fragments


def _text_at(
    fragments: np.ndarray, rows: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    if not len(rows):
        return np.empty(0, f"S{length}")
    return substrings(fragments.view(np.uint8), length)[
        rows * fragments.itemsize + offsets
    ]


def _suffix_prefixes(fragments: np.ndarray, sampling: SuffixSampler) -> np.ndarray:
    return _text_at(
        fragments, np.arange(len(fragments)), fragments["anchor"], sampling.depth
    )


def _window_counts(fragments: np.ndarray, sampling: SuffixSampler) -> np.ndarray:
    return fragments["end"] - fragments["start"] - sampling.window + 1


def _split_into_windows(fragments: np.ndarray, sampling: SuffixSampler) -> np.ndarray:
    """Split each fragment into single-window fragments."""
    counts = _window_counts(fragments, sampling)
    rows = np.repeat(np.arange(len(fragments)), counts)
    window_offsets = concat_ranges(0, counts)
    windows = fragments.take(rows)
    windows["text"] = _text_at(fragments, rows, window_offsets, sampling.window)
    windows["start"] += window_offsets
    windows["anchor"] -= window_offsets
    windows["end"] = windows["start"] + sampling.window
    return _pad_fragments(windows)


def _factorize(strings: np.ndarray) -> np.ndarray:
    """Dictionary-encode strings, so that equal strings get the same integer code."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(strings).view(np.uint8))]
    values = pa.Array.from_buffers(pa.binary(strings.itemsize), len(strings), buffers)
    return values.dictionary_encode().indices.to_numpy()


def _occurs_in_earlier_doc(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each element's group also occurs in a document with a smaller id."""
    min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[groups]


def _deduplicate_fragments(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop fragments that duplicate one from an earlier document. Return the rest and the spans of the duplicates."""
    is_duplicate = _occurs_in_earlier_doc(
        _factorize(fragments["text"]), fragments["doc_id"]
    )
    return fragments.compress(~is_duplicate), fragments.compress(is_duplicate)[
        list(_SPAN_DTYPE.names)
    ].astype(_SPAN_DTYPE)


def _partition_fragments(
    batches: Iterator[pa.RecordBatch],
    sampling: SuffixSampler,
    shards: int,
    hot_seeds: np.ndarray,
) -> Iterator[Columns]:
    """Partition fragments by suffix. To avoid skew, split those with a hot seed into windows partitioned by text."""
    for batch in parcels.coalesce_batches(
        _extract_fragments(batches, sampling), shards
    ):
        fragments, spans = _deduplicate_fragments(batch)
        prefixes = _suffix_prefixes(fragments, sampling)
        is_hot = np.isin(compute_seed_hashes(prefixes), hot_seeds)
        yield parcels.partition_records(
            fragments.compress(~is_hot), hash_strings(prefixes[~is_hot]), spans, shards
        )
        hot_fragments = fragments.compress(is_hot)
        for chunk in slices_by_size(
            _window_counts(hot_fragments, sampling), _WINDOWS_PER_BATCH
        ):
            windows, spans = _deduplicate_fragments(
                _split_into_windows(hot_fragments[chunk], sampling)
            )
            yield parcels.partition_records(
                windows, hash_strings(windows["text"]), spans, shards
            )


def _compare_fragments(
    received: pa.Table, sampling: SuffixSampler
) -> Iterator[Columns]:
    fragments, duplicate_spans = _deduplicate_fragments(
        parcels.unpack_records(received["undecided"], _fragment_dtype(sampling))
    )
    yield _merge_spans(
        parcels.concat_records(
            [parcels.unpack_records(received["decided"], _SPAN_DTYPE), duplicate_spans],
            _SPAN_DTYPE,
        )
    )

    # Distinct fragments with the same suffix may still share some of their windows.
    groups = _factorize(_suffix_prefixes(fragments, sampling))
    candidate_rows = np.flatnonzero(
        np.isin(groups, groups[_occurs_in_earlier_doc(groups, fragments["doc_id"])])
    )
    candidate_rows = candidate_rows[np.argsort(groups[candidate_rows])]
    candidates = fragments.take(candidate_rows)
    group_offsets = run_offsets(groups[candidate_rows])
    windows_per_group = segment_sums(
        _window_counts(candidates, sampling), group_offsets, np.int64
    )
    for chunk in slices_by_size(windows_per_group, _WINDOWS_PER_BATCH):
        _, spans = _deduplicate_fragments(
            _split_into_windows(
                candidates[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                sampling,
            )
        )
        yield _merge_spans(spans)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals into sorted, disjoint intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new = np.ones(len(starts), bool)
    is_new[1:] = starts[1:] > ends[:-1]
    return starts[is_new], ends[np.roll(is_new, -1)]


def _merge_spans(spans: np.ndarray) -> Columns:
    """Merge overlapping spans within each document and return them as columns."""
    spans = spans.take(np.lexsort((spans["text_hash"], spans["doc_id"])))
    doc_offsets = run_offsets(spans["doc_id"], spans["text_hash"])
    base_offsets = np.repeat(doc_offsets[:-1] << 32, np.diff(doc_offsets))
    starts, ends = _merge_intervals(
        base_offsets + spans["start"], base_offsets + spans["end"]
    )
    rows = starts >> 32
    return (
        spans["doc_id"][rows],
        spans["text_hash"][rows],
        starts.astype(np.int32),
        ends.astype(np.int32),
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> Columns:
    data, offsets = flat_bytes(texts)
    base_offsets = np.repeat(
        np.arange(len(texts)) << 32,
        pc.list_value_length(bounds).fill_null(0).to_numpy(),
    )
    packed_bounds = bounds.flatten().to_numpy()
    starts, ends = _merge_intervals(
        base_offsets + (packed_bounds >> 32),
        base_offsets + (packed_bounds & 0xFFFFFFFF),
    )
    rows = starts >> 32
    starts = offsets[rows] + (starts & 0xFFFFFFFF)
    ends = offsets[rows] + (ends & 0xFFFFFFFF)
    kept_bytes, n_removed = _remove_byte_ranges(data, offsets, rows, starts, ends)

    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    while is_continuation_byte[starts].any() or is_continuation_byte[ends].any():
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    kept_text, _ = _remove_byte_ranges(data, offsets, rows, starts, ends)
    return (
        np.diff(offsets),
        n_removed,
        np.bincount(rows, minlength=len(texts)),
        kept_bytes,
        kept_text,
    )


def _remove_byte_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Remove sorted, disjoint ranges from ``data``. Return each text's remaining bytes and removed byte count."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(rows, ends - starts, len(offsets) - 1).astype(np.int64)
    return (
        to_binary_array(
            data[keep_mask], lengths_to_offsets(np.diff(offsets) - n_removed)
        ),
        n_removed,
    )
