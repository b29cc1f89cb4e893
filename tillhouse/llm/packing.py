"""Pack documents into training sequences so that similar documents share a sequence.

Each document's token frequencies are hashed to a low-dimensional embedding. The Hilbert curve preserves locality,
so documents are range-sorted by Hilbert key, concatenated, and split into sequences.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
    slices_by_size,
)
from tillhouse.llm.bpe import ID_TYPE
from tillhouse.llm.hilbert import hilbert_keys
from tillhouse.llm.tasks import Columns, map_batches, sanitize_text, with_computed
from tillhouse.llm.word_tokenizer import word_tokenizer
from tillhouse.operators.ordered import Ordered, running_sum
from tillhouse.scratch import stage

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TEXT_BYTES_PER_BATCH = 6 << 20
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 4,
) -> DataFrame:
    """Split documents into pieces that completely fill every sequence except the last.

    Each ``text`` is tokenized with a local ``tokenizers`` file and terminated with ``end_id``, so a null or empty
    text yields only that id. Every row is packed, even with a null or duplicate ``doc_id``, and other columns are
    ignored. Documents with the same Hilbert key are ordered by ``doc_id``. Empty input yields no pieces.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``
    from 0, ``offset`` in the sequence, and the ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = word_tokenizer(definition)
    if not 0 <= end_id < tokenizer.vocabulary_size:
        raise ValueError(f"the vocabulary has no id {end_id}")
    tokenized_df = with_computed(
        docs.select(col("doc_id").cast("long"), "text"),
        sanitize_text(),
        partial(_tokenize, definition=definition, end_id=end_id, dimensions=dimensions),
        "curve_key long, doc_tokens long, ids binary",
        _TEXT_BYTES_PER_BATCH,
    )
    staged_df = stage(
        tokenized_df.drop("text").withColumns(
            {"crc": crc32("ids"), "row": monotonically_increasing_id()}
        )
    )

    # Sort and sum only keys and lengths, so the token ids are shuffled just once, in the join with their offsets.
    window = Ordered.of(
        staged_df.drop("ids"), keys=[], order=["curve_key", "doc_id", "crc", "row"]
    )
    offsets_df = window.with_columns(end=running_sum("doc_tokens")).rows.select(
        "row", "end"
    )
    joined_df = staged_df.join(offsets_df.hint("shuffle_hash"), "row").select(
        "doc_id", "doc_tokens", "end", "ids"
    )
    return map_batches(
        joined_df,
        partial(
            _split_into_pieces,
            id_type=tokenizer.id_type,
            sequence_length=sequence_length,
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id`` into padded ``ids``, with ``n_tokens`` and the pieces' ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenize(
    texts: pa.Array, definition: str, end_id: int, dimensions: int
) -> Columns:
    tokenizer = word_tokenizer(definition)
    text_ids, text_offsets = tokenizer.encode(texts)
    ids = np.insert(text_ids, text_offsets[1:], end_id)
    offsets = text_offsets + np.arange(len(text_offsets))
    lengths = np.diff(offsets)

    # Each bit of a token's hash is its coordinate on one axis. A document's embedding is the mean over its tokens.
    hashes = splitmix64(np.arange(tokenizer.vocabulary_size))
    coords_by_axis = (
        ((hashes >> axis) & 1).astype(np.uint8).take(ids) for axis in range(dimensions)
    )
    embeddings = np.column_stack(
        [segment_sums(coords, offsets, np.int64) / lengths for coords in coords_by_axis]
    )
    bits = min(63 // dimensions, 31)
    return (
        hilbert_keys((embeddings * (2**bits - 1)).astype(np.int64), bits),
        lengths,
        to_binary_array(ids, offsets),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, sequence_length: int
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slices_by_size(batch["doc_tokens"].to_numpy(), _TOKENS_PER_BATCH):
            docs = batch[chunk]
            doc_tokens = docs["doc_tokens"].to_numpy()
            doc_ends = docs["end"].to_numpy()
            doc_starts = doc_ends - doc_tokens
            piece_counts = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            rows = np.repeat(np.arange(len(docs)), piece_counts)
            sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
            global_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
            lengths = (
                np.minimum(doc_ends[rows], (sequence_ids + 1) * sequence_length)
                - global_starts
            )
            ids = to_binary_array(
                flat_bytes(docs["ids"])[0].view(id_type).astype(ID_TYPE),
                lengths_to_offsets(lengths),
            )
            starts = global_starts - doc_starts[rows]
            offsets = global_starts % sequence_length
            yield docs["doc_id"].take(rows), starts, lengths, doc_tokens[
                rows
            ], sequence_ids, offsets, ids
