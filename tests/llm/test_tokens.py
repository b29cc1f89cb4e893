"""Test encoding, decoding and packing against reference tokenizers run on unsplit texts."""

import base64
import hashlib
import itertools
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    shared_dir,
    read_shared_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows
from tillhouse.llm import jobs
from tillhouse.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    split_at_safe_boundaries,
    tokenizer_file,
)
from tillhouse.llm.hilbert import hilbert_keys
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.word_tokenizer import WordTokenizer, word_tokenizer
from tillhouse.operators.frames import create_small_dataframe

RANKS = tokenizer_file(jobs.MULTILINGUAL_RANKS)
DEFINITION = tokenizer_file(jobs.PACKING_TOKENIZER)
TRICKY_TEXTS = st.text("asl1é漢'.,—  \n\t\x1c\x85\xa0   　", max_size=40)


@pytest.fixture(scope="module")
def encoding():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(DEFINITION))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=500, deadline=None, database=None)
@given(TRICKY_TEXTS, st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, length):
    matches = [
        match
        for part in split_at_safe_boundaries(text, length)
        for match in regex.findall(SPLIT_PATTERN, part)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_round_trip_job_matches_tiktoken(spark, encoding):
    expected = []
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_round_trip(spark, shared_dir()), expected)


def test_chunked_encoding_round_trips_edge_case_and_long_texts(spark, encoding):
    repetitive_texts = ["a" * 9000, "a," * 9000, "x" + " " * 9000 + "y" + "\n" * 900]
    docs = with_edge_case_rows(
        [random_text(random.Random(0), 50_000), *repetitive_texts]
    )
    bpe = ByteBpe(RANKS.read_bytes(), part_length=100)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, docs).selectExpr("*", "1 AS ids", "2 AS _computed"))
    )
    expected = [
        (key, 2, pack_ids(encoding.encode_ordinary(text or "")), (text or "").encode())
        for key, text in docs
    ]
    assert_same_rows(decoded_df.drop("text"), expected)


def test_round_trip_preserves_whitespace_too_long_for_split_pattern(spark):
    text = "start" + " " * 1_500_000 + "end" + "\n" * 1_500_000
    assert (
        ByteBpe.load(RANKS).round_trip(documents(spark, [(1, text)])).first().decoded
        == text.encode()
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, encoding):
    partial_utf8_ids = pack_ids([encoding.encode_single_token(b"\xf0")])
    df = create_small_dataframe(
        spark,
        enumerate([partial_utf8_ids, None, pack_ids([999_999]), b"\x01"]),
        "row int, ids binary",
    )
    assert_same_rows(
        ByteBpe.load(RANKS).decode(df).drop("ids"),
        enumerate([b"\xf0", b"", None, None]),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    ids, offsets = word_tokenizer(DEFINITION.read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Hello  World", "", EDGE_CASE_TEXTS[5]]
    ids, _ = WordTokenizer(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.tolist() == [token for encoding in expected for token in encoding.ids]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_includes_each_token_once_without_gaps(spark, many_partitions, ids_of):
    docs = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_shared_rows("documents", "doc_id", "text")
    }
    position, packed_counts = 0, Counter()
    pieces = sorted(
        rows(jobs.packed_pieces(spark, shared_dir())), key=lambda piece: piece[-2:]
    )
    for doc_id, start, length, checksum, doc_tokens, *location in pieces:
        assert (start, doc_tokens, tuple(location)) == (
            packed_counts[doc_id],
            len(docs[doc_id]),
            divmod(position, 1024),
        )
        assert 0 < length <= 1024 - location[1] and checksum == zlib.crc32(
            pack_ids(docs[doc_id][start : start + length])
        )
        position, packed_counts[doc_id] = position + length, start + length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in docs.items()}


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(
    spark, ids_of
):
    rng = random.Random(1)
    docs = with_edge_case_rows(
        random_text(rng, num_words) for num_words in (10, 30, 3000, 7)
    )
    df = documents(spark, docs).selectExpr("*", "0 AS ids", "0 AS row", "0 AS end")
    pieces_df = pack_documents(df, DEFINITION, sequence_length=64, end_id=50256)
    assert_same_rows(
        pieces_df,
        pack_documents(df.coalesce(1), DEFINITION, sequence_length=64, end_id=50256),
    )

    sequences = sorted(rows(assemble_sequences(pieces_df, 64, pad_id=7)))
    assert all(len(ids) == 256 and offsets[0] == 0 for _, _, offsets, ids in sequences)
    *encoded_docs, padding = b"".join(sequence[-1] for sequence in sequences).split(
        pack_ids([50256])
    )
    assert sorted(encoded_docs) == sorted(pack_ids(ids_of(text)) for _, text in docs)
    assert padding == pack_ids([7] * (64 - sequences[-1][1]))


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(2)
    topics = [random_text(rng, 12).split() for _ in range(5)]
    docs = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 5], k=150)))
        for doc_id in range(300)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in (
        pack_documents(documents(spark, docs), DEFINITION, sequence_length=2048)
        .drop("ids")
        .collect()
    ):
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 5)
    assert np.mean([len(topic_ids) for topic_ids in topics_by_sequence.values()]) < 1.6
