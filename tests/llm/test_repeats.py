"""Test repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    shared_dir,
    read_shared_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.repeats import remove_spans, remove_repeats, find_repeated_spans
from tillhouse.llm.suffix_index import SuffixIndex
from tillhouse.operators.frames import union_all

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def brute_force(docs, min_length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(text) - min_length + 1):
            min_id_by_window.setdefault(text[start : start + min_length], doc_id)
    expected = []
    for doc_id, text in encoded_docs:
        removed_mask = np.zeros(len(text), bool)
        for start in range(0 if doc_id is None else len(text) - min_length + 1):
            if min_id_by_window[text[start : start + min_length]] < doc_id:
                removed_mask[start : start + min_length] = True
        num_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (doc_id, len(text), int(removed_mask.sum()), num_spans, kept_bytes)
        )
    return expected


def make_overlapping_texts(seed, num_texts):
    """Generate texts that mix variable-length substrings of a shared text with random words."""
    rng = random.Random(seed)
    shared_text = random_text(rng, 150, "ab\x00é漢")

    def sample_passage():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randint(10, 70)] + random_text(
            rng, rng.randint(0, 3)
        )

    return [
        "".join(sample_passage() for _ in range(rng.randint(1, 6)))
        for _ in range(num_texts)
    ]


def test_job_matches_brute_force(spark):
    expected = brute_force(read_shared_rows("documents", "doc_id", "text"))
    digests = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected
    ]
    assert_same_rows(jobs.repeated_passages(spark, shared_dir()), digests)


@pytest.mark.parametrize(("length", "batches"), [(50, 5), (17, 1), (64, 2)])
def test_handles_overlapping_passages_and_edge_case_rows(
    spark, many_partitions, length, batches
):
    long_text = random_text(random.Random(0), 30_000)
    periodic = ["a" * 49, "a" * 50, "a" * 51, "a" * 5000, "ab" * 300, "ba" * 40]
    docs = with_edge_case_rows(
        [
            *make_overlapping_texts(length, 150),
            *periodic,
            long_text,
            long_text[70_000:140_000],
        ]
    )
    actual = remove_repeats(documents(spark, docs), length, batches)
    assert_same_rows(actual.select(*RESULT_COLUMNS), brute_force(docs, length))


def test_handles_boilerplate_in_every_document_with_varying_context(spark):
    rng = random.Random(1)
    boilerplate = " this made-up notice is in all documents "
    docs = [
        (doc_id, random_text(rng, 4, "ab") + boilerplate + random_text(rng, 4, "ab"))
        for doc_id in range(3000)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, docs)).select(*RESULT_COLUMNS),
        brute_force(docs),
    )


def test_handles_skew_from_duplicate_rows_and_duplicate_texts(spark):
    texts = make_overlapping_texts(3, 1500)
    docs = [
        *enumerate(texts),
        *[(700, texts[900])] * 1500,
        *((doc_id, texts[900]) for doc_id in range(2000, 3500)),
    ]
    assert_same_rows(
        remove_repeats(documents(spark, docs)).select(*RESULT_COLUMNS),
        brute_force(docs),
    )


def test_preserves_extra_columns_and_drops_partial_utf8_characters(spark):
    passage = "0123456789" * 3 + "abcdefghijklmnopqrstuvwxyz"
    df = documents(spark, [(1, f"é{passage}é"), (2, f"x©{passage}èy")]).selectExpr(
        "*", "1 AS kept", "2 AS `a.b`"
    )
    first, second = (
        remove_repeats(df.selectExpr("*", "3 AS row", "4 AS bounds"))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.kept_text, first["a.b"], first.row, first.bounds) == (
        f"é{passage}é",
        2,
        3,
        4,
    )
    assert (second.kept, second.kept_text) == (b"x\xc2\xa8y", "xy")


def test_index_merges_equal_sized_levels_and_resumes_after_reload(spark, tmp_path):
    docs = list(enumerate(make_overlapping_texts(2, 60)))
    random.Random(2).shuffle(docs)
    index, matches, level_sizes = SuffixIndex(spark, shards=3), [], []
    for batch_id in range(6):
        matches.append(index.add(documents(spark, docs[batch_id::6])))
        level_sizes.append([level.batches for level in index.levels])
        if batch_id == 2:
            index.save(str(tmp_path / "an index"))
            index = SuffixIndex.load(spark, str(tmp_path / "an index"))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    assert len(list(tmp_path.glob("an index/level-*"))) == 2
    df = documents(spark, docs)
    assert_same_rows(
        remove_spans(df, find_repeated_spans(df, union_all(matches), 3)).select(
            *RESULT_COLUMNS
        ),
        brute_force(docs),
    )
