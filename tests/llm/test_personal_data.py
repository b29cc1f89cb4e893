"""Test PII patterns and CRF inference against brute-force references, and entity tagging. All PII is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, shared_dir, read_shared_rows
from tests.support import assert_same_rows, rows
from tillhouse.llm import jobs
from tillhouse.llm.mention_examples import generate_synthetic_examples
from tillhouse.llm.mentions import Edge
from tillhouse.llm.personal_data import (
    PATTERN_KINDS,
    EntityTagger,
    default_tagger,
    find_personal_data,
    pattern_spans,
    redact_personal_data,
)
from tillhouse.llm.skip_chain import Graph, SkipChainCrf
from tillhouse.operators.frames import create_small_dataframe


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        doubled = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if rules[kind][1](match[0])
    ]


def extract_tagged_text(text, tagger=None):
    return [
        text[start:end]
        for _, start, end in (tagger or default_tagger()).tag(
            [text], [pattern_spans(text)]
        )[0]
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (0é", "a@b.c", "1.2.", "0255", "256", "4242", "4242 4242"]
        ),
        max_size=14,
    )
)
def test_pattern_spans_match_reference(fragments):
    assert list(pattern_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


def test_job_reports_all_pattern_matches_and_none_for_clean_documents(spark):
    expected = []
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([kind for kind, _, _ in spans].count(kind) for kind in PATTERN_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(jobs.personal_data_spans(spark, shared_dir()), expected)


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([[0, 1, 1], [1, 2, 3]], 1e-3), ([[0, 1, 2, 3], [1, 2, 3, 0]], 0.02)],
)
def test_marginals_are_exact_on_tree_and_approximate_on_cycle(edges, tolerance):
    model = SkipChainCrf(
        np.random.default_rng(0).normal(size=(3, 4)), np.array([0.9, -0.5])
    )
    graph = Graph(
        np.arange(4)[None],
        np.ones((1, 4)),
        np.array(edges),
        np.arange(len(edges[0])) % 2,
    )
    labellings = np.array(list(itertools.product(range(3), repeat=4)))
    same_label = labellings[:, edges[0]] == labellings[:, edges[1]]
    potentials = np.exp(
        model.weights[labellings, np.arange(4)].sum(axis=1)
        + same_label @ model.couplings[graph.edge_kinds]
    )
    marginals, agreement = model.infer(graph)
    expected = (
        np.array([potentials @ (labellings == label) for label in range(3)])
        / potentials.sum()
    )
    assert marginals == pytest.approx(expected, abs=tolerance)
    assert agreement == pytest.approx(
        potentials @ same_label / potentials.sum(), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    filler = "The river runs past Springfield and on to Shelbyville. " * 300
    text = f"Muller called. {filler}We asked Dr. Ada Müller about it. {filler}Then MÜLLER left, and so did Ada."
    assert extract_tagged_text(text) == ["Muller", "Ada Müller", "MÜLLER", "Ada"]

    model = default_tagger().model
    linear_chain = SkipChainCrf(
        model.weights,
        np.where(np.arange(len(Edge)) < Edge.REPEATED, model.couplings, 0),
    )
    assert extract_tagged_text(text, EntityTagger(linear_chain)) == ["Ada Müller"]


@pytest.mark.parametrize(
    ("text", "entities"),
    [
        (
            "Pay 2500 to account no. 77-123456 by 2031; quote 77123456.",
            ["77-123456", "77123456"],
        ),
        ("My name is Quill. " + "I saw Quill there. " * 200, ["Quill"] * 201),
        (
            "Write to ada.quill@example.org, since Quill is away in Oslo.",
            ["ada", "quill", "Quill"],
        ),
        ("Dear Mrs O'Hara, The Times is in London. NASA has 17000 staff.", ["O'Hara"]),
        (
            "Ring +1 (202) 555-0143, or 5550143 from inside, but not 555-0199.",
            ["555-0143", "5550143"],
        ),
        ("Card 4242 4242 4242 4242 was charged 4242 dollars.", []),
        (
            "Contact Support about Quill. Kind regards,\nAda Quill",
            ["Quill", "Ada Quill"],
        ),
        ("Hello, Mr Quill! Please contact Dr Okafor.", ["Quill", "Okafor"]),
        ("It has no name. Paris is Paris, and page number 1234 is torn.", []),
    ],
)
def test_tags_expected_entities(text, entities):
    assert extract_tagged_text(text) == entities


def test_labels_do_not_propagate_across_documents():
    assert default_tagger().tag(["Hello Quill, said the Dr", "Quill wrote.", ""]) == [
        [("name", 6, 11)],
        [],
        [],
    ]


def test_fitted_tagger_is_accurate_on_held_out_examples(spark):
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    tagger = EntityTagger.fit(
        create_small_dataframe(
            spark, [*generate_synthetic_examples(300, seed=1), (None, None)], schema
        ),
        250,
    )
    texts, gold_spans = zip(*generate_synthetic_examples(200, seed=2))

    def get_tagged_positions(spans_per_text):
        spans = (
            (row, *span) for row, spans in enumerate(spans_per_text) for span in spans
        )
        positions = (
            (row, kind, offset)
            for row, kind, start, end in spans
            for offset in range(start, end)
        )
        return {
            (row, kind, offset)
            for row, kind, offset in positions
            if texts[row][offset].isalnum()
        }

    predicted = get_tagged_positions(tagger.tag(list(texts), map(pattern_spans, texts)))
    expected = get_tagged_positions(gold_spans)
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_handles_edge_case_rows_and_very_long_tokens(spark):
    long_text = "😀" + "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 x@y.zz"
    docs = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS] + [(1, long_text)] * 2
    ).selectExpr("*", "1 AS spans")
    email_spans = [
        {"kind": "email", "start": len(long_text) - 6, "end": len(long_text)}
    ]
    assert_same_rows(
        find_personal_data(docs).drop("text"),
        [(None, [])] * len(EDGE_CASE_TEXTS) + [(1, email_spans)] * 2,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "Mr. Quill (ada.quill@example.org, 10.0.0.1) on +4242 4242 4242.",
        "Nothing here.",
        None,
        "",
    ]
    redacted = dict(rows(redact_personal_data(documents(spark, enumerate(texts)))))
    assert redacted == dict(
        enumerate(["Mr. [NAME] ([EMAIL], [IP]) on [PHONE].", *texts[1:]])
    )
