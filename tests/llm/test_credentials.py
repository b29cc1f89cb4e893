"""Test strong credential matches against reference regexes, and weak match linking. All credentials are fake."""

import hashlib
import random
import re

from tests.llm.corpora import (
    documents,
    shared_dir,
    read_shared_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, final_plan, rows
from tillhouse.llm import credentials, jobs
from tillhouse.llm.credentials import find_secrets
from tillhouse.scratch import stage

ACCESS = "AKIA" + "MADEUP0" * 2
OPAQUE = "MadeUpForTest0123456789MadeUpForTest0123"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_all_strong_matches_and_none_for_clean_documents(spark):
    expected = []
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [kind for kind, _, _ in spans].count(kind) for kind in REFERENCE_PATTERNS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(jobs.secret_spans(spark, shared_dir()), expected)


def test_strong_matches_in_edge_case_and_very_long_texts(spark, many_partitions):
    rng = random.Random(0)
    fragments = [
        *"=: '\"\n😀",
        "token",
        "API_KEY",
        "ſecret=",
        "Passwd = ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "xyz",
    ]
    docs = with_edge_case_rows(
        "".join(rng.choices(fragments, k=size)) for size in [60] * 400 + [200_000]
    )
    actual = rows(
        find_secrets(
            documents(spark, docs).selectExpr("*", "1 AS row", "2 AS hex", "3 AS spans")
        )
    )
    strong_spans = [
        (
            doc_id,
            [
                (*span.values(),)[:3]
                for span in spans
                if span["kind"] in REFERENCE_PATTERNS
            ],
        )
        for doc_id, spans in actual
    ]
    assert_same_rows(
        strong_spans, [(doc_id, reference_spans(text)) for doc_id, text in docs]
    )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        "pwd=hunter2": [],
        "user=alice host=db.example.org": [],
        f"pwd=hunter2 {OPAQUE}": [],
        "user=alice pwd=hunter2 host=db.example.org": [
            "login+",
            "weak_password+",
            "host+",
        ],
        "user=alice\n\npwd=hunter2": [],
        "[one]\nuser=alice\n[two]\npwd=hunter2\nserver: db.example.org": [
            "weak_password+",
            "host+",
        ],
        f"user=alice{' ' * 200}pwd=hunter2": ["login+", "weak_password+"],
        f"user=alice{' ' * 201}pwd=hunter2": ["login+", "weak_password+"],
        f"{' ' * 390}{ACCESS} and {OPAQUE}": ["access+", "opaque_key+"],
        f"{ACCESS}\r\n\r\n{OPAQUE}": ["access"],
        "password=longenoughtocount login: alice": ["assign+", "login+"],
        "postgres://alice:hunter2@db.example.org:5432/shop": ["url+", "url_password+"],
        "see https://example.org/page": [],
    }
    spans_by_id = dict(rows(find_secrets(documents(spark, enumerate(cases)))))
    actual = {
        text: [span["kind"] + "+" * span["linked"] for span in spans_by_id[doc_id]]
        for doc_id, text in enumerate(cases)
    }
    assert actual == cases


def test_matches_are_linked_within_long_section_but_not_across_sections(spark):
    # These config values are fake.
    comments = "# a remark on the next setting\n" * 2000
    cases = [
        (
            f"[db]\nhost=db.example.org\n{comments}pwd=hunter2",
            ["host+", "weak_password+"],
        ),
        (f"{OPAQUE}\n{comments}{ACCESS}", ["opaque_key+", "access+"]),
        (f"login: alice\n{comments}password=longenoughtocount", ["login+", "assign+"]),
        (f"[db]\nuser=alice\n{comments}[mail]\npwd=hunter2", []),
        ("user=alice\n" * 5000 + "pwd=hunter2", ["login+"] * 5000 + ["weak_password+"]),
    ]
    spans_by_id = dict(
        rows(find_secrets(documents(spark, enumerate(text for text, _ in cases))))
    )
    for doc_id, (_, expected) in enumerate(cases):
        assert [
            span["kind"] + "+" * span["linked"] for span in spans_by_id[doc_id]
        ] == expected


def test_plans_have_no_python_udfs_or_keyless_joins(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        credentials, "stage", lambda df: plans.append(final_plan(df)) or stage(df)
    )
    plans.append(
        final_plan(find_secrets(documents(spark, [(1, f"{ACCESS} {OPAQUE}")])))
    )
    assert len(plans) == 3 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
