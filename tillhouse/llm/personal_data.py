"""Detect and redact personal data (PII).

Regex patterns detect email and IP addresses, card numbers and phone numbers. A skip-chain conditional random field
adds names and other personal numbers: the label of one informative mention, such as "Dr. Okafor" or part of a
matched phone number, propagates to every other mention in the document.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, xxhash64

from tillhouse.llm.mention_examples import Example, Span, generate_synthetic_examples
from tillhouse.llm.mentions import FEATURE_COUNT, Edge, Mentions
from tillhouse.llm.skip_chain import SkipChainCrf
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "number")
_KINDS = PATTERN_KINDS + TAGGED_KINDS

# The domain is optional only so that a run of characters without one is consumed once, not rescanned at each offset.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


@dataclass(frozen=True)
class EntityTagger:
    """Tags entities of the ``TAGGED_KINDS``. Model label 0 means no entity."""

    model: SkipChainCrf

    @classmethod
    def fit(cls, annotated_df: DataFrame, max_documents: int = 2000) -> Self:
        """Train on ``text`` and ``spans`` columns with the schema returned by ``find_personal_data``.

        At most ``max_documents`` are used, sampled by a hash of their text.
        """
        examples_df = annotated_df.select(sanitize_text().alias("text"), "spans")
        sample = examples_df.orderBy(xxhash64("text")).limit(max_documents).collect()
        return cls.from_examples([(text, spans or []) for text, spans in sample])

    @classmethod
    def from_examples(cls, examples: Sequence[Example]) -> Self:
        """Train on texts and their (kind, start, end) entity spans."""
        texts = [text for text, _ in examples]
        mentions = _extract_mentions(texts, map(pattern_spans, texts))
        labels = np.zeros(len(mentions.row), np.int64)
        for row, (_, spans) in enumerate(examples):
            row_nodes = slice(*np.searchsorted(mentions.row, [row, row + 1]))
            for kind, start, end in spans:
                if kind in TAGGED_KINDS:
                    in_span = (mentions.start[row_nodes] >= start) & (
                        mentions.end[row_nodes] <= end
                    )
                    labels[row_nodes][in_span] = TAGGED_KINDS.index(kind) + 1
        return cls(
            SkipChainCrf.fit(
                mentions.graph,
                labels,
                (len(TAGGED_KINDS) + 1, FEATURE_COUNT, len(Edge)),
            )
        )

    def tag(
        self, texts: list[str], matches: Iterable[Iterable[Span]] = ()
    ) -> list[list[Span]]:
        """Return each text's entities (runs of nodes with the same predicted label), given its pattern ``matches``."""
        mentions = _extract_mentions(texts, matches)
        labels = self.model.infer(mentions.graph)[0].argmax(axis=0)
        continues_entity = mentions.continues & (labels == np.roll(labels, 1))
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~np.roll(continues_entity, shift))
            for shift in (0, -1)
        )
        spans = [[] for _ in texts]
        for first, last in zip(first_nodes, last_nodes):
            kind = TAGGED_KINDS[labels[first] - 1]
            spans[mentions.row[first]].append(
                (kind, int(mentions.start[first]), int(mentions.end[last]))
            )
        return spans


@cache
def default_tagger() -> EntityTagger:
    """Return a tagger trained on synthetic examples."""
    return EntityTagger.from_examples(generate_synthetic_examples())


def find_personal_data(
    docs: DataFrame, tagger: EntityTagger | None = None
) -> DataFrame:
    """Add a ``spans`` column locating personal data in each full ``text``, replacing any column of that name.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then by
    kind in ``_KINDS`` order. Spans from different patterns may overlap, but tagged spans never overlap another span.
    Each row is processed independently, regardless of its other columns. A null or empty text has no spans.
    """
    tagger = tagger or default_tagger()
    schema = "spans array<struct<kind string, start long, end long>>"
    return with_computed(
        docs,
        sanitize_text(),
        lambda texts: [_find_all_spans(texts.to_pylist(), tagger)],
        schema,
    )


def redact_personal_data(
    docs: DataFrame, tagger: EntityTagger | None = None
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans collapse into one placeholder with the first span's kind. Null texts stay null.
    """
    tagger = tagger or default_tagger()

    def redact_batch(text_array: pa.Array, is_null: pa.Array) -> Columns:
        texts = text_array.to_pylist()
        redacted = list(map(_redact_spans, texts, _find_all_spans(texts, tagger)))
        return [
            pa.array(redacted, pa.string(), mask=is_null.to_numpy(zero_copy_only=False))
        ]

    return with_computed(
        docs, sanitize_text(), redact_batch, "text string", more=[isnull("text")]
    )


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each pattern, skipping those that fail its validation."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if _DIGIT.search(text):
        yield from (
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_valid_octet, match.groups()))
        )
        yield from (
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        )
        yield from (
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        )


def _extract_digits(text: str) -> list[int]:
    return list(map(int, _DIGIT.findall(text)))


def _is_valid_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span[1], _KINDS.index(span[0])


def _extract_mentions(texts: list[str], matches: Iterable[Iterable[Span]]) -> Mentions:
    row_spans = ((row, *span) for row, spans in enumerate(matches) for span in spans)
    return Mentions.of(
        texts,
        (
            (row, start, end)
            for row, kind, start, end in row_spans
            if kind in ("card", "phone")
        ),
    )


def _find_all_spans(texts: list[str], tagger: EntityTagger) -> list[list[Span]]:
    matches = [list(pattern_spans(text)) for text in texts]
    return list(map(_merged, matches, tagger.tag(texts, matches)))


def _merged(matches: list[Span], tagged: list[Span]) -> list[Span]:
    sorted_matches = sorted(matches, key=_span_sort_key)
    starts = [start for _, start, _ in sorted_matches]
    max_ends = list(accumulate((end for _, _, end in sorted_matches), max, initial=0))
    non_overlapping = [
        (kind, start, end)
        for kind, start, end in tagged
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(sorted_matches + non_overlapping, key=_span_sort_key)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
