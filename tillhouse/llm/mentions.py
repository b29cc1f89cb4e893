"""Extract candidate name and personal number tokens from texts as the graph of a skip-chain model.

Nodes are capitalized words and longer numbers. All other tokens are assumed to be outside any entity and only
provide context. Chain edges connect adjacent nodes. Skip edges connect each node to its first occurrence in the
document, at any distance, ignoring case, accents and hyphens.
"""

import math
import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from typing import Self

import numpy as np

from tillhouse.llm.arrays import (
    code_points,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from tillhouse.llm.skip_chain import Graph

Character = IntEnum("Character", "OTHER LOWER UPPER DIGIT", start=0)
Shape = IntEnum(
    "Shape", "CAPITALIZED CAPITALS INITIAL NUMBER MAILBOX VERIFIED_NUMBER", start=0
)
Gap = IntEnum("Gap", "OTHER SPACE APOSTROPHE STOP COLON COMMA", start=0)
Cue = IntEnum(
    "Cue", "NONE TITLE GREETING FAREWELL ROLE NAME ACCOUNT NUMBER COPULA", start=0
)
Edge = IntEnum("Edge", "WORDS AFTER_OPENING CAPITALS NUMBERS REPEATED SIMILAR", start=0)

# Words that typically precede a name or an account number, in English, German, French and Spanish.
CUE_WORDS = {
    Cue.TITLE: "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra".split(),
    Cue.GREETING: "dear hello hallo liebe lieber bonjour chère estimado estimada".split(),
    Cue.FAREWELL: "regards sincerely faithfully grüße grüßen cordialement saludos atentamente".split(),
    Cue.ROLE: "patient customer contact author attn kunde ansprechpartner auteur paciente".split(),
    Cue.NAME: "name surname firstname lastname vorname nachname nom prénom nombre apellido".split(),
    Cue.ACCOUNT: "account passport iban ssn konto reisepass compte passeport cuenta pasaporte".split(),
    Cue.NUMBER: "number no nr id nummer numéro".split(),
    Cue.COPULA: "is ist est es".split(),
}

# Separators allowed between two related tokens.
_GAPS = {
    " ": Gap.SPACE,
    "'": Gap.APOSTROPHE,
    "’": Gap.APOSTROPHE,
    ". ": Gap.STOP,
    ":": Gap.COLON,
    ": ": Gap.COLON,
    " #": Gap.COLON,
    ", ": Gap.COMMA,
    ",\n": Gap.COMMA,
}

# Each node has two features: its shape crossed with the preceding gap and two cues, and its shape alone.
_CUE_FEATURES = (len(Shape), len(Gap), len(Cue), len(Cue))
FEATURE_COUNT = len(Shape) + math.prod(_CUE_FEATURES)

_MIN_DIGITS = 4
# Shorter digit groups from a card or phone number can easily recur as a year or an amount.
_MIN_DISTINCTIVE_DIGITS = 7


@dataclass(frozen=True)
class Mentions:
    """Candidate nodes: each one's ``row``, ``start`` and ``end``, and whether it ``continues`` the previous node."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    continues: np.ndarray
    graph: Graph

    @classmethod
    def of(
        cls, texts: list[str], verified_spans: Iterable[tuple[int, int, int]] = ()
    ) -> Self:
        """Extract nodes from full texts. ``verified_spans`` holds the (row, start, end) of known personal numbers."""
        tokens = _Tokens(texts)
        nodes, shapes = tokens.candidates(verified_spans)
        token_hashes = tokens.forms(nodes)
        is_not_cue = _lookup_cues(token_hashes) == Cue.NONE
        nodes = nodes[is_not_cue]
        shapes = shapes[is_not_cue]
        token_hashes = token_hashes[is_not_cue]
        rows = tokens.rows(nodes)
        gaps = tokens.gaps_before(nodes)
        near_cues, far_cues = tokens.cues_before(nodes)

        continues, chain_kinds = _link_adjacent_nodes(nodes, shapes, gaps, near_cues)
        first_mentions, mention_counts = _first_mentions(rows, token_hashes)
        chain_nodes = np.flatnonzero(continues)
        skip_nodes = np.flatnonzero(first_mentions != np.arange(len(nodes)))
        skip_kinds = np.where(
            shapes[skip_nodes] == shapes[first_mentions[skip_nodes]],
            Edge.REPEATED,
            Edge.SIMILAR,
        )

        needs_cue = ~np.isin(shapes, [Shape.MAILBOX, Shape.VERIFIED_NUMBER])
        cue_features = len(Shape) + np.ravel_multi_index(
            (shapes, *np.array([gaps, near_cues, far_cues]) * needs_cue), _CUE_FEATURES
        )
        # A phrase's words and repeats share one prior, so one informative mention outweighs any uninformative ones.
        phrase_ids = np.cumsum(~continues)
        nodes_per_prior = mention_counts * np.bincount(phrase_ids)[phrase_ids]
        feature_values = np.array(
            [(near_cues != Cue.NONE) | ~needs_cue, 1 / nodes_per_prior]
        )
        edges = np.hstack(
            [[chain_nodes - 1, chain_nodes], [first_mentions[skip_nodes], skip_nodes]]
        )
        graph = Graph(
            np.array([cue_features, shapes]),
            feature_values,
            edges,
            np.append(chain_kinds[chain_nodes], skip_kinds),
        )
        text_starts = tokens.text_offsets[rows]
        return cls(
            rows,
            tokens.starts[nodes] - text_starts,
            tokens.ends[nodes] - text_starts,
            continues,
            graph,
        )


class _Tokens:
    """Tokens (runs of letters, digits and inner hyphens) of a batch of texts concatenated into one string."""

    def __init__(self, texts: list[str]) -> None:
        # Put two newlines before each text and after the last, so no recognized gap crosses a text boundary.
        self.points = code_points("\n\n".join(["", *texts, ""]))
        self.text_offsets = lengths_to_offsets([len(text) + 2 for text in texts]) + 2
        self.classes = _character_classes().take(self.points)
        in_token = self.classes != Character.OTHER.value
        hyphens = np.flatnonzero(self.points == ord("-"))
        in_token[hyphens] = in_token[hyphens - 1] & in_token[hyphens + 1]
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

    def candidates(
        self, verified_spans: Iterable[tuple[int, int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token indices and shapes of candidate nodes, before cue words are filtered out."""
        lengths = self.ends - self.starts
        first_class = self.classes[self.starts]
        next_char = self.points[self.ends]
        digit_positions = np.flatnonzero(self.classes == Character.DIGIT.value)
        digit_counts = np.bincount(
            np.searchsorted(self.ends, digit_positions, "right"), minlength=len(lengths)
        )
        is_word = (digit_counts == 0) & (lengths > 1)
        is_surname = (
            is_word
            & (next_char == ord("@"))
            & np.roll(is_word & (next_char == ord(".")), 1)
        )
        is_surname &= self.starts == np.roll(self.ends, 1) + 1
        in_mailbox = is_surname | np.roll(is_surname, -1)
        is_number = digit_counts >= _MIN_DIGITS
        is_verified = np.zeros(len(lengths), bool)
        for row, start, end in verified_spans:
            is_verified[
                slice(
                    *np.searchsorted(
                        self.starts, self.text_offsets[row] + np.array([start, end])
                    )
                )
            ] = True
        nodes = np.flatnonzero(
            in_mailbox
            | is_number
            | (first_class == Character.UPPER.value) & (digit_counts == 0)
        )
        shape_masks = {
            Shape.MAILBOX: in_mailbox[nodes],
            Shape.VERIFIED_NUMBER: is_verified[nodes]
            & (digit_counts[nodes] >= _MIN_DISTINCTIVE_DIGITS),
            Shape.NUMBER: is_number[nodes],
            Shape.INITIAL: lengths[nodes] == 1,
            Shape.CAPITALS: self.classes[self.ends[nodes] - 1] == Character.UPPER,
        }
        return nodes, np.select(
            list(shape_masks.values()), list(shape_masks), Shape.CAPITALIZED
        )

    def rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.searchsorted(self.text_offsets, self.starts[tokens], "right") - 1

    def forms(self, tokens: np.ndarray) -> np.ndarray:
        """Hash each token, ignoring case, accents and hyphens."""
        lengths = self.ends[tokens] - self.starts[tokens]
        points = self.points[concat_ranges(self.starts[tokens], lengths)]
        is_not_hyphen = points != ord("-")
        lengths = segment_sums(is_not_hyphen, lengths_to_offsets(lengths), np.int64)
        positional_codes = concat_ranges(0, lengths) << 32 | _base_letters().take(
            points[is_not_hyphen]
        )
        return segment_sums(
            splitmix64(positional_codes), lengths_to_offsets(lengths), np.uint64
        )

    def gaps_before(self, tokens: np.ndarray) -> np.ndarray:
        """Classify the gap between each token and the previous one."""
        starts = self.starts[tokens]
        lengths = starts - self.ends[tokens - 1]
        last_two = self.points[starts - 2], self.points[starts - 1]
        gaps = np.full(len(tokens), Gap.OTHER.value)
        for sep, gap in _GAPS.items():
            gaps[
                (lengths == len(sep))
                & (last_two[-len(sep)] == ord(sep[0]))
                & (last_two[1] == ord(sep[-1]))
            ] = gap
        return gaps

    def cues_before(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cue directly before each token and, if it is weak, the cue before that, as in "name is"."""
        near_cues = self._cue_before(tokens)
        far_cues = np.full(len(tokens), Cue.NONE.value)
        is_weak = np.isin(near_cues, [Cue.NUMBER, Cue.COPULA])
        far_cues[is_weak] = self._cue_before(tokens[is_weak] - 1)
        return near_cues, far_cues

    def _cue_before(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(
            self.gaps_before(tokens) == Gap.OTHER,
            Cue.NONE,
            _lookup_cues(self.forms(tokens - 1)),
        )


def _link_adjacent_nodes(
    nodes: np.ndarray, shapes: np.ndarray, gaps: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each node can continue the previous node's entity, and the kind of edge between them."""
    prev_shapes = np.roll(shapes, 1)
    is_number = np.isin(shapes, [Shape.NUMBER, Shape.VERIFIED_NUMBER])
    has_linking_gap = np.isin(gaps, [Gap.SPACE, Gap.APOSTROPHE]) | (
        gaps == Gap.STOP
    ) & (prev_shapes == Shape.INITIAL)
    continues = (
        (nodes == np.roll(nodes, 1) + 1)
        & has_linking_gap
        & (is_number == np.roll(is_number, 1))
    )
    starts_sentence = (
        np.isin(gaps, [Gap.OTHER, Gap.STOP]) & (cues == Cue.NONE) & ~continues
    )
    edge_masks = {
        Edge.NUMBERS: is_number,
        Edge.AFTER_OPENING: np.roll(starts_sentence, 1),
        Edge.CAPITALS: (shapes == Shape.CAPITALS) | (prev_shapes == Shape.CAPITALS),
    }
    return continues, np.select(list(edge_masks.values()), list(edge_masks), Edge.WORDS)


def _first_mentions(
    rows: np.ndarray, token_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return the first node in its text with the same token hash, and the number of such nodes."""
    order = np.lexsort((token_hashes, rows))
    offsets = run_offsets(rows[order], token_hashes[order])
    sizes = np.diff(offsets)
    first_nodes, counts = np.empty((2, len(rows)), np.int64)
    first_nodes[order], counts[order] = np.repeat(
        order[offsets[:-1]], sizes
    ), np.repeat(sizes, sizes)
    return first_nodes, counts


def _lookup_cues(token_hashes: np.ndarray) -> np.ndarray:
    cue_hashes, cues = _cue_table()
    return cues[find_sorted(cue_hashes, token_hashes)]


@cache
def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    words, cues = zip(
        *((word, cue) for cue, words in CUE_WORDS.items() for word in words)
    )
    cue_hashes = _Tokens(list(words)).forms(np.arange(len(words)))
    order = np.argsort(cue_hashes)
    return cue_hashes[order], np.append(np.array(cues)[order], Cue.NONE)


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("U1")


@cache
def _character_classes() -> np.ndarray:
    characters = _all_characters()
    class_masks = {
        Character.DIGIT: np.strings.isdecimal(characters),
        Character.UPPER: np.strings.isupper(characters),
        Character.LOWER: np.strings.isalpha(characters),
    }
    return np.select(
        list(class_masks.values()), list(class_masks), Character.OTHER
    ).astype(np.uint8)


@cache
def _base_letters() -> np.ndarray:
    """Build a lookup table mapping each cased code point to its unaccented lowercase letter."""
    characters = _all_characters()
    cased = np.flatnonzero(
        np.strings.isupper(characters) | np.strings.islower(characters)
    )
    table = characters.view("<u4")
    table[cased] = [
        ord(unicodedata.normalize("NFD", chr(code_point).lower())[0])
        for code_point in cased.tolist()
    ]
    return table
