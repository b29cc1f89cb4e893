"""Synthetic annotated documents for training a tagger when no labeled data is available.

All words and names are random syllables, so the tagger can only learn from cues, token shapes and repetition.
"""

import random
from collections.abc import Iterator

from tillhouse.llm.mentions import CUE_WORDS, Cue

Span = tuple[str, int, int]
Example = tuple[str, list[Span]]
# A text segment and its entity kind, if any.
_Part = tuple[str, str | None]

# Template syntax: <KIND> is a cue word of that kind, and [slot] is filled in by _ExampleGenerator.
_INTRODUCTIONS = (
    "|<TITLE>|. |[full_name]|",
    "|<TITLE>| |[full_name]|",
    "|<GREETING>| |[full_name]|,",
    "|<GREETING>| |<TITLE>|. |[full_name]|,",
    "|<FAREWELL>|,\n|[full_name]|",
    "|<ROLE>|: |[full_name]|",
    "|<NAME>|: |[full_name]|",
    "|<NAME>|: |[name_in_capitals]|",
    "|<NAME>| |<COPULA>| |[full_name]|",
    "|[mailbox]|@example.org",
)
_LATER_MENTIONS = (
    "|[name_again]|",
    "|[word]|, |[name_again]|",
    "|[word]|. |[opener]| |[name_again]|",
)
_ACCOUNT_INTRODUCTIONS = (
    "|<ACCOUNT>| |[account]|",
    "|<ACCOUNT>|: |[account]|",
    "|<ACCOUNT>| |<NUMBER>| |[account]|",
    "|<ACCOUNT>| |<NUMBER>|. |[account]|",
    "|<ACCOUNT>| |<NUMBER>|: |[account]|",
    "|<ACCOUNT>| |<COPULA>| |[account]|",
)
_HARD_NEGATIVES = (
    "|[place]|",
    "|[place]|",
    "|[place]| |[place]|",
    "|[word]|, |[place]|",
    "|[word]|: |[place]|",
    "|[word]|'|[place]|",
    "|[shouting]|",
    "|<GREETING>| |[shouting]|",
    "|[letter]|",
    "|[number]|",
    "|[number]| |[number]|",
    "|[word]|: |[number]|",
    "|[word]|, |[number]|",
    "|<NUMBER>| |[number]|",
    "|<COPULA>| |[number]|",
    "|<COPULA>| |[place]|",
    "|<NAME>|. |[place]|",
    "|<GREETING>|. |[place]|",
    "|<ROLE>| |[place]|",
    "|<ACCOUNT>|. |[place]|",
)


def generate_synthetic_examples(count: int = 500, seed: int = 0) -> list[Example]:
    """Generate documents that mix hard negatives with one cued mention of a person or account and its repeats."""
    rng = random.Random(seed)
    return [_ExampleGenerator(rng).document() for _ in range(count)]


class _ExampleGenerator:
    """Generates one document with one person, one account and a few places and numbers."""

    def __init__(self, rng: random.Random) -> None:
        self._random = rng
        self._names = [self._word().title() for _ in range(rng.randint(1, 3))]
        self._account = [
            str(rng.randint(1000, 999999)) for _ in range(rng.randint(1, 3))
        ]
        self._phone = f"555-{rng.randint(100, 199):04}"
        self._places = [self._word().title() for _ in range(20)]
        self._openers = [self._word().title() for _ in range(5)]
        self._numbers = [str(rng.randint(1000, 999999)) for _ in range(4)]

    def document(self) -> Example:
        """Generate the document text and its entity spans."""
        choice = self._random.choice
        randint = self._random.randint
        templates = self._random.choices(_HARD_NEGATIVES, k=randint(4, 12))
        if self._random.random() < 0.7:
            templates += [
                choice(_INTRODUCTIONS),
                *self._random.choices(_LATER_MENTIONS, k=randint(0, 5)),
            ]
        if self._random.random() < 0.4:
            templates += [
                choice(_ACCOUNT_INTRODUCTIONS),
                *["|[account]|"] * randint(0, 2),
            ]
        if self._random.random() < 0.2:
            templates += ["+1 (555) |[phone]|", *["|[phone]|"] * randint(0, 2)]
        self._random.shuffle(templates)

        text, spans = "", []
        for template in templates:
            prefix = choice(["", "|[opener]| |[word]| "])
            suffix = choice([". ", ". ", ".\n"])
            for part, kind in self._filled(f"{prefix}{template} |[word]|{suffix}"):
                if kind:
                    spans.append((kind, len(text), len(text) + len(part)))
                text += part
        return text, spans

    def _word(self) -> str:
        choice = self._random.choice
        return "".join(
            choice("bfgklmrtvz") + choice("aeiou")
            for _ in range(self._random.randint(2, 4))
        )

    def _filled(self, template: str) -> Iterator[_Part]:
        for segment in template.split("|"):
            if segment.startswith("<"):
                yield self._random.choice(CUE_WORDS[Cue[segment[1:-1]]]), None
            elif segment.startswith("["):
                yield self._slot(segment[1:-1])
            else:
                yield segment, None

    def _slot(self, slot: str) -> _Part:
        choice = self._random.choice
        match slot:
            case "full_name":
                return (
                    choice(["", "", "", "", f"{self._word()[0].upper()}. ", "O'"])
                    + " ".join(self._names),
                    "name",
                )
            case "name_in_capitals":
                return " ".join(self._names).upper(), "name"
            case "name_again":
                return (
                    choice(
                        [
                            " ".join(self._names),
                            *[self._names[-1]] * 3,
                            self._names[-1].upper(),
                        ]
                    ),
                    "name",
                )
            case "mailbox":
                return (
                    f"{self._names[0] if self._names[1:] else self._word()}.{self._names[-1]}".lower(),
                    "name",
                )
            case "account":
                return " ".join(self._account), "number"
            case "phone":
                return self._phone, "number"
            case "place":
                return choice(self._places), None
            case "opener":
                return choice(self._openers), None
            case "number":
                return choice(self._numbers), None
            case "shouting":
                return (
                    " ".join(
                        self._word() for _ in range(self._random.randint(1, 3))
                    ).upper(),
                    None,
                )
            case "letter":
                return choice("AI"), None
        return self._word(), None
