"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file.

Token ids are packed into binary values as little-endian uint32, so a training job can memory-map them.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.llm.tasks import Columns, sanitize_text, with_computed

ID_TYPE = np.dtype("<u4")

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of the preceding text: at the start of whitespace, between a
# letter or digit and punctuation, and before the last character of a whitespace run.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[A-Za-z0-9])(?=\p{P})|(?<=\s)(?=\s\S)"
)
_WHITE_SPACE = regex.compile(r"\s+")
_TRAILING_WHITE_SPACE = regex.compile(r"(?r)\s*")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer. The vocabulary is serialized with the tasks, so only the driver needs the file.

    Attributes:
        rank_file: Contents of a rank file, with one base64-encoded token and its id per line.
        part_length: Approximate chunk size, in characters, for encoding long texts. Does not affect the output.
    """

    rank_file: bytes = field(repr=False)
    part_length: int = 1 << 16

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a tokenizer from a local ``.tiktoken`` file."""
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` without truncation into an ``ids`` column, replacing any existing column of that name.

        Null and empty texts produce no tokens. Special-token strings are encoded as ordinary text.
        """
        return with_computed(
            docs, sanitize_text(), lambda texts: [self._encoded(texts)], "ids binary"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column of raw bytes, which may end with an incomplete UTF-8 character.

        Null ids decode to empty bytes. The result is null if an id is truncated or out of vocabulary.
        """
        ids = coalesce("ids", lit(b""))
        return with_computed(
            encoded,
            ids,
            lambda values: [self._decoded(values.to_pylist())],
            "decoded binary",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and ``decode`` in one pass, for verifying that a corpus is tokenized losslessly."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = self._encoded(texts)
            return ids, self._decoded(ids)

        return with_computed(
            docs, sanitize_text(), encode_and_decode, "ids binary, decoded binary"
        )

    def _encoded(self, texts: pa.Array) -> list[bytes]:
        default_encoding = _build_encoding(self.rank_file, SPLIT_PATTERN)

        def encode(chunk: str) -> bytes:
            # A whitespace-only chunk is a single match, and a long one would overflow the regex engine's stack.
            is_long_whitespace = len(
                chunk
            ) > self.part_length and _WHITE_SPACE.fullmatch(chunk)
            encoding = (
                _build_encoding(self.rank_file, r"\s+")
                if is_long_whitespace
                else default_encoding
            )
            return np.array(encoding.encode_ordinary(chunk), ID_TYPE).tobytes()

        return [
            b"".join(map(encode, split_at_safe_boundaries(text, self.part_length)))
            for text in texts.to_pylist()
        ]

    def _decoded(self, values: list[bytes]) -> list[bytes | None]:
        encoding = _build_encoding(self.rank_file, SPLIT_PATTERN)

        def try_decode(ids: bytes) -> bytes | None:
            try:
                return encoding.decode_bytes(np.frombuffer(ids, ID_TYPE).tolist())
            except (KeyError, ValueError):
                return None

        return list(map(try_decode, values))


def split_at_safe_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks of about ``chunk_size`` characters without changing its pre-tokenization."""
    start = 0
    while len(text) - start > chunk_size:
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        last_word_end = _TRAILING_WHITE_SPACE.match(text, start, end).start()
        yield from filter(None, (text[start:last_word_end], text[last_word_end:end]))
        start = end
    if start < len(text):
        yield text[start:]


@lru_cache(maxsize=2)
def _build_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
