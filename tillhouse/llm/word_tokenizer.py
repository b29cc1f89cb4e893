"""A byte-level ``tokenizers`` vocabulary applied word by word, so that a frequent word is merged only once."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.arrays import to_binary_array, flat_bytes, lengths_to_offsets

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 1 << 14
_WORDS_PER_SEQUENCE = 64

# The last but one byte of every white space character beyond ASCII, in UTF-8.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class WordTokenizer:
    """Gives the ids that the tokenizer gives for whole texts, without special tokens.

    The byte-level split never joins white space to what stands before it, nor punctuation to a letter, so such a
    tokenizer's texts are cut there. Any other tokenizer gets its texts whole.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, but the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the texts' offsets in it."""
        data, text_offsets = flat_bytes(texts)
        word_offsets = (
            _find_word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._ids_of(words.dictionary.to_pylist()).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize,
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        ids = list(map(self._known.get, words))
        unknown = [position for position, known in enumerate(ids) if known is None]
        for start in range(0, len(unknown), _WORD_BATCH_SIZE):
            positions = unknown[start : start + _WORD_BATCH_SIZE]
            new_words = [words[position] for position in positions]
            new_ids = self._merged(new_words)
            for position, merged in zip(positions, new_ids):
                ids[position] = merged
            if self._by_word and len(self._known) < _MAX_CACHED_WORDS:
                self._known.update(
                    pair
                    for pair in zip(new_words, new_ids)
                    if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
                )
        return pa.array(ids, pa.binary())

    def _merged(self, words: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [
                np.array(ids, self.id_type).tobytes() for ids in self._encoded(words)
            ]
        # A call costs more than a word does, so words go in a row wherever the split would part them again.
        data, offsets = flat_bytes(pa.array(words, pa.binary()))
        is_safe = np.isin(offsets, _find_word_offsets(data, offsets[:0]))
        rows = to_binary_array(
            data,
            offsets[~is_safe | (np.arange(len(offsets)) % _WORDS_PER_SEQUENCE == 0)],
        )
        ids = np.fromiter(
            chain.from_iterable(self._encoded(rows.to_pylist())), self.id_type
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        ).to_pylist()

    def _encoded(self, texts: list[bytes]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a JSON definition. A Python worker keeps it, and the words it knows, from task to task."""
    return WordTokenizer(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether texts are split by the usual pattern, and each character of a token stands for one byte."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Cut between texts, where white space surely begins, and between a small letter and a full stop or comma."""
    gaps = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    before = data[gaps - 1]
    after_wide_space = (before >= 0x80) & np.isin(
        data[gaps - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[gaps[(before > ord(" ")) & ~after_wide_space]] = True
    marks = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_cut[marks[(data[marks - 1] >= ord("a")) & (data[marks - 1] <= ord("z"))]] = True
    is_cut[text_offsets] = True
    return np.flatnonzero(is_cut)
