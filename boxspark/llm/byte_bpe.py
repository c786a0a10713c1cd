"""Batch text encoding with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boxspark.llm import arrays
from boxspark.llm.arrays import Ragged

# A run of Latin or Cyrillic letters, which a byte-level pre-tokenizer always treats as one word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNPRINTABLE_CODE_POINTS = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)
}
_BYTE_TO_CODE_POINT = np.array(
    [_UNPRINTABLE_CODE_POINTS.get(byte, byte) for byte in range(256)], "<u2"
)

_PUNCTUATION = b".,;:!?"
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))
_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])

# Size limit in bytes for an encoder's cached words and token ids. Exceeding it clears the cache.
MEMORY_BYTES = 32 << 20


class TextEncoder:
    """Caching encoder that returns the same ids as tokenizing each text without special tokens.

    Falls back to encoding full texts unless the tokenizer is known to encode words independently.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _splits_into_words(json.loads(definition))
        self._forget()

    def __call__(self, texts: pa.Array) -> Ragged:
        if not self.by_words:
            return self._encode_any(texts)
        data, offsets = arrays.text_bytes(texts)
        return arrays.encode_in_parts(
            (data, offsets), _find_word_boundaries(data), self._recall_parts
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _recall_parts(self, parts: pa.Array) -> Ragged:
        """Return the token ids of distinct parts, encoding only the cache misses."""
        part_indices = (
            pc.index_in(self._known, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        if len(misses):
            ids, offsets = self._encode_parts(misses)
            self._known = pa.concat_arrays([self._known, misses])
            self._starts = np.append(self._starts, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        lengths = np.diff(self._starts)[cache_indices]
        ids = self._ids[arrays.concat_ranges(self._starts[cache_indices], lengths)]
        if self._known.nbytes + self._ids.nbytes + self._starts.nbytes > MEMORY_BYTES:
            self._forget()
        return ids, arrays.lengths_to_offsets(lengths)

    def _encode_parts(self, parts: pa.Array) -> Ragged:
        parts = parts.cast(pa.large_string())
        is_word = pc.match_substring_regex(parts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_ids, word_offsets = self._encode_words(parts.filter(is_word))
        other_ids, other_offsets = self._encode_any(parts.filter(~is_word))
        lengths = np.empty(len(parts), np.int64)
        lengths[is_word], lengths[~is_word] = np.diff(word_offsets), np.diff(
            other_offsets
        )
        ids = np.empty(lengths.sum(), np.int32)
        is_word_token = np.repeat(is_word, lengths)
        ids[is_word_token], ids[~is_word_token] = word_ids, other_ids
        return ids, arrays.lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode single words directly with the tokenizer's model, skipping pre-tokenization."""
        data, offsets = arrays.text_bytes(words)
        mapped_text = _BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16-le")
        ids = []
        id_offsets = [0]
        tokenize = self.tokenizer.model.tokenize
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(mapped_text[start:end])]
            id_offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(id_offsets)

    def _encode_any(self, texts: pa.Array) -> Ragged:
        encode = self.tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return np.fromiter(chain(*ids_per_text), np.int32), arrays.lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


def _splits_into_words(definition: dict) -> bool:
    """Check whether the tokenizer can safely encode each word independently.

    No token may span a boundary from ``_find_word_boundaries``, and no added token may occur inside
    a plain word.
    """
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        definition["normalizer"] is None
        and required_config.items() <= (definition["pre_tokenizer"] or {}).items()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.match(_PLAIN_WORD, token["content"] + "a")
            or _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in UTF-8 bytes.

    Boundaries fall at the start of whitespace, after a single newline, and between a word and its
    trailing punctuation.
    """
    previous = data[:-1]
    current = data[1:]
    may_be_space = _MAY_BE_SPACE[data]
    after_space = previous <= 0x20
    # Non-ASCII whitespace characters are two or three bytes long.
    after_space[1:] |= may_be_space[:-2] & (previous[:-1] > 0x7F)
    after_space[2:] |= may_be_space[:-3] & (previous[:-2] > 0xDF)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ((current == 0x20) | (current == 0x0A)) & ~after_space
    is_boundary[1:] |= is_boundary[:-1] & (previous == 0x0A) & ~may_be_space[1:]
    is_boundary[1:] |= _IS_PUNCTUATION[current] & _IS_ALPHANUMERIC[previous]
    return is_boundary
