"""Encode text with the `tokenizers` library, caching the token IDs of each distinct word."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.tasks import get_utf8_buffers
from rollbook.llm.vocabulary import is_plain_byte_level

# The cache limit is in bytes because a text without spaces is a single, arbitrarily long word.
REMEMBERED_BYTES = 24 * 2**20
_ID_LISTS = pa.list_(pa.uint32())


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _build_byte_mask(b" \t\n\r")
_STOP = _build_byte_mask(b".,")
_LETTER = _build_byte_mask(byte for byte in range(128) if chr(byte).isalpha())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE = _build_byte_mask(b"\xc2\x9a\xa0\x80\x81")


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These fall between non-whitespace and whitespace, and between a letter and a period or comma.
    """
    positions = np.flatnonzero((_SPACE | _STOP).take(data[1:])) + 1
    last_byte = data[positions - 1]
    second_last_byte = data[positions - 2]
    follows_non_space = (last_byte > 0x20) & (
        (last_byte < 0x80) | ~_WIDE_SPACE[second_last_byte]
    )
    return positions[
        np.where(_SPACE[data[positions]], follows_non_space, _LETTER[last_byte])
    ]


class Encoder:
    """Caching encoder whose IDs exactly match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        splits_added_token = any(
            len(_find_safe_split_points(np.frombuffer(text, np.uint8)))
            for text in added_tokens
        )
        self._by_word = is_plain_byte_level(config) and not splits_added_token
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)

    @property
    def remembered_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array(ids, _ID_LISTS, size=len(texts))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words. A full cache evicts its newest (rarest) entries."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._ask_library(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        ids = self._ids.take(cache_indices)
        while self.remembered_bytes > REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if not self._by_word:
            ids = self._ask_library(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = get_utf8_buffers(texts)
        splits = _find_safe_split_points(data)
        splits = np.insert(splits, np.searchsorted(splits, offsets), offsets)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str) -> Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return Encoder(tokenizer)
