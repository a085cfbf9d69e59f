"""Tokenize texts into arrays of 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollbook.llm.tasks import lengths_to_offsets, get_utf8_buffers

# Matches scripts written without spaces, and non-ASCII punctuation or symbols.
_UNSPACED_SCRIPT_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7f]"
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Words(NamedTuple):
    """Concatenated word hashes for a batch of texts; text `i` starts at offset `bounds[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:-1])


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word without normalization."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(vocabulary),
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return Words(
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def plain_words(texts: pa.LargeStringArray) -> Words:
    """Hash lowercased alphanumeric words. In scripts without spaces, each character is a word."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_OR_SYMBOL_PATTERN, r" \1 ")
    )
    data, offsets = get_utf8_buffers(lowercased)
    normalized = pa.py_buffer(data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES))
    return split_on_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
