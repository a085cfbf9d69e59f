"""Bit-parallel, word-level longest common subsequence (LCS), vectorized over many pairs.

One side of each pair is a section of at most 64 words, with one bit per word. The other side is a
row of match bitmasks, one per word, marking the positions of that word in the section.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.tasks import lengths_to_offsets, padded_rows

SECTION_WORDS = 64

_SECTION_SALT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordPlaces:
    """Sorted index mapping each (section, word) key to a bitmask of the word's positions."""

    keys: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "WordPlaces":
        sections = np.repeat(np.arange(len(starts)), ends - starts)
        positions = (
            np.arange(len(sections)) - lengths_to_offsets(ends - starts)[sections]
        )
        salted_keys = (
            words[starts[sections] + positions]
            + sections.astype(np.uint64) * _SECTION_SALT
        )
        keys, key_indices = np.unique(salted_keys, return_inverse=True)
        masks = np.zeros(len(keys), np.uint64)
        np.bitwise_or.at(
            masks, key_indices, np.uint64(1) << positions.astype(np.uint64)
        )
        return cls(keys, masks)

    def look_up(self, sections: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
        """Return the match bitmasks for each row of words against that row's section."""
        salted_keys = word_rows + sections.astype(np.uint64)[:, None] * _SECTION_SALT
        key_indices = np.minimum(
            np.searchsorted(self.keys, salted_keys), len(self.keys) - 1
        )
        return self.masks[key_indices] * (self.keys[key_indices] == salted_keys)


def lcs_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the LCS length for each row (Hyyrö, 2004)."""
    unmatched = np.full(len(masks), 2**64 - 1, np.uint64)
    for word_masks in masks.T:
        matches = unmatched & word_masks
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def has_contiguous_match(masks: np.ndarray, length: int) -> np.ndarray:
    """Return whether each row shares `length` consecutive words with its section."""
    matched_length = 1
    while matched_length < length:
        shift = min(matched_length, length - matched_length)
        masks = masks[:, :-shift] & masks[:, shift:] >> shift
        matched_length = matched_length + shift
    return masks.any(axis=1)


def find_best_lcs_windows(
    masks: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum LCS length over windows of its width, and that window's start."""
    rows, columns = np.nonzero(masks)
    starts = rows * masks.shape[1] + columns
    ends = np.minimum(starts + widths[rows], (rows + 1) * masks.shape[1])
    lengths = np.zeros(masks.shape, np.int64)
    windows = padded_rows(masks.ravel(), starts, ends, int(widths.max(initial=1)), 0)
    lengths[rows, columns] = lcs_lengths(windows)
    return lengths.max(axis=1), lengths.argmax(axis=1)
