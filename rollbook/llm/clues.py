"""Find candidate positions where a text may match a section, for any number of sections.

Candidates come from an index of word n-grams that a match must contain. The search can return
false positives, but no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rollbook.llm.tasks import slice_by_size, lengths_to_offsets

# Number of a section's rarest words that must co-occur. Higher values give fewer false positives.
RARE_WORDS = 5
HITS_AT_ONCE = 2**16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
_PLACE_BITS = 32


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, end) ranges into flat arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    hashes = words[: max(len(words) - length + 1, 0)].copy()
    for offset in range(1, length):
        hashes *= _MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class Clues:
    """Sorted inverted index from hashed `length`-word n-grams to the sections containing them."""

    length: int
    keys: np.ndarray
    sections: np.ndarray
    # Bitmap of the hash prefixes present in `keys`; lets most n-grams skip the binary search.
    used_slots: np.ndarray
    # Per section, a match requires `needed` n-grams starting within a window of `widths` words.
    needed: np.ndarray
    widths: np.ndarray

    @classmethod
    def _of(
        cls,
        length: int,
        keys: np.ndarray,
        sections: np.ndarray,
        min_hits: np.ndarray,
        widths: np.ndarray,
    ) -> "Clues":
        order = np.lexsort((sections, keys))
        keys, sections = keys[order], sections[order]
        unique_mask = np.ones(len(keys), bool)
        unique_mask[1:] = (keys[1:] != keys[:-1]) | (sections[1:] != sections[:-1])
        used_slots = np.zeros(2**_SLOT_BITS, bool)
        used_slots[_slots(keys)] = True
        return cls(
            length,
            keys[unique_mask],
            sections[unique_mask],
            used_slots,
            min_hits,
            widths,
        )

    @classmethod
    def runs(
        cls, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
    ) -> "Clues":
        """Index every `length`-word n-gram of each section; a single hit yields a candidate."""
        sections, positions = expand_ranges(starts, ends - length + 1)
        ones = np.ones(len(starts), np.int64)
        return cls._of(
            length, _hash_ngrams(words, length)[positions], sections, ones, ones
        )

    @classmethod
    def rare_words(
        cls,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        rarity: np.ndarray,
        min_overlap: np.ndarray,
        widths: np.ndarray,
    ) -> "Clues":
        """Build a prefix filter for `widths`-word windows with `min_overlap` of a section's words.

        A match missing at most n words must contain at least k of the n + k rarest.
        """
        sections, positions = expand_ranges(starts, ends)
        min_hits = np.clip(min_overlap, 1, RARE_WORDS)
        rarest_first = positions[np.lexsort((-rarity[positions], sections))]
        in_prefix = positions < (ends - min_overlap + min_hits)[sections]
        return cls._of(
            1, words[rarest_first[in_prefix]], sections[in_prefix], min_hits, widths
        )

    def find(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start position, section) for windows with enough n-gram hits."""
        hashes = _hash_ngrams(words, self.length)
        positions = np.flatnonzero(self.used_slots[_slots(hashes)])
        starts = np.searchsorted(self.keys, hashes[positions])
        ends = np.searchsorted(self.keys, hashes[positions], side="right")
        for batch in slice_by_size(ends - starts, HITS_AT_ONCE):
            last_position = positions[batch.stop - 1]
            extended_batch = slice(
                batch.start,
                np.searchsorted(positions, last_position + self.widths.max()),
            )
            range_ids, key_indices = expand_ranges(
                starts[extended_batch], ends[extended_batch]
            )
            hits = np.sort(
                self.sections[key_indices] << _PLACE_BITS
                | positions[extended_batch][range_ids]
            )
            sections = hits >> _PLACE_BITS
            hit_positions = hits & (2**_PLACE_BITS - 1)
            last_hit_indices = np.arange(len(hits)) + self.needed[sections] - 1
            in_window = (
                hits.take(last_hit_indices, mode="clip") - hits < self.widths[sections]
            )
            is_candidate = (
                in_window
                & (last_hit_indices < len(hits))
                & (hit_positions <= last_position)
            )
            yield hit_positions[is_candidate], sections[is_candidate]
