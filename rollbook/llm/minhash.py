"""Word shingling and MinHash signatures."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rollbook.llm.tasks import lengths_to_offsets
from rollbook.llm.words import split_on_whitespace

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<int>"

# Number of shingles hashed per batch for long texts.
_SHINGLE_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(dtype))


@dataclass(frozen=True)
class MinHasher:
    """Computes shingle sets, MinHash signatures and LSH bucket keys for texts.

    With the default bands, the false negative rate is about 1 in 20,000 at Jaccard similarity 0.8,
    and 1 in 2 million at 0.85. Lower thresholds need more bands or a smaller band size.
    """

    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_size

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.hash_count, 1)
        return np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return distinct 64-bit shingle hashes. A text with too few words gets a shorter shingle."""
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for i in range(1, width):
            hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + word_hashes[
                i : i + count
            ]
        sorted_hashes = np.sort(hashes)
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using strongly universal multiply-add-shift hashing."""
        multipliers, offsets = self._coefficients
        keys = shingles >> 32
        min_hashes = np.full(self.hash_count, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes >> 32

    def sketch(self, texts: pa.Array, with_shingles: bool = False) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` struct per text. Lowercases A-Z and splits on ASCII whitespace."""
        shingle_sets = [
            self.shingles(words)
            for words in split_on_whitespace(pc.ascii_lower(texts)).per_text()
        ]
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            "digest": pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
            ),
            "signature": _to_list_array(
                [self.signature(shingles) for shingles in shingle_sets], np.int32
            ),
        }
        if with_shingles:
            fields["shingles"] = _to_list_array(shingle_sets, np.int64)
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket key per band."""
        band_starts = range(1, self.hash_count + 1, self.band_size)
        keys = [
            F.xxhash64(F.lit(i), F.slice(signature, i, self.band_size))
            for i in band_starts
        ]
        return F.array(*keys)

    def may_reach(self, threshold: float, left: Column, right: Column) -> Column:
        """Check that signature similarity is at most six standard deviations below `threshold`."""
        expected = self.hash_count * threshold
        num_matches = F.size(
            F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
        )
        return num_matches >= expected - 6 * (expected * (1 - threshold)) ** 0.5
