"""A distributed Bloom filter, stored as a DataFrame so that it need not fit on one machine.

Each key sets a few bits within a single 64-bit word, so building the filter takes one aggregation
and testing membership takes one join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_zero

# Together these give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def _word_index(key_col: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(word_count))


def _bit_mask(key_col: str) -> Column:
    key_hash = F.xxhash64(key_col, F.lit(1))
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    return reduce(
        lambda mask, position: mask.bitwiseOR(
            F.call_function("shiftleft", one, position)
        ),
        bit_positions,
        F.lit(0),
    )


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. `words` maps each `word` index to its `bits`; missing words are zero."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "BloomFilter":
        word_count = df.count() // KEYS_PER_WORD + 1
        by_word = df.groupBy(_word_index(key_col, word_count).alias("word"))
        return cls(by_word.agg(F.bit_or(_bit_mask(key_col)).alias("bits")), word_count)

    def test(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a membership flag as `output_col`, with rare false positives and no false negatives.

        Deduplicate the keys first: distinct keys spread evenly over the words, which avoids skew.
        """
        hashed_df = df.withColumns(
            {
                "word": _word_index(key_col, self.word_count),
                "wanted": _bit_mask(key_col),
            }
        )
        might_contain = coalesce_zero("bits").bitwiseAND(F.col("wanted")) == F.col(
            "wanted"
        )
        return hashed_df.join(self.words, "word", "left").select(
            *df.columns, might_contain.alias(output_col)
        )
