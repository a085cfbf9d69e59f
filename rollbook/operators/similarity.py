"""Exact similarity self-join for strings within a Levenshtein distance of two."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import integer_divide
from rollbook.operators.joins import lookup_join, salted_join
from rollbook.sources.scratch import materialize

MAX_EDITS = 2

# Up to this block size, comparing all pairs of strings is cheaper than shuffling their signatures.
DIRECT_BLOCK_SIZE = 256

# Strings at least this long have too many deletion variants and are split into three segments instead.
LONG_TEXT_LENGTH = 40


def _hash_deletion_variants(text: Column) -> Column:
    """Hash every variant of `text` with up to two deletions; similar strings share a hash."""

    def delete_char(value: Column, index: Column) -> Column:
        return F.overlay(value, F.lit(""), index, 1)

    # An index past the end deletes nothing, which yields the variants with fewer deletions.
    past_end = F.length(text) + 1
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), past_end),
            lambda i: F.transform(
                F.sequence(i, past_end),
                lambda j: F.xxhash64(delete_char(delete_char(text, i), j)),
            ),
        )
    )


def _hash_segments(text: Column) -> Column:
    """Hash the substrings that could match a segment of an equal-length or slightly shorter string.

    Two edits leave at least one of the shorter string's three segments intact and shift it by at
    most two positions.
    """
    segment_specs = [
        [length_diff, segment_index, shift]
        for length_diff in range(MAX_EDITS + 1)
        for segment_index in range(3)
        for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    ]

    def hash_segment(spec: Column) -> Column:
        length = F.length(text) - spec[0]
        size = integer_divide(length, 3).cast("int")
        start = F.greatest(spec[1] * size + spec[2] + 1, F.lit(1))
        return F.xxhash64(length, spec[1], F.substr(text, start, size))

    return F.transform(
        F.from_json(F.lit(str(segment_specs)), "array<array<int>>"), hash_segment
    )


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    direct_block_size: int = DIRECT_BLOCK_SIZE,
) -> DataFrame:
    """Find all pairs of rows in a block whose `text` differs by one or two code point edits.

    `df` must have one row per block and `text`, identified by `node`. The result contains the two
    nodes as `a` and `b`, and their edit distance as `edits`. In large blocks, only strings that
    share a signature are compared, so the work scales with the number of near matches and is
    distributed across all tasks.
    """
    block_sizes = (
        df.groupBy(*blocking_keys)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    candidates = materialize(lookup_join(df, block_sizes, blocking_keys))

    text = F.col("text")
    signatures = (
        F.when(F.col("size") <= direct_block_size, F.array(F.lit(0).cast("long")))
        .when(F.length(text) < LONG_TEXT_LENGTH, _hash_deletion_variants(text))
        .when(F.length(text) >= LONG_TEXT_LENGTH + MAX_EDITS, _hash_segments(text))
        .otherwise(F.concat(_hash_deletion_variants(text), _hash_segments(text)))
    )
    exploded = candidates.select(
        *blocking_keys,
        F.explode(F.array_distinct(signatures)).alias("signature"),
        "text",
        "node"
    ).withColumn("signature", F.xxhash64("signature", *blocking_keys))
    left = exploded.withColumnsRenamed({"text": "text_a", "node": "a"})
    right = exploded.withColumnsRenamed({"text": "text_b", "node": "b"})
    edit_distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        # Prevent a broadcast join: Spark's size estimate ignores the rows added by explode.
        salted_join(left, right.hint("merge"), ["signature", *blocking_keys])
        .where((F.col("text_a") < F.col("text_b")) & (edit_distance > 0))
        .select("a", "b", edit_distance.alias("edits"))
        .distinct()
    )
