"""Character-level Markov models of random strings and identifiers, using Spark built-ins."""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import let

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
_CLASS_BY_CHARACTER = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}

# Interpolation weight of the character-class model. This smoothing keeps identifiers in languages
# missing from the training samples from being classified as random.
CLASS_WEIGHT = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log2 ratios of P(second | first) under the random and non-random models."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits. `token` must be 2+ characters of `ALPHABET`."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def sum_log_ratios(codes: Column) -> Column:
            def add_bigram(acc: Column, i: Column) -> Column:
                return acc + log_ratios[codes[i - 1] * len(ALPHABET) + codes[i]]

            return F.aggregate(
                F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), add_bigram
            )

        codes = F.transform(
            F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
        )
        return let(codes, sum_log_ratios)


def _transition_probabilities(bigram_counts: Counter) -> list[float]:
    char_counts = Counter()
    class_counts = Counter()
    class_bigram_counts = Counter()
    for (first, second), count in bigram_counts.items():
        char_counts[first] += count
        class_counts[_CLASS_BY_CHARACTER[first]] += count
        class_bigram_counts[
            _CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]
        ] += count

    def smoothed_probability(first: str, second: str) -> float:
        from_class = _CLASS_BY_CHARACTER[first]
        to_class = _CLASS_BY_CHARACTER[second]
        class_prob = (class_bigram_counts[from_class, to_class] + 1) / (
            class_counts[from_class] + len(CHARACTER_CLASSES)
        )
        prior_prob = class_prob / len(to_class)
        bigram_prob = (bigram_counts[first + second] + prior_prob) / (
            char_counts[first] + 1
        )
        return CLASS_WEIGHT * prior_prob + (1 - CLASS_WEIGHT) * bigram_prob

    return [
        smoothed_probability(first, second) for first in ALPHABET for second in ALPHABET
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train one character bigram model per label from `samples` (text, is_random).

    Rows with a null in either column and characters outside the alphabet are ignored. Only the two
    fixed-size count tables are collected to the driver. Empty input gives all-zero log ratios.
    """
    overlapping_bigrams = F.regexp_extract_all(
        "text", F.lit(f"(?=([{ALPHABET}]{{2}}))"), 1
    )
    bigrams = samples.select(
        "is_random", F.explode(overlapping_bigrams).alias("pair")
    ).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log2(p_random / p_nonrandom), 3)
            for p_random, p_nonrandom in probs
        )
    )
