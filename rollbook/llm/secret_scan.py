"""Detect credentials using regex patterns and a randomness score from two Markov models.

Implemented entirely with built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import let, text_or_empty
from rollbook.llm.frames import sample_training_excerpts
from rollbook.llm.markov import RandomnessModel

# Patterns for assignments to credential-like names, cloud access key ids and long hex strings.
_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
PATTERNS = {
    "assign": f"{_ASSIGNMENT_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}+",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
MIN_VALUE_LENGTH = 8

# Span kind for model-detected secrets, and the pattern for the candidate strings to score.
RANDOM_KIND = "random"
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

KINDS = (*PATTERNS, RANDOM_KIND)

EXCERPT_CHARACTERS = 80


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array. Doubling avoids quadratic time on many matches."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))), numbers, add_shifted
    )


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the `value` and `end` offset (in code points) of each leftmost non-overlapping match."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, _prefix_sums(lengths)).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def secret_spans(text: Column, model: RandomnessModel, min_bits: float) -> Column:
    """Return all spans (kind, start, end) in a non-null text, sorted by start, then `KINDS` order."""

    def is_secret(kind: str, value: Column) -> Column:
        if kind == "assign":
            return value.rlike(
                f"^{_ASSIGNMENT_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}{{{MIN_VALUE_LENGTH}}}"
            )
        if kind == RANDOM_KIND:
            already_matched = value.rlike(
                f"^(?:{PATTERNS['access']}|{PATTERNS['hex']})$"
            )
            return ~already_matched & (model.evidence(value) >= min_bits)
        return F.lit(True)

    def find_spans(kind: str) -> Column:
        def to_sortable_span(match: Column) -> Column:
            start = (match["end"] - F.length(match["value"])).alias("start")
            rank = F.lit(KINDS.index(kind)).alias("rank")
            return F.struct(start, rank, match["end"].alias("end"))

        matches = find_matches_with_offsets(text, PATTERNS.get(kind, CANDIDATE_PATTERN))
        return F.transform(
            F.filter(matches, lambda match: is_secret(kind, match["value"])),
            to_sortable_span,
        )

    def to_labelled_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rank"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return F.transform(
        F.sort_array(F.concat(*map(find_spans, KINDS))), to_labelled_span
    )


def with_secrets(
    documents: DataFrame, model: RandomnessModel, min_bits: float = 8.0
) -> DataFrame:
    """Add a `secrets` column of all spans (kind, start, end) in `text`, in zero-based code points.

    The kind is a key of `PATTERNS`, or `random` for any other string of 16 or more characters that
    is at least 2^min_bits times more likely under the random model. An assignment needs a value of
    at least 8 characters, and its span includes the name. Spans of different kinds may overlap;
    ties on `start` are broken by `KINDS` order. Null and empty texts have no spans. Rows are scanned
    independently, without a shuffle. Other columns pass through; an existing `secrets` is replaced.
    """
    return documents.withColumn(
        "secrets", secret_spans(text_or_empty(), model, min_bits)
    )


def _random_strings(seed_text: Column) -> list[Column]:
    """Return a digest of `seed_text` in each encoding commonly used for keys."""
    digest = F.sha2(seed_text, 384)
    base64 = F.base64(F.unhex(digest))
    single_case = [
        F.regexp_replace(base64, pattern, "") for pattern in ("[a-z+/]", "[A-Z+/]")
    ]
    return [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        *single_case,
    ]


def _identifiers(text: Column) -> list[Column]:
    """Join the words of `text` into identifiers in each common naming convention."""
    words = F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit("(?<= )[a-z]+(?= )"), 0), " "
    )
    snake, kebab, path = (F.translate(words, " ", separator) for separator in "_-/")
    camel = F.translate(F.initcap(words), " ", "")
    number = F.pmod(F.hash(text), F.lit(2100)).cast("string")
    numbered = [
        F.concat_ws(separator, camel, number, snake)
        for separator in ("", "_", "-", "/")
    ]
    return [snake, kebab, path, camel, F.upper(snake), *numbered]


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples (text, is_random) from up to `max_documents` excerpts."""
    samples = [
        F.struct(text.alias("text"), F.lit(is_random).alias("is_random"))
        for is_random, generate in ((True, _random_strings), (False, _identifiers))
        for text in generate(F.col("text"))
    ]
    excerpts = sample_training_excerpts(
        documents, max_documents, EXCERPT_CHARACTERS, seed
    )
    return excerpts.select(F.inline(F.array(*samples)))
