"""Column expressions for filtering, ranking and validating phone numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import policy

MIN_PHONE_DIGITS = 7


def is_printable_phone(
    excluded_types: Sequence[str] = policy.EXCLUDED_PHONE_TYPES,
) -> Column:
    """Check whether a `perphone` row has a number and a non-null type that is not excluded."""
    has_number = F.col("personal_phone_number").isNotNull()
    return has_number & ~F.col("personal_phone_type").isin(*excluded_types)


def phone_priority(
    ranked_types: Sequence[str] = policy.RANKED_PHONE_TYPES,
    *,
    unlisted_last: bool = False
) -> Column:
    """Return the rank of a phone's type; the phone with the lowest value is published.

    In the directory, types missing from `ranked_types` sort first, so a parent's number takes
    precedence over the home number. Set `unlisted_last` to sort those types last instead.
    """
    phone_type = F.col("personal_phone_type")
    rank_exprs = [
        F.when(phone_type == code, rank)
        for rank, code in enumerate(ranked_types, start=1)
    ]
    return F.coalesce(*rank_exprs, F.lit(len(ranked_types) + 1 if unlisted_last else 0))


def phone_digits(number_col: str = "personal_phone_number") -> Column:
    """Strip all non-digit characters from a phone number."""
    return F.regexp_replace(number_col, "[^0-9]+", "")


def is_dialable(digits: Column) -> Column:
    """Check whether `digits` meets the minimum length and is not an all-zero placeholder."""
    return (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
