"""Column expressions for handling nulls and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def coalesce_false(condition: Column) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(count: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(count, F.lit(0))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.trim(coalesce_empty(text)) == ""


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks into a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
