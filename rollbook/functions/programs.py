"""Column expressions for student program keys, catalog validity and distance from a term."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.dates import days_between, overlaps


def extract_person_id(key: Column | str = "student_programs_id") -> Column:
    """Extract the person id prefix from a student program key."""
    return F.substring(key, 1, policy.PERSON_ID_LENGTH)


def extract_program_code(key: Column | str = "student_programs_id") -> Column:
    """Extract the program code after the separator (any character); '' if the key is too short."""
    return F.substr(key, F.lit(policy.PERSON_ID_LENGTH + 2))


def split_program_key(key: Column | str = "student_programs_id") -> list[Column]:
    """Split a student program key into `person_id` and `program_code` columns."""
    return [
        extract_person_id(key).alias("person_id"),
        extract_program_code(key).alias("program_code"),
    ]


def held_until(as_of: Column) -> Column:
    """Return the end date of a student's program, or `as_of` if it is open-ended."""
    return F.coalesce("end_date", as_of)


def offered_until(as_of: Column) -> Column:
    """Return the end date of a catalog entry, or `as_of` if it is open-ended."""
    return F.coalesce("catalog_end", as_of)


def started_while_offered(as_of: Column) -> Column:
    """Check whether the student started the program within its catalog validity period."""
    return F.col("start_date").between(F.col("catalog_start"), offered_until(as_of))


def interval_distance(
    start: Column, end: Column, term_start: Column, term_end: Column
) -> Column:
    """Return 0 if the interval overlaps the term, otherwise the days between their start dates."""
    days_apart = F.abs(days_between(start, term_start))
    return F.when(overlaps(start, end, term_start, term_end), 0).otherwise(days_apart)
