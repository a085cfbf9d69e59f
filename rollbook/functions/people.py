"""Name, age and privacy column expressions for DataFrames with the `person` columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.dates import date_key, integer_divide
from rollbook.functions.text import coalesce_empty, coalesce_false


def preferred_first_name() -> Column:
    """Coalesce the chosen name, nickname and first name. Empty strings are not skipped."""
    return F.coalesce("person_chosen_first_name", "nickname", "first_name")


def display_name() -> list[Column]:
    """Return the last name, preferred first name and suffix columns for output."""
    return [
        F.col("last_name"),
        preferred_first_name().alias("first_name"),
        coalesce_empty("suffix").alias("suffix"),
    ]


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in completed years.

    Someone born on 29 February turns a year older on 1 March in non-leap years. Month arithmetic
    would use 28 February and release a minor's data a day early.
    """
    return integer_divide(date_key(as_of) - date_key(birth_date), 10000).cast("int")


def age_band(age: Column) -> Column:
    """Map an age to its reporting band."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 18, "under_18")
        .when(age < 25, "18_to_24")
        .otherwise("25_and_over")
    )


def birthdate_and_age(as_of: Column) -> list[Column]:
    """Return the `birthdate` and `age` columns for output."""
    birth_date = F.col("birth_date")
    return [
        birth_date.cast("date").alias("birthdate"),
        age_years(birth_date, as_of).alias("age"),
    ]


def date_at_age(birth_date: Column, age: int = policy.ADULT_AGE) -> Column:
    """Return the first date on which `age_years` equals `age`."""
    month_start = F.make_date(F.year(birth_date) + age, F.month(birth_date), F.lit(1))
    return F.date_add(month_start, F.dayofmonth(birth_date) - 1)


def _flag_matches(flag_col: str, codes: Sequence[str]) -> Column:
    """Check whether a flag is in `codes`, ignoring case and trailing spaces.

    Matching is lenient so that inconsistently formatted flags still suppress the record.
    """
    case_variants = {
        "".join(letters)
        for code in codes
        for letters in product(*zip(code.upper(), code.lower()))
    }
    return coalesce_false(F.rtrim(flag_col).isin(sorted(case_variants)))


def has_directory_opt_out(
    flags: Sequence[str] = policy.DIRECTORY_OPT_OUT_FLAGS,
) -> Column:
    """Check whether the person opted out of the directory. Never null."""
    return _flag_matches("directory_flag", flags)


def has_privacy_hold(flags: Sequence[str] = policy.PRIVACY_HOLD_FLAGS) -> Column:
    """Check whether the person's record is under a privacy hold. Never null."""
    return _flag_matches("privacy_flag", flags)


def is_opted_out() -> Column:
    """Check whether the person has a directory opt-out or a privacy hold. Never null."""
    return has_directory_opt_out() | has_privacy_hold()


def is_adult(as_of: Column, adult_age: int = policy.ADULT_AGE) -> Column:
    """Check whether the person is at least `adult_age`. False if the age is unknown."""
    return coalesce_false(age_years(F.col("birth_date"), as_of) >= adult_age)


def is_minor(as_of: Column, adult_age: int = policy.ADULT_AGE) -> Column:
    """Check whether the person is under `adult_age`. False if the age is unknown."""
    return coalesce_false(age_years(F.col("birth_date"), as_of) < adult_age)


def is_releasable(
    as_of: Column, rules: policy.Policy = policy.DEFAULT_POLICY
) -> Column:
    """Check whether the person is a known adult who has not opted out. Never null."""
    opted_out = has_directory_opt_out(rules.directory_flags) | has_privacy_hold(
        rules.privacy_flags
    )
    return ~opted_out & is_adult(as_of, rules.minimum_age)
