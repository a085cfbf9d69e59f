"""Codes and thresholds that determine who is listed and which of their details are released."""

from dataclasses import dataclass

# Academic levels that count as enrolment: credit and non-credit.
COUNTED_LEVELS = ("C", "N")
NONCREDIT_LEVEL = "N"

# Enrolment statuses that count as active: new and added.
ACTIVE_STATUSES = ("N", "A")

# The position of the current entry in a history list.
CURRENT_POSITION = 1

# Flag values that indicate an opt-out, and the minimum age for being listed.
DIRECTORY_OPT_OUT_FLAGS = ("N",)
PRIVACY_HOLD_FLAGS = ("DU", "L")
ADULT_AGE = 18

# Phone types in order of preference, and those that are never released.
RANKED_PHONE_TYPES = ("HOME", "CELL")
EXCLUDED_PHONE_TYPES = ("FAX", "BUS")

# Country codes for which the country name is omitted.
DOMESTIC_COUNTRIES = ("US", "USA")

# A student program key is a person id of this length, one separator and a program code.
PERSON_ID_LENGTH = 7

# The first letter of a term code; the rest of the code is the academic year.
AUTUMN = "F"
WINTER = "W"
SUMMER = "S"
NONCREDIT_YEAR = "N"

# Headcounts below this threshold are suppressed in published output.
MIN_PUBLISHED_COUNT = 5


@dataclass(frozen=True)
class Policy:
    """Code lists and minimum age for a directory run."""

    levels: tuple[str, ...] = COUNTED_LEVELS
    active_statuses: tuple[str, ...] = ACTIVE_STATUSES
    excluded_phone_types: tuple[str, ...] = EXCLUDED_PHONE_TYPES
    ranked_phone_types: tuple[str, ...] = RANKED_PHONE_TYPES
    domestic_countries: tuple[str, ...] = DOMESTIC_COUNTRIES
    directory_flags: tuple[str, ...] = DIRECTORY_OPT_OUT_FLAGS
    privacy_flags: tuple[str, ...] = PRIVACY_HOLD_FLAGS
    minimum_age: int = ADULT_AGE


DEFAULT_POLICY = Policy()
