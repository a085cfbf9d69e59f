"""Predicates and column expressions for enrolments, statuses and term codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.text import coalesce_false


def is_current() -> Column:
    """Return whether a history entry is current, based only on its position, not its date."""
    return F.col("pos") == policy.CURRENT_POSITION


def is_active_status(statuses: Sequence[str] = policy.ACTIVE_STATUSES) -> Column:
    """Return whether `stc_status` is active; null for a null status."""
    return F.col("stc_status").isin(*statuses)


def status_sort_key() -> Column:
    """Return a key that sorts status entries by date (nulls first), then by descending position."""
    return F.struct("stc_status_date", (-F.col("pos").cast("long")).alias("newness"))


def is_latest_status_active(condition: Column) -> Column:
    """Return an aggregate that checks whether the latest entry matching `condition` is active."""
    latest = F.max(
        F.when(
            condition, F.struct(status_sort_key(), is_active_status().alias("active"))
        )
    )
    return coalesce_false(latest["active"])


def is_counted_level(levels: Sequence[str] = policy.COUNTED_LEVELS) -> Column:
    """Return whether `level` counts toward enrolment; null for a null level."""
    return F.col("level").isin(*levels)


def is_in_term_cohort(
    main_term: Column, nc_term: Column, term_start: Column, term_end: Column
) -> Column:
    """Return whether an enrolment belongs to the main term's cohort.

    The non-credit term spans a year, so its courses count only if they start during the main
    term. If `nc_term` is null, only main-term enrolments match.
    """
    starts_in_term = F.col("course_start").between(term_start, term_end)
    return (F.col("term") == main_term) | ((F.col("term") == nc_term) & starts_in_term)


def season(term: Column | str) -> Column:
    """Extract the season letter from a term code, e.g. W from W22/23."""
    return F.substring(term, 1, 1)


def academic_year(term: Column | str) -> Column:
    """Extract the academic year from a term code, e.g. 22/23 from W22/23."""
    return F.substr(term, F.lit(2))


def same_year_term(term: Column | str, target_season: str) -> Column:
    """Return the term code for `target_season` in the same academic year as `term`."""
    return F.concat(F.lit(target_season), academic_year(term))
