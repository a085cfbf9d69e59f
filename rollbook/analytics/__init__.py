"""Statistics on enrolments, programs and releases."""

from rollbook.analytics.enrolment import (
    cohort_retention,
    enrolment_spells,
    noncredit_term_attribution,
    term_age_profile,
    term_headcount,
)
from rollbook.analytics.estimates import (
    approx_frequent_phones,
    approx_headcount,
    approx_registration_lead,
    approx_term_overlap,
)
from rollbook.analytics.history import (
    census_cohort,
    daily_term_headcount,
    status_transitions,
)
from rollbook.analytics.programs import (
    concurrent_programs,
    program_switches,
    program_term_population,
)
from rollbook.analytics.releases import (
    directory_geography,
    household_mailing_list,
    release_diff,
)

__all__ = [
    "approx_frequent_phones",
    "approx_headcount",
    "approx_registration_lead",
    "approx_term_overlap",
    "census_cohort",
    "cohort_retention",
    "concurrent_programs",
    "daily_term_headcount",
    "directory_geography",
    "enrolment_spells",
    "household_mailing_list",
    "noncredit_term_attribution",
    "program_switches",
    "program_term_population",
    "release_diff",
    "status_transitions",
    "term_age_profile",
    "term_headcount",
]
