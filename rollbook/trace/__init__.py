"""Diagnostic views of individual directory rules, for staff explaining or correcting a record.

These views include people excluded from releases, so they are for internal use only.
"""

from rollbook.trace.contact import (
    address_country_labels,
    address_rows,
    addresses_per_country_kind,
    blanked_address_rows,
    eligible_phones,
    first_and_second_phones,
    phone_ranking,
    phone_type_priorities,
    preferred_address_matches,
    preferred_countries,
    printed_phones,
    winning_phone_rows,
)
from rollbook.trace.enrolments import (
    cohort_names,
    complete_enrolments,
    counted_level_enrolments,
    course_start_offsets,
    courses_starting_in_term,
    currently_active_enrolments,
    enrolments_under_request,
    enrolments_with_term_dates,
    ever_active_people,
    named_term_enrolments,
    table_sizes,
)
from rollbook.trace.people import (
    age_workings,
    ages,
    birth_date_keys,
    first_name_sources,
    implausible_births,
    known_adults,
    labelled_people,
    people_per_age,
    people_per_birthday,
    printed_names,
    without_directory_opt_out,
    without_privacy_hold,
)
from rollbook.trace.programs import (
    closed_program_periods,
    cohort_programs,
    current_program_dates,
    first_and_second_programs,
    keys_per_length,
    keys_per_person,
    keys_per_program,
    printed_programs,
    program_distances,
    program_durations,
    program_key_parts,
    program_start_gaps,
    programs_held_in_term,
    programs_with_catalog_periods,
    release_order,
    unprinted_programs,
)

__all__ = [
    "address_country_labels",
    "address_rows",
    "addresses_per_country_kind",
    "age_workings",
    "ages",
    "birth_date_keys",
    "blanked_address_rows",
    "closed_program_periods",
    "cohort_names",
    "cohort_programs",
    "complete_enrolments",
    "counted_level_enrolments",
    "course_start_offsets",
    "courses_starting_in_term",
    "current_program_dates",
    "currently_active_enrolments",
    "eligible_phones",
    "enrolments_under_request",
    "enrolments_with_term_dates",
    "ever_active_people",
    "first_and_second_phones",
    "first_and_second_programs",
    "first_name_sources",
    "implausible_births",
    "keys_per_length",
    "keys_per_person",
    "keys_per_program",
    "known_adults",
    "labelled_people",
    "named_term_enrolments",
    "people_per_age",
    "people_per_birthday",
    "phone_ranking",
    "phone_type_priorities",
    "preferred_address_matches",
    "preferred_countries",
    "printed_names",
    "printed_phones",
    "printed_programs",
    "program_distances",
    "program_durations",
    "program_key_parts",
    "program_start_gaps",
    "programs_held_in_term",
    "programs_with_catalog_periods",
    "release_order",
    "table_sizes",
    "unprinted_programs",
    "winning_phone_rows",
    "without_directory_opt_out",
    "without_privacy_hold",
]
