"""Query plans for the directory extract and its intermediate steps."""

from rollbook.plans.cohort import active_cohort, current_entry
from rollbook.plans.contact import best_phone, preferred_address
from rollbook.plans.directory import directory_extract, directory_extract_main_term_only
from rollbook.plans.people import display_name_and_age, releasable
from rollbook.plans.programs import best_program, program_ranking, valid_programs
from rollbook.plans.requests import term_bounds

__all__ = [
    "active_cohort",
    "best_phone",
    "best_program",
    "current_entry",
    "directory_extract",
    "directory_extract_main_term_only",
    "display_name_and_age",
    "preferred_address",
    "program_ranking",
    "releasable",
    "term_bounds",
    "valid_programs",
]
