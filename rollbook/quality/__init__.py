"""Data quality checks to run before a release."""

from rollbook.quality.addresses import address_standardisation
from rollbook.quality.directory import (
    contact_gaps,
    phone_priority_impact,
    rejected_programs,
)
from rollbook.quality.sources import (
    code_value_profile,
    history_list_check,
    source_key_check,
    source_reference_check,
)

__all__ = [
    "address_standardisation",
    "code_value_profile",
    "contact_gaps",
    "history_list_check",
    "phone_priority_impact",
    "rejected_programs",
    "source_key_check",
    "source_reference_check",
]
