"""Entity resolution: link records that belong to the same person or household."""

from rollbook.identity.contacts import shared_contact_groups
from rollbook.identity.duplicates import (
    duplicate_person_clusters,
    duplicate_person_pairs,
)
from rollbook.identity.merges import merged_id_resolution, rekeyed_enrolments

__all__ = [
    "duplicate_person_clusters",
    "duplicate_person_pairs",
    "merged_id_resolution",
    "rekeyed_enrolments",
    "shared_contact_groups",
]
