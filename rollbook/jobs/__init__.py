"""Batch jobs that persist their results and are safe to rerun after an interruption."""

from rollbook.jobs.answers import directory_request_batch
from rollbook.jobs.backfill import directory_term_backfill
from rollbook.jobs.dumps import directory_extract_from_dumps
from rollbook.jobs.enrolments import enrolment_load
from rollbook.jobs.export import (
    directory_export_csv,
    directory_export_parquet,
    student_record_nested,
)
from rollbook.jobs.person_feed import directory_refresh, person_merge
from rollbook.jobs.purge import deleted_person_purge

__all__ = [
    "deleted_person_purge",
    "directory_export_csv",
    "directory_export_parquet",
    "directory_extract_from_dumps",
    "directory_refresh",
    "directory_request_batch",
    "directory_term_backfill",
    "enrolment_load",
    "person_merge",
    "student_record_nested",
]
