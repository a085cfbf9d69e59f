"""Backfill the directory table with one partition per term."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.cohort import build_term_cohorts
from rollbook.plans.directory import RELEASED_COLUMNS, build_directory_rows
from rollbook.plans.requests import get_term_calendar
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import TEXT, schema
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.tables import PartitionedTable
from rollbook.sources.versions import pin_as_of

# Terms processed per scan of the source tables. A failure loses at most one batch of work.
TERM_BATCH_SIZE = 32


def term_directory_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the backfill's output table in `folder`, partitioned by term."""
    table_schema = schema(term=TEXT, person_id=TEXT, **RELEASED_COLUMNS)
    return PartitionedTable(spark, folder, table_schema, "term")


def directory_term_backfill(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    redo: Sequence[str] = (),
    wave_size: int = TERM_BATCH_SIZE,
) -> DataFrame:
    """Backfill the directory's missing term partitions and overwrite those listed in `redo`.

    Each term is processed independently, with no non-credit term and its own program selection.
    Returns the full table, including `term` and `person_id`. The first run pins `as_of` to keep
    ages consistent across terms; passing a different value later raises `ValueError`.
    """
    records = open_records(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    as_of = pin_as_of(spark, folder, as_of)
    table = term_directory_table(spark, folder)
    term = F.col("term")
    completed = [partition for partition in table.partitions() if partition not in redo]
    while (
        pending := get_term_calendar(records)
        .where(~term.isin(completed))
        .orderBy(term)
        .take(wave_size)
    ):
        batch = [row.term for row in pending]
        table.replace(
            batch,
            build_directory_rows(
                records, build_term_cohorts(records, as_of, term.isin(batch))
            ),
        )
        completed += batch
    return table.read()
