"""Apply the person change feed to the stored person and directory tables.

Both tables track the change that produced each person's rows, including tombstones for deleted
people, so a late or duplicate change never overwrites a newer one.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import cache, partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.people import birthdate_and_age, display_name, is_releasable
from rollbook.operators.grouping import newest_rows
from rollbook.operators.joins import prefilter_by_keys
from rollbook.plans.changes import (
    CHANGE_ORDER,
    snapshot_to_inserts,
    is_delete,
    latest_changes,
)
from rollbook.plans.cohort import build_cohort
from rollbook.plans.contact import with_address, with_phone
from rollbook.plans.directory import RELEASED_COLUMNS
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import (
    FLAG,
    INT,
    LONG,
    PERSON_ATTRIBUTES,
    TEXT,
    TIME,
    schema,
)
from rollbook.sources.scratch import resolve_output_folder, workspace
from rollbook.sources.tables import MergeTable
from rollbook.sources.versions import pin_parameters, pin_as_of, publish_once

DEFAULT_NUM_BATCHES = 3

_PERSON_STATE_SCHEMA = schema(
    id=TEXT, **PERSON_ATTRIBUTES, op=TEXT, changed_at=TIME, change_id=LONG
)
_DIRECTORY_STATE_SCHEMA = schema(
    person_id=TEXT,
    **RELEASED_COLUMNS,
    listed=FLAG,
    changed_at=TIME,
    change_id=LONG,
    merge_no=INT,
)


def person_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the `person_merge` state table: the latest change per id, including deletes."""
    return MergeTable(spark, folder, _PERSON_STATE_SCHEMA, ["id"], latest_changes)


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-deleted people and their last change id from a `person_merge` output folder."""
    active_df = person_table(spark, folder).read().where(~is_delete())
    return active_df.select(
        "id", *PERSON_ATTRIBUTES, F.col("change_id").alias("last_change_id")
    )


def directory_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the `directory_refresh` state table, with a redacted row per withheld member."""
    keep_latest = partial(
        newest_rows, keys=["person_id"], version=[*CHANGE_ORDER, "merge_no"]
    )
    return MergeTable(
        spark,
        f"{folder}/directory",
        _DIRECTORY_STATE_SCHEMA,
        ["person_id"],
        keep_latest,
    )


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listed rows from a `directory_refresh` output folder."""
    df = directory_table(spark, folder).read()
    return df.where("listed").select("person_id", *RELEASED_COLUMNS)


def pending_batches(
    table: MergeTable, changes_df: DataFrame, batches: int
) -> Iterator[tuple[DataFrame, dict]]:
    """Split the changes not yet merged into the table into batches, ordered by arrival date.

    Yields each batch's latest changes and the checkpoint to record on merge: the row count per
    arrival date. A date is reprocessed whenever its count changes, which picks up out-of-order
    files that a high-water mark would miss.
    """
    arrival_date = F.col("received_at").cast("date")
    row_counts = dict(changes_df.groupBy(arrival_date.cast("string")).count().collect())
    merged_counts = table.progress().get("rows_by_day", {})
    pending_days = sorted(
        day for day, count in row_counts.items() if merged_counts.get(day) != count
    )
    days_per_batch = max(ceil(len(pending_days) / batches), 1)
    for start in range(0, len(pending_days), days_per_batch):
        days = pending_days[start : start + days_per_batch]
        merged_counts |= {day: row_counts[day] for day in days}
        batch_df = changes_df.where(
            arrival_date.between(days[0], days[-1])
            & arrival_date.cast("string").isin(days)
        )
        yield latest_changes(batch_df), {"rows_by_day": merged_counts}


def person_merge(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored person table.

    The first run loads the `person` snapshot. For each id, the latest change by effective time
    overwrites all attributes. Returns non-deleted people; `last_change_id` is null if unchanged.
    """
    records = open_records(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    table = person_table(spark, folder)
    if not table.merges():
        table.merge(snapshot_to_inserts(records["person"]))
    for changes_df, progress in pending_batches(
        table, records["person_changes"], batches
    ):
        table.merge(changes_df, **progress)
    table.compact_if_worthwhile()
    return read_people(spark, folder)


def _build_directory_updates(
    records: Records, members_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Build directory rows for changed members. Each withheld member gets one redacted row."""
    as_of, listed = F.col("as_of"), F.col("listed")
    changed_members_df = members_df.join(
        changes_df.withColumnRenamed("id", "person_id"), "person_id"
    )
    updates_df = changed_members_df.withColumn(
        "listed", ~is_delete() & is_releasable(as_of)
    ).select(
        *members_df.columns,
        *display_name(),
        *birthdate_and_age(as_of),
        F.when(listed, F.col("preferred_address")).alias("preferred_address"),
        listed,
        *CHANGE_ORDER,
    )
    return with_address(records, updates_df).withColumns(
        {name: F.when(listed, F.col(name)) for name in RELEASED_COLUMNS}
    )


def directory_refresh(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh a stored directory, applying new opt-outs and corrections.

    The first run pins the request and stores its cohort; later runs with different terms or
    `as_of` raise `ValueError`. Each batch looks up only the people who changed. After a run, no
    active data file contains personal details of a withheld member.
    """
    records = open_records(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    pin_parameters(spark, folder, term=request.term, nc_term=request.nc_term)
    request = replace(request, as_of=pin_as_of(spark, folder, request.as_of))
    table = directory_table(spark, folder)
    members_df = publish_once(
        spark, folder, "cohort", lambda: build_cohort(records, request)
    )

    with workspace() as materialize:
        # Phones and programs of withheld members are needed if they opt in, but are never stored.
        get_enriched_members = cache(
            lambda: materialize(with_phone(records, with_program(records, members_df)))
        )

        def merge_batch(
            batch_records: Records, changes_df: DataFrame, **progress
        ) -> None:
            updates_df = _build_directory_updates(
                batch_records, get_enriched_members(), changes_df
            )
            table.merge(
                updates_df.withColumn("merge_no", F.lit(table.merges())), **progress
            )

        if not table.merges():
            merge_batch(records, snapshot_to_inserts(records["person"]))
        for batch_df, progress in pending_batches(
            table, records["person_changes"], batches
        ):
            changes_df = materialize(batch_df)
            addresses_df = prefilter_by_keys(
                records["person_addresses_view"], changes_df, ["id"]
            )
            merge_batch(
                records.replacing(person_addresses_view=addresses_df),
                changes_df,
                **progress,
            )
    table.compact()
    return read_directory(spark, folder)
