"""Streaming jobs that maintain tables from the person change feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import is_later_by, timestamp_ntz_lit
from rollbook.functions.people import has_directory_opt_out, has_privacy_hold, is_minor
from rollbook.plans.changes import (
    snapshot_to_inserts,
    is_delete,
    latest_changes,
    is_opt_out,
)
from rollbook.streaming import tables
from rollbook.streaming.intake import Intake, StreamJob, deduplicate_stream, merge_once

LATENESS_THRESHOLD = timedelta(hours=24)


def read_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the IDs that must not be released from the `stream_suppression_list` output folder."""
    return tables.suppression_list_table(spark, folder).read().drop("merge_no")


def _diff_suppression_list(
    states: DataFrame, current: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the updates that sync the `current` list with `states`. A null reason is a delete."""
    reason = (
        F.when(is_delete(), "deleted")
        .when(has_directory_opt_out(), "directory_flag")
        .when(has_privacy_hold(), "privacy_flag")
        .when(F.col("birth_date").isNull(), "no_birth_date")
        .when(is_minor(timestamp_ntz_lit(as_of)), "minor")
    )
    entry = F.when(F.col("reason").isNotNull(), F.struct("reason", "change_id"))
    desired = states.select(
        F.col("id").alias("person_id"), reason.alias("reason"), "change_id"
    )
    joined = desired.join(
        current.select("person_id", entry.alias("stored")), "person_id", "left"
    )
    return joined.where(~entry.eqNullSafe(F.col("stored")))


def stream_suppression_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain a suppression list from the `person` snapshot and its change feed.

    Returns one row per ID that must not be released, with the first matching `reason` and the
    change that caused it. People are removed when they opt back in, and minors on the first run
    or batch after they come of age. A separate state table stores each person's latest change, so
    a late-arriving opt-out cannot override a newer opt-in.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    state_table = tables.privacy_state_table(spark, job.folder)
    suppression_table = tables.suppression_list_table(spark, job.folder)

    def update_suppression_list(
        effective_time: datetime, changed_ids: DataFrame | None = None
    ) -> None:
        current = suppression_table.read(
            only=None if changed_ids is None else changed_ids.toDF("person_id")
        )
        updates = _diff_suppression_list(
            state_table.read(only=changed_ids), current, effective_time
        )
        suppression_table.merge(
            updates.withColumn("merge_no", F.lit(suppression_table.merges())),
            day=str(effective_time.date()),
        )

    def refresh_if_date_changed() -> datetime:
        effective_time = as_of or clock.now()
        if suppression_table.progress().get("day") != str(effective_time.date()):
            update_suppression_list(effective_time)
        return effective_time

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        merge_once(state_table, latest_changes(changes), batch_id)
        update_suppression_list(refresh_if_date_changed(), changes.select("id"))

    if not state_table.merges():
        state_table.merge(snapshot_to_inserts(job.records["person"]))
    refresh_if_date_changed()
    job.run_on_copies(
        job.read("person_changes").select(*tables.PRIVACY_STATE.names), process_batch
    )
    suppression_table.compact()
    return read_suppression_list(spark, job.folder)


def stream_change_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Count person changes and opt-outs that arrive over a day late, per sliding 7-day window.

    Returns one row per window in which a change took effect, keyed by its start date. Each change
    is counted once in each of the seven windows that contain it.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    is_late = is_later_by(F.col("received_at"), F.col("changed_at"), LATENESS_THRESHOLD)
    changes = job.read("person_changes").select(
        "change_id", "changed_at", is_late.alias("late"), is_opt_out().alias("opts_out")
    )
    table = tables.weekly_lag_table(spark, job.folder)

    def process_batch(new_changes: DataFrame, batch_id: int) -> None:
        weekly_counts = new_changes.groupBy(
            F.window("changed_at", "7 days", "1 day")
        ).agg(
            F.count("*").alias("changes"),
            F.count_if("late").alias("late_changes"),
            F.count_if(F.col("late") & F.col("opts_out")).alias("late_opt_outs"),
        )
        week_start = F.col("window.start").cast("date")
        merge_once(table, weekly_counts.withColumn("week_start", week_start), batch_id)

    job.run_on_copies(deduplicate_stream(changes), process_batch)
    return table.read()
