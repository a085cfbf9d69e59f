"""Incremental sessionisation of the status stream into registration sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import is_later_by
from rollbook.functions.text import coalesce_false
from rollbook.operators.joins import lookup_join
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.cohort import ENROLMENT_ID
from rollbook.sources.scratch import Materialiser, workspace
from rollbook.sources.tables import MergeTable
from rollbook.streaming import tables
from rollbook.streaming.intake import Intake, StreamJob, merge_once
from rollbook.streaming.lookups import with_enrolment_column

SESSION_GAP = timedelta(minutes=30)


def sessionise(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Group each person's activity into sessions, splitting on inactivity longer than `gap`.

    Spark's session windows would require a watermark and process a skewed key in a single task.
    """
    event_time = F.col("time")
    previous_time = F.col("previous")
    windowed = (
        SkewAwareWindow.of(activity, ["person_id"], [event_time, ENROLMENT_ID, "pos"])
        .with_previous("previous", event_time)
        .with_running_total(
            "session_no",
            coalesce_false(is_later_by(event_time, previous_time, gap)).cast("int"),
        )
    )
    return (
        windowed.rows.groupBy("person_id", "session_no")
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("*").alias("entries"),
            F.count_distinct(ENROLMENT_ID).alias("enrolments"),
        )
        .drop("session_no")
    )


def _collect_distinct_days(rows: DataFrame) -> list:
    """Collect the distinct days to the driver. This is safe because dates have low cardinality."""
    return [day for (day,) in rows.select("day").distinct().collect()]


def _padded_session_bounds(padding: timedelta) -> tuple[Column, Column]:
    return F.col("session_start") - padding, F.col("session_end") + padding


def _explode_by_day(sessions: DataFrame, padding: timedelta) -> DataFrame:
    days = F.sequence(
        *[bound.cast("date") for bound in _padded_session_bounds(padding)]
    )
    return sessions.withColumn("day", F.explode(days))


def _join_nearby_sessions(
    activity: DataFrame, sessions: DataFrame, padding: timedelta
) -> DataFrame:
    """Join each entry to the same person's sessions within `padding` of its event time."""
    same_day = lookup_join(
        activity, _explode_by_day(sessions, padding), ["person_id", "day"]
    )
    return same_day.where(F.col("time").between(*_padded_session_bounds(padding)))


def _compute_session_updates(
    new_entries: DataFrame,
    activity: MergeTable,
    sessions: MergeTable,
    gap: timedelta,
    materialize: Materialiser,
) -> DataFrame:
    """Return session upserts for `new_entries`, plus tombstones for the sessions they replace."""
    if not sessions.merges() or not (days := _collect_distinct_days(new_entries)):
        return sessionise(new_entries, gap)
    first_day, last_day = (
        F.lit(day).cast("timestamp_ntz") for day in (min(days), max(days))
    )
    overlaps_batch = (F.col("session_end") >= first_day - gap) & (
        F.col("session_start") < last_day + timedelta(days=1) + gap
    )
    candidates = materialize(
        sessions.read(only=new_entries.select("person_id"), where=overlaps_batch)
    )
    affected = materialize(
        _join_nearby_sessions(new_entries, candidates, gap)
        .select(*candidates.columns)
        .distinct()
    )
    same_day_entries = activity.read(
        where=F.col("day").isin(
            _collect_distinct_days(_explode_by_day(affected, timedelta()))
        )
    )
    existing_entries = _join_nearby_sessions(
        same_day_entries, affected, timedelta()
    ).select(*new_entries.columns)
    rebuilt = materialize(
        sessionise(materialize(new_entries.union(existing_entries).distinct()), gap)
    )
    replaced = affected.join(rebuilt, tables.SESSION_KEY, "left_anti")
    tombstones = replaced.select(*tables.SESSION_KEY, "session_end")
    return rebuilt.unionByName(tombstones, allowMissingColumns=True)


def stream_registration_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap: timedelta = SESSION_GAP,
    intake: Intake = Intake(),
) -> DataFrame:
    """Group each person's streamed status changes into registration sessions.

    Returns one row per session, with its start and end times and its entry and enrolment counts.
    Inactivity longer than `gap` ends a session.

    A late entry can merge two sessions, so each batch rebuilds those within `gap` of its entries.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    job.fix(gap_seconds=gap.total_seconds())
    activity = tables.activity_table(spark, job.folder)
    sessions = tables.sessions_table(spark, job.folder)

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        with workspace() as materialize:
            new_entries = materialize(
                with_enrolment_column(job.records, entries, "person_id").distinct()
            )
            # Sort by day to enable data skipping when later batches filter on it.
            merge_once(activity, new_entries.sortWithinPartitions("day"), batch_id)
            updates = _compute_session_updates(
                new_entries, activity, sessions, gap, materialize
            )
            versioned_updates = updates.withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            merge_once(sessions, versioned_updates, batch_id)

    event_time = F.col("stc_status_date")
    dated_entries = job.read("stc_statuses").where(event_time.isNotNull())
    columns = (
        ENROLMENT_ID,
        "pos",
        event_time.alias("time"),
        event_time.cast("date").alias("day"),
    )
    job.run_on_copies(dated_entries.select(*columns), process_batch)
    sessions.compact_if_worthwhile()
    return sessions.read().drop("batch")
