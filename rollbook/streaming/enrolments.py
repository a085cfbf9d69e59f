"""Streaming jobs that maintain tables from enrolments and their statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.enrolments import is_active_status
from rollbook.functions.text import coalesce_false
from rollbook.plans.cohort import (
    ENROLMENT_ID,
    get_active_enrolment_ids,
    get_enrolments,
    is_countable,
    matches_request,
)
from rollbook.plans.requests import (
    DEFAULT_REQUEST,
    Request,
    get_request_times,
    get_term_calendar,
)
from rollbook.streaming import tables
from rollbook.streaming.intake import Intake, StreamJob, deduplicate_stream, merge_once
from rollbook.streaming.lookups import with_enrolment_column


def _get_newly_qualified_enrolments(
    enrolments: DataFrame, active_ids: DataFrame
) -> DataFrame:
    """Emit each enrolment once, as soon as both its row and an active status have arrived.

    Aggregating the union of both streams needs one state row per enrolment and collapses
    duplicates before the shuffle. A stream-stream join would keep every duplicate in state and
    fan out on them.
    """
    events = enrolments.unionByName(active_ids, allowMissingColumns=True)
    batch_time = F.col("batch_time")
    is_status = F.col("person_id").isNull()
    enrolment_seen_at = F.min(F.when(~is_status, batch_time))
    status_seen_at = F.min(F.when(is_status, batch_time))
    is_new = status_seen_at.isNotNull() & (
        F.greatest(enrolment_seen_at, status_seen_at) == F.max(batch_time)
    )
    return (
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy(ENROLMENT_ID)
        .agg(F.max("person_id").alias("person_id"), is_new.alias("new"))
        .where(F.col("person_id").isNotNull() & F.col("new"))
    )


def stream_active_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain a term's cohort from enrolments and statuses that arrive in either order.

    Returns one row per member, with their number of qualifying `enrolments`.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    job.fix(term=request.term, nc_term=request.nc_term)
    enrolments = get_enrolments(
        job.records.replacing(student_acad_cred=job.read("student_acad_cred"))
    )
    requested_terms = get_term_calendar(job.records).where(
        F.col("term").isin(request.term, request.nc_term)
    )
    requested_enrolments = (
        enrolments.where(
            is_countable()
            & matches_request(request, get_request_times(job.records, request))
        )
        .join(F.broadcast(requested_terms), "term", "left_semi")
        .select(ENROLMENT_ID, "person_id")
    )
    active_ids = get_active_enrolment_ids(job.read("stc_statuses"))
    table = tables.cohort_table(spark, job.folder)

    def process_batch(qualified: DataFrame, batch_id: int) -> None:
        counts = qualified.groupBy("person_id").agg(F.count("*").alias("enrolments"))
        merge_once(table, counts, batch_id)

    job.run_on_copies(
        _get_newly_qualified_enrolments(requested_enrolments, active_ids), process_batch
    )
    table.compact_if_worthwhile()
    return table.read()


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain each enrolment's latest status by status date, regardless of arrival order.

    Returns one row per enrolment seen. Dated entries take precedence over undated ones, and ties
    are broken by the lowest position.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    table = tables.latest_status_table(spark, job.folder)

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        merge_once(table, tables.latest_entries(entries), batch_id)

    job.run(job.read("stc_statuses"), process_batch)
    table.compact_if_worthwhile()
    return table.read().withColumn("is_active", coalesce_false(is_active_status()))


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Count registrations and other status changes per term and day as they stream in.

    Each dated entry is counted once, under its status date and its enrolment's term, even if it
    is late or duplicated. Returns the counts of active and other statuses.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    table = tables.daily_counts_table(spark, job.folder)
    dated_entries = (
        job.read("stc_statuses")
        .select(
            ENROLMENT_ID,
            "pos",
            F.col("stc_status_date").cast("date").alias("day"),
            coalesce_false(is_active_status()).alias("active"),
        )
        .dropna(subset=["day"])
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        counts = (
            with_enrolment_column(job.records, entries, "term")
            .groupBy("term", "day")
            .agg(
                F.count_if("active").alias("active_entries"),
                F.count_if(~F.col("active")).alias("other_entries"),
            )
        )
        merge_once(table, counts, batch_id)

    job.run_on_copies(deduplicate_stream(dated_entries), process_batch)
    return table.read()
