"""Build term cohorts from raw enrolments.

A *members* table has one row per person and request: `person_id`, `term_start`, `term_end`,
`as_of`, and any columns that identify the request. The rest of the directory is built on it.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.enrolments import (
    is_in_term_cohort,
    is_active_status,
    is_counted_level,
    is_current,
)
from rollbook.operators.joins import semi_join, lookup_join, reduce_duplicates
from rollbook.operators.partitions import aggregate_per_key, estimate_task_count
from rollbook.plans.requests import (
    DEFAULT_REQUEST,
    Request,
    get_request_times,
    create_requests_df,
    get_term_calendar,
)
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.records import Records, Source, open_records, cacheable

ENROLMENT_ID = "student_acad_cred_id"


def get_enrolments(records: Records) -> DataFrame:
    """Return all enrolments with normalised column names, without deduplicating."""
    return records["student_acad_cred"].select(
        ENROLMENT_ID,
        F.col("stc_person_id").alias("person_id"),
        F.col("stc_term").alias("term"),
        F.col("stc_acad_level").alias("level"),
        F.col("stc_start_date").alias("course_start"),
    )


def _estimate_join_tasks(records: Records) -> int | None:
    """Estimate the number of tasks needed to join all enrolments to their statuses."""
    return estimate_task_count(records["student_acad_cred"], records["stc_statuses"])


def is_countable(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether an enrolment has a person id and an academic level included in `policy`."""
    return F.col("person_id").isNotNull() & is_counted_level(policy.levels)


def get_calendar_enrolments(records: Records, condition: Column) -> DataFrame:
    """Return the enrolments that match `condition` and whose term is in the calendar."""
    return semi_join(
        get_enrolments(records).where(condition), get_term_calendar(records), ["term"]
    )


def get_countable_enrolments(
    records: Records, condition: Column | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return countable enrolments in calendar terms that match `condition`, regardless of status."""
    countable = is_countable(policy)
    return get_calendar_enrolments(
        records, countable if condition is None else countable & condition
    )


def get_active_enrolment_ids(
    statuses: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ids of enrolments whose current status is active. May contain duplicates."""
    is_active = is_active_status(policy.active_statuses)
    return statuses.where(is_current() & is_active).select(ENROLMENT_ID)


def filter_active(
    records: Records,
    enrolments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    num_tasks: int | None = None,
) -> DataFrame:
    """Filter `enrolments` to those whose current status is active."""
    active_ids = get_active_enrolment_ids(records["stc_statuses"], policy)
    return semi_join(enrolments, active_ids, [ENROLMENT_ID], num_tasks)


def with_active_flag(records: Records, enrolments: DataFrame) -> DataFrame:
    """Add an `active` flag indicating whether each enrolment's current status is active."""
    active_ids = get_active_enrolment_ids(records["stc_statuses"]).distinct()
    flagged = lookup_join(
        enrolments, active_ids.withColumn("active", F.lit(True)), [ENROLMENT_ID], "left"
    )
    return flagged.fillna(False, ["active"])


def get_active_enrolments(
    records: Records, condition: Column | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the countable enrolments that are currently active, without deduplicating."""
    countable = get_countable_enrolments(records, condition, policy)
    return filter_active(records, countable, policy, _estimate_join_tasks(records))


def aggregate_per_student(
    records: Records, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """`summarise` of all active enrolments, for a summary that never mixes two people."""
    countable = get_enrolments(records).where(is_countable())
    return aggregate_per_key(
        get_active_enrolments(records), ["person_id"], aggregate_fn, probe=countable
    )


@cacheable("student_acad_cred", "stc_statuses", "terms")
def _cluster_active_by_term(records: Records) -> DataFrame:
    """All active enrolments, in an order that lets a scan skip the terms nobody asks for."""
    return get_active_enrolments(records).sortWithinPartitions("term")


def get_attendance(records: Records, condition: Column | None = None) -> DataFrame:
    """Return the distinct (`term`, `person_id`) pairs that have an active enrolment."""
    return (
        get_active_enrolments(records, condition).select("term", "person_id").distinct()
    )


def matches_request(request: Request, request_times: dict[str, Column]) -> Column:
    """Return whether an enrolment's term and start date match `request`.

    `request_times` is the result of `get_request_times`.
    """
    main_term = F.lit(request.term)
    nc_term = F.lit(request.nc_term)
    return is_in_term_cohort(
        main_term, nc_term, request_times["term_start"], request_times["term_end"]
    )


def build_cohort(
    records: Records, request: Request, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the members table for a single request."""
    request_times = get_request_times(records, request)
    enrolments = get_countable_enrolments(
        records, matches_request(request, request_times), policy
    )
    # Leave the task count unset so this join can use the bucketing of a stored snapshot.
    person_ids = filter_active(records, enrolments, policy).select("person_id")
    return person_ids.distinct().withColumns(request_times)


def match_enrolments_to_requests(
    records: Records, requests: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join each active enrolment to every request that it matches.

    `requests` must have `main_term` and `nc_term`; other columns are passed through. Enrolments
    and statuses are read and joined once, regardless of the number of requests.
    """
    requested_terms = F.array_distinct(F.array("main_term", "nc_term"))
    requests_by_term = requests.withColumn("term", F.explode(requested_terms))
    if records.is_reusing:
        active = _cluster_active_by_term(records).where(
            F.lit(True) if condition is None else condition
        )
    else:
        candidates = semi_join(
            get_countable_enrolments(records, condition), requests_by_term, ["term"]
        )
        active = filter_active(records, candidates)
    joined = lookup_join(active, requests_by_term, ["term"])
    main_terms = get_term_calendar(records).withColumnRenamed("term", "main_term")
    is_in_cohort = is_in_term_cohort(
        *map(F.col, ("main_term", "nc_term", "term_start", "term_end"))
    )
    return lookup_join(joined, main_terms, ["main_term"]).where(is_in_cohort)


def build_cohorts(
    records: Records,
    requests: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Build the members table for a DataFrame of requests with `term`, `nc_term` and `as_of`.

    `keys` are the columns that identify a request. A request with an unknown term or a null
    `as_of` has no members.
    """
    dated_requests = requests.where(F.col("as_of").isNotNull()).withColumnRenamed(
        "term", "main_term"
    )
    members = match_enrolments_to_requests(records, dated_requests, condition)
    return members.select(
        "person_id", *keys, "term_start", "term_end", "as_of"
    ).distinct()


def build_request_cohorts(
    records: Records, requests: Mapping[int, Request]
) -> DataFrame:
    """Build the members table for a few requests, keyed by `request_id`, reading only their terms."""
    requests_df = create_requests_df(records["terms"].sparkSession, requests)
    terms = {
        code
        for request in requests.values()
        for code in (request.term, request.nc_term)
    }
    return build_cohorts(
        records, requests_df, ["request_id"], F.col("term").isin(sorted(terms - {None}))
    )


def build_term_cohorts(
    records: Records, as_of: datetime, condition: Column | None = None
) -> DataFrame:
    """Build the members table with one cohort per `term`, without adding a non-credit term."""
    members = lookup_join(
        get_attendance(records, condition), get_term_calendar(records), ["term"]
    )
    return members.withColumn("as_of", timestamp_ntz_lit(as_of))


def active_cohort(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the people actively enrolled in a term, before age and opt-out filtering.

    One row per `person_id`, whether or not it is in the person table. Students in the non-credit
    term are included if their course starts during the main term.
    """
    return build_cohort(open_records(spark, source), request, policy).select(
        "person_id"
    )


def current_entry(spark: SparkSession, source: Source) -> DataFrame:
    """Join each enrolment to its current status, dropping enrolments that have none.

    One row per enrolment, with its person, term, level and status unchanged from the source.
    """
    records = open_records(spark, source)
    join_keys = [ENROLMENT_ID]
    status_agg = F.min("stc_status").alias("status")
    current = records["stc_statuses"].where(is_current())
    statuses = aggregate_per_key(
        current, join_keys, lambda df: df.groupBy(*join_keys).agg(status_agg)
    )
    enrolments = reduce_duplicates(get_enrolments(records).drop("course_start"))
    return lookup_join(
        enrolments, statuses, join_keys, tasks=_estimate_join_tasks(records)
    ).distinct()
