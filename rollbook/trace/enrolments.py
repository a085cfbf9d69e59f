"""Diagnostic views for enrolment filters and cohort membership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import is_counted_level
from rollbook.functions.people import display_name
from rollbook.operators.joins import lookup_join, union_all
from rollbook.plans.cohort import (
    ENROLMENT_ID,
    get_active_enrolments,
    build_cohort,
    get_enrolments,
    matches_request,
    filter_active,
)
from rollbook.plans.people import people
from rollbook.plans.requests import (
    DEFAULT_REQUEST,
    Request,
    get_request_times,
    get_term_calendar,
)
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import DIRECTORY_TABLES


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each source table to help detect incomplete loads."""
    records = open_records(spark, source)
    return union_all(
        records[table].agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in DIRECTORY_TABLES
    )


def complete_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments with a non-null person ID and term."""
    return get_enrolments(open_records(spark, source)).dropna(
        subset=["person_id", "term"]
    )


def counted_level_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments at an eligible academic level."""
    return get_enrolments(open_records(spark, source)).where(is_counted_level())


def currently_active_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments whose current status is active, regardless of level or term."""
    records = open_records(spark, source)
    return filter_active(records, get_enrolments(records))


def enrolments_with_term_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Join enrolments to their term dates, dropping those with an unknown term."""
    records = open_records(spark, source)
    return lookup_join(get_enrolments(records), get_term_calendar(records), ["term"])


def named_term_enrolments(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return enrolments in the request's main or non-credit term, flagging the main term."""
    term = F.col("term")
    enrolments = get_enrolments(open_records(spark, source)).where(
        term.isin(request.term, request.nc_term)
    )
    return enrolments.withColumn("is_main_term", term == request.term)


def courses_starting_in_term(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return enrolments from any term whose course starts during the requested term."""
    records = open_records(spark, source)
    times = get_request_times(records, request)
    starts_in_term = F.col("course_start").between(
        times["term_start"], times["term_end"]
    )
    return get_enrolments(records).where(starts_in_term)


def enrolments_under_request(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return enrolments matching the request's term filter, regardless of level or status."""
    records = open_records(spark, source)
    return get_enrolments(records).where(
        matches_request(request, get_request_times(records, request))
    )


def course_start_offsets(
    spark: SparkSession, source: Source, term: str = DEFAULT_REQUEST.term
) -> DataFrame:
    """Return the days from term start to each course start, to help detect mistyped years."""
    records = open_records(spark, source)
    in_term = F.col("term") == term
    term_start = get_term_calendar(records).where(in_term).select("term_start").scalar()
    offset = days_between(term_start, F.col("course_start"))
    return (
        get_enrolments(records)
        .where(in_term)
        .select(ENROLMENT_ID, offset.alias("days_into_term"))
    )


def ever_active_people(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cohort candidates: people with an active enrolment in any term."""
    return (
        get_active_enrolments(open_records(spark, source))
        .select("person_id")
        .distinct()
    )


def cohort_names(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the names of cohort members with a person record, before release filters apply."""
    records = open_records(spark, source)
    members = people(records).join(
        build_cohort(records, request), "person_id", "left_semi"
    )
    return members.select("person_id", *display_name())
