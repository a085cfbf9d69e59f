"""Diagnostic views for program validation, ranking and selection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import days_between, timestamp_ntz_lit, overlaps
from rollbook.functions.programs import (
    held_until,
    extract_person_id,
    extract_program_code,
    split_program_key,
    started_while_offered,
)
from rollbook.plans.cohort import build_cohort
from rollbook.plans.people import get_releasable_members, people
from rollbook.plans.programs import (
    PROGRAM_KEY,
    best_program,
    catalogued_programs,
    get_dated_programs,
    program_ranking,
    get_request_programs,
    term_distance,
    with_program,
)
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Source, open_records


def program_key_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Split each student program key into a person ID and a program code."""
    return open_records(spark, source)["student_programs"].select(
        "*", *split_program_key()
    )


def keys_per_length(spark: SparkSession, source: Source) -> DataFrame:
    """Count program keys by right-trimmed length to help detect truncated keys."""
    keys = open_records(spark, source)["student_programs"]
    length = F.length(F.rtrim(PROGRAM_KEY)).alias("key_length")
    return keys.groupBy(length).agg(F.count("*").alias("key_count"))


def keys_per_person(spark: SparkSession, source: Source) -> DataFrame:
    """Count program keys per person, including invalid keys."""
    keys = open_records(spark, source)["student_programs"]
    return keys.groupBy(extract_person_id().alias("person_id")).agg(
        F.count("*").alias("key_count")
    )


def keys_per_program(spark: SparkSession, source: Source) -> DataFrame:
    """Count keys per program code, including codes missing from the catalog."""
    keys = open_records(spark, source)["student_programs"]
    return keys.groupBy(extract_program_code().alias("program_code")).agg(
        F.count("*").alias("key_count")
    )


def current_program_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current start and end dates of each student program that has them."""
    return get_dated_programs(open_records(spark, source))


def closed_program_periods(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each program's effective date range; open-ended programs end at `as_of`."""
    as_of = as_of or clock.now()
    effective_end = held_until(timestamp_ntz_lit(as_of)).alias("held_until")
    return current_program_dates(spark, source).select(
        PROGRAM_KEY, "start_date", effective_end
    )


def program_durations(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each program's duration in days; negative values should be investigated."""
    as_of = as_of or clock.now()
    duration_days = days_between(F.col("start_date"), F.col("held_until")).alias(
        "days_held"
    )
    return closed_program_periods(spark, source, as_of).select(
        PROGRAM_KEY, duration_days
    )


def programs_with_catalog_periods(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each valid program's start date and the catalog period that contains it."""
    as_of = as_of or clock.now()
    programs = catalogued_programs(open_records(spark, source))
    valid_programs = programs.where(started_while_offered(timestamp_ntz_lit(as_of)))
    return valid_programs.select(
        PROGRAM_KEY, "start_date", "catalog_start", "catalog_end"
    )


def programs_held_in_term(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the valid programs that overlap the requested term."""
    program_period = F.col("start_date"), held_until(F.col("as_of"))
    overlaps_term = overlaps(*program_period, F.col("term_start"), F.col("term_end"))
    programs = get_request_programs(open_records(spark, source), request)
    return programs.where(overlaps_term).select(PROGRAM_KEY, "start_date", "end_date")


def program_start_gaps(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the absolute gap in days between each valid program's start and the term start."""
    gap = F.abs(days_between(F.col("start_date"), F.col("term_start"))).alias(
        "gap_days"
    )
    return get_request_programs(open_records(spark, source), request).select(
        PROGRAM_KEY, gap
    )


def program_distances(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return each valid program's distance from the term: 0 on overlap, else the start date gap."""
    programs = get_request_programs(open_records(spark, source), request)
    return programs.select(PROGRAM_KEY, term_distance().alias("distance_days"))


def unprinted_programs(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the valid programs ranked below each person's top program."""
    return program_ranking(spark, source, request).where(F.col("program_rank") > 1)


def first_and_second_programs(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the code and term distance of each person's top two programs."""
    agg_exprs = [
        F.max(F.when(F.col("program_rank") == rank, F.col(name))).alias(prefix + name)
        for rank, prefix in ((1, ""), (2, "next_"))
        for name in ("program_code", "distance_days")
    ]
    return program_ranking(spark, source, request).groupBy("person_id").agg(*agg_exprs)


def printed_programs(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return each person's top-ranked program for the term, or null if none is valid."""
    records = open_records(spark, source)
    person_ids = people(records).select("person_id")
    return person_ids.join(best_program(spark, records, request), "person_id", "left")


def cohort_programs(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the selected program for each cohort member, including those excluded from release."""
    records = open_records(spark, source)
    members = with_program(records, build_cohort(records, request))
    return members.select("person_id", "program_code", "program_title")


def release_order(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return released people in output order, to trace a directory row back to its person ID."""
    records = open_records(spark, source)
    releasable = get_releasable_members(
        records, with_program(records, build_cohort(records, request))
    )
    sort_columns = ["catalog_title", "last_name", "first_name", "person_id"]
    return releasable.select(*sort_columns).orderBy(*sort_columns)
