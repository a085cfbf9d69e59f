"""Validate and rank student programs, and select one per person for the directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.enrolments import is_current
from rollbook.functions.programs import (
    held_until,
    interval_distance,
    extract_person_id,
    split_program_key,
    started_while_offered,
)
from rollbook.functions.text import coalesce_empty
from rollbook.operators.grouping import first_per_group
from rollbook.operators.joins import lookup_join, aggregate_details
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.requests import DEFAULT_REQUEST, Request, get_request_times
from rollbook.sources.records import Records, Source, open_records, cacheable

PROGRAM_KEY = "student_programs_id"


def catalog(records: Records) -> DataFrame:
    """Return each `program_code` with its title and the period in which it is offered."""
    return records["acad_programs"].select(
        F.col("acad_programs_id").alias("program_code"),
        F.col("acpg_title").alias("program_title"),
        F.col("acpg_start_date").alias("catalog_start"),
        F.col("acpg_end_date").alias("catalog_end"),
    )


def get_current_program_dates(records: Records) -> DataFrame:
    """Return one row per student program key with its current `start_date` and `end_date`."""
    current_dates = records["stpr_dates"].where(is_current())
    return current_dates.groupBy(PROGRAM_KEY).agg(
        F.min("stpr_start_date").alias("start_date"),
        F.min("stpr_end_date").alias("end_date"),
    )


def get_dated_programs(records: Records) -> DataFrame:
    """Return student programs that have current dates, parsing the key into person and program code."""
    program_keys = records["student_programs"].where(F.length(PROGRAM_KEY) > 1)
    return (
        get_current_program_dates(records)
        .join(program_keys, PROGRAM_KEY, "left_semi")
        .select(PROGRAM_KEY, *split_program_key(), "start_date", "end_date")
    )


@cacheable("student_programs", "stpr_dates", "acad_programs")
def catalogued_programs(records: Records) -> DataFrame:
    """Join the student programs that have current dates to their catalog entries."""
    return lookup_join(get_dated_programs(records), catalog(records), ["program_code"])


def get_valid_programs(records: Records, as_of: datetime) -> DataFrame:
    """Return the student programs that started while their catalog entry was in effect."""
    return (
        catalogued_programs(records)
        .where(started_while_offered(timestamp_ntz_lit(as_of)))
        .select(
            PROGRAM_KEY,
            "person_id",
            "program_code",
            "program_title",
            "start_date",
            "end_date",
        )
    )


def _get_program_person_ids(records: Records) -> DataFrame:
    """Extract the person id from each program key, as a cheap probe for hot key detection."""
    return records["student_programs"].select(extract_person_id().alias("person_id"))


def window_by_person(
    records: Records, programs: DataFrame, *order: Column | str
) -> SkewAwareWindow:
    """Build a window over `programs`, partitioned by person and sorted by `order`, then program key."""
    return SkewAwareWindow.of(
        programs,
        ["person_id"],
        [*order, PROGRAM_KEY],
        probe=_get_program_person_ids(records),
    )


def term_distance() -> Column:
    """Return a program's distance from the term. Requires program dates, term bounds and `as_of`."""
    program_interval = F.col("start_date"), held_until(F.col("as_of"))
    return interval_distance(*program_interval, F.col("term_start"), F.col("term_end"))


def _relevance_order() -> list[Column]:
    """Return the program ranking columns. Programs overlapping the term rank by earliest start."""
    return [term_distance(), F.col("start_date"), F.col("program_code")]


def get_request_programs(records: Records, request: Request) -> DataFrame:
    """Return the valid programs with the request's term bounds and `as_of` added."""
    request = request.timed()
    return get_valid_programs(records, request.as_of).withColumns(
        get_request_times(records, request)
    )


def with_program(records: Records, members: DataFrame) -> DataFrame:
    """Add each member's most relevant program for their own term and `as_of`.

    `program_code` and `program_title` are empty strings if there is none. `catalog_title` stays
    null because it is the directory's sort key.
    """
    candidate = F.when(
        started_while_offered(F.col("as_of")),
        F.struct(*_relevance_order(), "program_title"),
    )
    best_agg = F.min(candidate).alias("best")
    programs = catalogued_programs(records)
    return aggregate_details(
        members, programs, ["person_id"], best_agg, _get_program_person_ids(records)
    ).select(
        *members.columns,
        coalesce_empty("best.program_code").alias("program_code"),
        coalesce_empty("best.program_title").alias("program_title"),
        F.col("best.program_title").alias("catalog_title"),
    )


def valid_programs(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the student programs that started while their catalog entry was in effect.

    One row per program key, with its person, code, title and current dates. An open-ended catalog
    entry is in effect until `as_of`, so a program that starts later is not valid yet.
    """
    as_of = as_of or clock.now()
    return get_valid_programs(open_records(spark, source), as_of)


def program_ranking(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Rank each person's valid programs for a term, to explain which one the directory selects.

    `distance_days` is 0 if the program overlaps the term, otherwise the number of days between
    their start dates. `program_rank` is ordered by distance, then start date, code and key.
    """
    records = open_records(spark, source)
    relevance_window = window_by_person(
        records, get_request_programs(records, request), *_relevance_order()
    )
    return relevance_window.with_row_number("program_rank").rows.select(
        PROGRAM_KEY,
        "person_id",
        "program_code",
        term_distance().alias("distance_days"),
        F.col("program_rank").cast("int"),
    )


def best_program(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Select each person's most relevant program for a term, which may be a past or future one.

    One row per person with a valid program, regardless of enrolment: the top-ranked program in
    `program_ranking`.
    """
    programs = get_request_programs(open_records(spark, source), request).select(
        "person_id",
        "program_code",
        "program_title",
        F.struct(*_relevance_order()).alias("relevance"),
    )
    return first_per_group(programs, ["person_id"], ["relevance"]).drop("relevance")
