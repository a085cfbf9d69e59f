"""Reports on directory releases. Withheld people are excluded from all of them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalise_whitespace
from rollbook.operators.grouping import compute_subtotals
from rollbook.plans.cohort import build_cohort, build_request_cohorts
from rollbook.plans.contact import ADDRESS_COLUMNS, with_address
from rollbook.plans.people import get_releasable_members
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Records, Source, open_records

# The release that precedes the default request.
DEFAULT_EARLIER_REQUEST = Request("F22/23", "N22/23", datetime(2022, 10, 3, 9, 30))


def _get_directory_addresses(records: Records, request: Request) -> DataFrame:
    return with_address(
        records, get_releasable_members(records, build_cohort(records, request))
    )


def release_diff(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    earlier_request: Request = DEFAULT_EARLIER_REQUEST,
) -> DataFrame:
    """Compare two releases to show a repeat requester the additions, removals and program changes.

    Returns one row per person listed in either release. `change_kind` is added, removed,
    program_changed or kept. A program column is null if that release does not list the person.
    """
    records = open_records(spark, source)
    members = build_request_cohorts(records, {0: earlier_request, 1: request})
    old_program, new_program = (
        F.max(F.when(F.col("request_id") == i, F.col("program_code"))) for i in (0, 1)
    )
    change_kind = (
        F.when(old_program.isNull(), "added")
        .when(new_program.isNull(), "removed")
        .when(old_program != new_program, "program_changed")
        .otherwise("kept")
    )
    return (
        get_releasable_members(records, with_program(records, members))
        .groupBy("person_id")
        .agg(
            change_kind.alias("change_kind"),
            old_program.alias("old_program"),
            new_program.alias("new_program"),
        )
    )


def household_mailing_list(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Deduplicate a release to one mailing label per address, normalising case and whitespace.

    Returns one row per address with a non-empty first line, in upper case. `people` counts the
    listed people at the address, and `addressee_id` is their lowest person id.
    """
    normalised_cols = [
        F.upper(normalise_whitespace(name)).alias(name) for name in ADDRESS_COLUMNS
    ]
    return (
        _get_directory_addresses(open_records(spark, source), request)
        .select("person_id", *normalised_cols)
        .where(F.col("address_line1") != "")
        .distinct()
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.count("*").alias("people"), F.min("person_id").alias("addressee_id"))
    )


def directory_geography(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Count the listed people by country, state and city, with subtotals.

    `grain` is city, state, country or total, and rolled-up columns are null. Locations are grouped
    as they appear in the directory, so '' is the home country.
    """
    grains = {
        "city": ["country", "state", "city"],
        "state": ["country", "state"],
        "country": ["country"],
        "total": [],
    }
    addresses = _get_directory_addresses(open_records(spark, source), request)
    return compute_subtotals(addresses, grains, people=F.count_distinct("person_id"))
