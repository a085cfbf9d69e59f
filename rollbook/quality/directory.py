"""Data quality checks on the results of the directory's business rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.phones import phone_priority
from rollbook.functions.programs import offered_until, split_program_key
from rollbook.functions.text import is_blank
from rollbook.operators.joins import lookup_join
from rollbook.plans.cohort import build_cohort
from rollbook.plans.contact import get_printable_phones
from rollbook.plans.directory import build_directory_rows
from rollbook.plans.programs import PROGRAM_KEY, catalog, get_current_program_dates
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Source, open_records


def rejected_programs(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the student programs excluded from the directory, with the first applicable reason.

    The result has one row per rejected key, so that records staff can correct it.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    program_keys_df = records["student_programs"].select(
        PROGRAM_KEY, *split_program_key()
    )
    catalog_df = catalog(records).withColumn("catalogued", F.lit(True))
    dates_df = get_current_program_dates(records).withColumn("dated", F.lit(True))
    start_date = F.col("start_date")
    reason = (
        F.when(F.col("program_code") == "", "short_key")
        .when(F.col("catalogued").isNull(), "unknown_program")
        .when(F.col("dated").isNull(), "no_current_dates")
        .when(start_date.isNull(), "no_start")
        .when(F.col("catalog_start").isNull(), "no_catalog_start")
        .when(start_date < F.col("catalog_start"), "before_catalog")
        .when(start_date > offered_until(timestamp_ntz_lit(as_of)), "after_catalog")
    )
    return (
        lookup_join(program_keys_df, catalog_df, ["program_code"], "left")
        .join(dates_df, PROGRAM_KEY, "left")
        .select(PROGRAM_KEY, "person_id", "program_code", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def phone_priority_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Show whose printed number would change if unlisted phone types came last, not first.

    One row per person for whom the two orders choose different numbers, with both choices.
    """

    def top_ranked_phone(priority: Column) -> Column:
        return F.min(
            F.struct(priority, "pos", "personal_phone_type", "personal_phone_number")
        )

    return (
        get_printable_phones(open_records(spark, source))
        .groupBy("person_id")
        .agg(
            top_ranked_phone(phone_priority()).alias("printed"),
            top_ranked_phone(phone_priority(unlisted_last=True)).alias("alternative"),
        )
        .select(
            "person_id",
            F.col("printed.personal_phone_type").alias("printed_type"),
            F.col("printed.personal_phone_number").alias("printed_phone"),
            F.col("alternative.personal_phone_type").alias("alternative_type"),
            F.col("alternative.personal_phone_number").alias("alternative_phone"),
        )
        .where(F.col("printed_phone") != F.col("alternative_phone"))
    )


def contact_gaps(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Count listed people per program with no usable address, no phone, or multiple rows.

    A usable address has a first line and a city, and `unreachable` people have neither an address
    nor a phone. People without a program are counted under the code ''.
    """
    records = open_records(spark, source)
    no_address = F.col("no_address")
    no_phone = F.col("no_phone")
    return (
        build_directory_rows(records, build_cohort(records, request))
        .groupBy("program_code", "person_id")
        .agg(
            F.bool_and(is_blank("address_line1") | is_blank("city")).alias(
                "no_address"
            ),
            F.bool_and(is_blank("phone")).alias("no_phone"),
            F.count("*").alias("rows"),
        )
        .groupBy("program_code")
        .agg(
            F.count("*").alias("people"),
            F.count_if(no_address).alias("no_address"),
            F.count_if(no_phone).alias("no_phone"),
            F.count_if(no_address & no_phone).alias("unreachable"),
            F.count_if(F.col("rows") > 1).alias("printed_twice"),
        )
    )
