"""Diagnostic views for release eligibility and the derivation of names and ages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import date_key, timestamp_ntz_lit
from rollbook.functions.people import (
    age_years,
    birthdate_and_age,
    display_name,
    has_directory_opt_out,
    has_privacy_hold,
    is_adult,
    is_releasable,
    preferred_first_name,
)
from rollbook.plans.directory import COLUMN_LABELS
from rollbook.plans.people import people
from rollbook.sources.records import Source, open_records

# Sentinel value entered for unknown birth dates.
PLACEHOLDER_BIRTH_DATE = datetime(1900, 1, 1)


def printed_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's display name."""
    return people(open_records(spark, source)).select("person_id", *display_name())


def first_name_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's preferred first name and its source column."""
    name_columns = ("person_chosen_first_name", "nickname", "first_name")
    source_column = F.coalesce(
        *[F.when(F.col(name).isNotNull(), name) for name in name_columns]
    )
    return people(open_records(spark, source)).select(
        "person_id",
        preferred_first_name().alias("first_name"),
        source_column.alias("taken_from"),
    )


def labelled_people(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the name, birth date and age of releasable people, using release column labels."""
    as_of = as_of or clock.now()
    now = timestamp_ntz_lit(as_of)
    releasable = people(open_records(spark, source)).where(is_releasable(now))
    return releasable.select(
        *display_name(), *birthdate_and_age(now)
    ).withColumnsRenamed(COLUMN_LABELS)


def without_directory_opt_out(spark: SparkSession, source: Source) -> DataFrame:
    """Return people who have not opted out of the directory, with the raw flag value."""
    eligible = people(open_records(spark, source)).where(~has_directory_opt_out())
    return eligible.select("person_id", "directory_flag")


def without_privacy_hold(spark: SparkSession, source: Source) -> DataFrame:
    """Return people who have no privacy hold, with the raw flag value."""
    eligible = people(open_records(spark, source)).where(~has_privacy_hold())
    return eligible.select("person_id", "privacy_flag")


def known_adults(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return people who meet the minimum age, with the raw birth date."""
    as_of = as_of or clock.now()
    adults = people(open_records(spark, source)).where(
        is_adult(timestamp_ntz_lit(as_of))
    )
    return adults.select("person_id", "birth_date")


def implausible_births(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return placeholder and future birth dates. Minors with a placeholder pass the age check."""
    as_of = as_of or clock.now()
    birth_date = F.col("birth_date")
    is_implausible = (
        birth_date.cast("date") <= timestamp_ntz_lit(PLACEHOLDER_BIRTH_DATE)
    ) | (birth_date > timestamp_ntz_lit(as_of))
    return (
        people(open_records(spark, source))
        .where(is_implausible)
        .select("person_id", birth_date)
    )


def ages(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each person's age in completed years."""
    as_of = as_of or clock.now()
    age = age_years(F.col("birth_date"), timestamp_ntz_lit(as_of))
    return people(open_records(spark, source)).select("person_id", age.alias("age"))


def people_per_age(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count people by age to show how many are near the minimum age."""
    as_of = as_of or clock.now()
    return ages(spark, source, as_of).groupBy("age").agg(F.count("*").alias("people"))


def people_per_birthday(spark: SparkSession, source: Source) -> DataFrame:
    """Count people by birth date; placeholder dates show up as outliers."""
    birth_date = F.col("birth_date").cast("date").alias("birthdate")
    return (
        people(open_records(spark, source))
        .groupBy(birth_date)
        .agg(F.count("*").alias("people"))
    )


def birth_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's birth date as the yyyymmdd integer key used to calculate age."""
    birth_key = date_key(F.col("birth_date")).alias("birth_key")
    return people(open_records(spark, source)).select("person_id", birth_key)


def age_workings(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the date key difference used to calculate each age; 180000 or more is an adult."""
    as_of = as_of or clock.now()
    difference = date_key(timestamp_ntz_lit(as_of)) - F.col("birth_key")
    return birth_date_keys(spark, source).withColumn("key_difference", difference)
