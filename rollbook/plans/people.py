"""Release eligibility and display names for people in the directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.people import (
    age_years,
    birthdate_and_age,
    display_name,
    is_releasable,
)
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.records import Records, Source, open_records


def people(records: Records) -> DataFrame:
    """Return the person table, keyed by `person_id`."""
    return records["person"].withColumnRenamed("id", "person_id")


def get_releasable_members(
    records: Records, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return members eligible for release, with display name, age and `preferred_address`."""
    as_of = F.col("as_of")
    return (
        members.join(people(records), "person_id")
        .where(is_releasable(as_of, policy))
        .select(
            *members.columns,
            *display_name(),
            *birthdate_and_age(as_of),
            "preferred_address"
        )
    )


def display_name_and_age(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each person's display name, birth date and age, regardless of release eligibility.

    One row per person. Names keep their original whitespace and case, and a future birth date
    gives an age of zero or less.
    """
    as_of = as_of or clock.now()
    persons = people(open_records(spark, source))
    return persons.select(
        "person_id", *display_name(), *birthdate_and_age(timestamp_ntz_lit(as_of))
    )


def releasable(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the adults who have not opted out, regardless of enrolment.

    One row per person, with their `age`. People with a missing birth date are excluded.
    """
    as_of = as_of or clock.now()
    as_of_col = timestamp_ntz_lit(as_of)
    return (
        people(open_records(spark, source))
        .where(is_releasable(as_of_col, policy))
        .select("person_id", age_years(F.col("birth_date"), as_of_col).alias("age"))
    )
