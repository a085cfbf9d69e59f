"""Diagnostic views for address and phone number selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.phones import phone_priority
from rollbook.functions.text import coalesce_empty
from rollbook.operators.joins import left_join_skewed
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.contact import (
    ADDRESS_COLUMNS,
    select_best_phones,
    get_printable_phones,
    with_country_name,
    with_phone,
)
from rollbook.plans.people import people
from rollbook.sources.records import Source, open_records


def address_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw address view after validating its schema."""
    return open_records(spark, source, check_all=True)["person_addresses_view"]


def blanked_address_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all addresses, preferred or not, with nulls as empty strings as in a release."""
    addresses = open_records(spark, source)["person_addresses_view"]
    return addresses.withColumns(
        {name: coalesce_empty(name) for name in ADDRESS_COLUMNS}
    )


def address_country_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the country code and display name for each address row."""
    records = open_records(spark, source)
    addresses = with_country_name(records, records["person_addresses_view"])
    return addresses.select(
        "id", "address_id", "country", coalesce_empty("country_name").alias("label")
    )


def addresses_per_country_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Count address rows by the reason their country is printed or left blank."""
    records = open_records(spark, source)
    kind = (
        F.when(F.col("country").isNull(), "no_code")
        .when(F.col("country").isin(*policy.DOMESTIC_COUNTRIES), "domestic")
        .when(F.col("country_name").isNull(), "no_name")
        .otherwise("printed")
    )
    addresses = with_country_name(records, records["person_addresses_view"])
    return addresses.groupBy(kind.alias("kind")).agg(F.count("*").alias("row_count"))


def preferred_address_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each person's preferred address matches one of their own address rows."""
    records = open_records(spark, source)
    join_keys = ["person_id", "preferred_address"]
    addresses = records["person_addresses_view"].select(
        "id", "address_id", "country", F.lit(True)
    )
    joined = left_join_skewed(
        people(records).select(*join_keys),
        addresses.toDF(*join_keys, "country", "found"),
        join_keys,
    )
    return joined.fillna(False, ["found"])


def preferred_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each preferred address's country code and, if foreign, its country name."""
    records = open_records(spark, source)
    addresses = with_country_name(records, preferred_address_matches(spark, records))
    return addresses.select("person_id", "country", "country_name")


def eligible_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the phone rows eligible for the directory."""
    return get_printable_phones(open_records(spark, source))


def phone_type_priorities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the priority and row count of each eligible phone type; lower values rank first."""
    by_type = eligible_phones(spark, source).groupBy("personal_phone_type")
    return by_type.agg(
        phone_priority().alias("priority"), F.count("*").alias("row_count")
    )


def phone_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each person's eligible phones by priority, then position, to explain the selection."""
    phones = eligible_phones(spark, source)
    window = SkewAwareWindow.of(
        phones, ["person_id"], [phone_priority(), "pos"], distinct=True
    )
    return window.with_row_number("phone_rank").rows


def first_and_second_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's selected and second-ranked phone numbers."""
    number = F.col("personal_phone_number")
    rank = F.col("phone_rank")
    return (
        phone_ranking(spark, source)
        .groupBy("person_id")
        .agg(
            F.max(F.when(rank == 1, number)).alias("phone"),
            F.max(F.when(rank == 2, number)).alias("next_phone"),
        )
    )


def winning_phone_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source row, including its position, for each selected phone number."""
    return select_best_phones(open_records(spark, source))


def printed_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's selected phone number, or an empty string if there is none."""
    records = open_records(spark, source)
    return with_phone(records, people(records).select("person_id"))
