"""Select each person's address and phone number for the directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.phones import is_printable_phone, phone_priority
from rollbook.functions.text import coalesce_empty
from rollbook.operators.grouping import first_per_group
from rollbook.operators.joins import left_join_skewed, lookup_join
from rollbook.plans.people import people
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.records import Records, Source, open_records, cacheable

ADDRESS_COLUMNS = ["address_line1", "address_line2", "city", "state", "zip", "country"]


def with_country_name(
    records: Records, df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `country_name` for the code in `country`; null for a domestic or unknown code."""
    foreign_countries = records["countries"].where(
        ~F.col("countries_id").isin(*policy.domestic_countries)
    )
    country_names = foreign_countries.select(
        F.col("countries_id").alias("country"), F.col("ctry_desc").alias("country_name")
    )
    return lookup_join(df, country_names, ["country"], "left")


def with_address(
    records: Records, persons: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Replace `preferred_address` with `ADDRESS_COLUMNS`, using empty strings for missing values.

    The address view has no unique key. Each row matching the person id and address id produces an
    output row, so conflicts in the source remain visible in the result.
    """
    join_keys = ["person_id", "preferred_address"]
    addresses = records["person_addresses_view"].toDF(*join_keys, *ADDRESS_COLUMNS)
    address_exprs = {name: coalesce_empty(name) for name in ADDRESS_COLUMNS}
    return (
        with_country_name(
            records, left_join_skewed(persons, addresses, join_keys), policy
        )
        .withColumns(address_exprs | {"country": coalesce_empty("country_name")})
        .select(*persons.columns, *ADDRESS_COLUMNS)
        .drop("preferred_address")
    )


def get_printable_phones(
    records: Records, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `perphone` rows eligible for the directory, keyed by `person_id`."""
    is_printable = is_printable_phone(policy.excluded_phone_types)
    return records["perphone"].where(is_printable).withColumnRenamed("id", "person_id")


def select_best_phones(records: Records, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Select one eligible `perphone` row per person, by type priority and then lowest position."""
    order = [phone_priority(policy.ranked_phone_types), "pos"]
    return first_per_group(get_printable_phones(records, policy), ["person_id"], order)


@cacheable("perphone")
def chosen_phones(records: Records, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the selected `phone` and `phone_type` for each person with an eligible number."""
    return select_best_phones(records, policy).select(
        "person_id",
        F.col("personal_phone_number").alias("phone"),
        F.col("personal_phone_type").alias("phone_type"),
    )


def with_phone(
    records: Records, persons: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each person's selected `phone`, or an empty string if there is none."""
    phones = chosen_phones(records, policy).select("person_id", "phone")
    return persons.join(phones, "person_id", "left").withColumn(
        "phone", coalesce_empty("phone")
    )


def preferred_address(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each person's preferred address, with a country name for foreign addresses only.

    One row per matching address row, or one row with empty address columns if there is no match.
    """
    records = open_records(spark, source)
    return with_address(
        records, people(records).select("person_id", "preferred_address"), policy
    )


def best_phone(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select one phone number per person, preferring unranked types, then home, then mobile.

    Fax, business and untyped numbers are excluded, and ties are broken by lowest list position.
    People without an eligible number are omitted.
    """
    return chosen_phones(open_records(spark, source), policy)
