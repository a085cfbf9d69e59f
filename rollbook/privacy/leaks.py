"""Detect cases where a policy-compliant release still exposes someone who opted out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.people import is_opted_out
from rollbook.functions.phones import phone_digits
from rollbook.functions.text import coalesce_empty, normalise_whitespace
from rollbook.identity.contacts import contact_points
from rollbook.identity.duplicates import duplicate_person_clusters
from rollbook.operators.joins import semi_join, lookup_join, union_all
from rollbook.plans.cohort import build_cohort
from rollbook.plans.contact import ADDRESS_COLUMNS, with_country_name, with_phone
from rollbook.plans.people import get_releasable_members, people
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize


def duplicate_opt_out_leaks(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Find listed people who have an opt-out on a probable duplicate record.

    Returns one row per person, with their cluster from `duplicate_person_clusters`.
    """
    records = open_records(spark, source)
    opted_out_clusters = duplicate_person_clusters(spark, records).where(
        "any_opted_out"
    )
    listed_members = get_releasable_members(records, build_cohort(records, request))
    return opted_out_clusters.join(listed_members, "person_id", "left_semi").drop(
        "any_opted_out"
    )


def _build_address_match_keys(records: Records) -> DataFrame:
    """Build match keys (`marks`) per address row: its id and, if line 1 is set, normalised text."""
    addresses = with_country_name(records, records["person_addresses_view"])
    text_columns = [*ADDRESS_COLUMNS[:-1], "country_name"]
    normalised_parts = [
        F.upper(normalise_whitespace(coalesce_empty(name))) for name in text_columns
    ]
    # Normalised parts contain no newlines, so a text key cannot collide with an id key.
    match_keys = F.array(
        F.concat(F.lit("\n"), "address_id"),
        F.when(normalised_parts[0] != "", F.concat_ws("\n", *normalised_parts)),
    )
    person_id = F.col("id").alias("person_id")
    return addresses.select(
        person_id, "address_id", F.array_compact(match_keys).alias("marks")
    )


def _find_address_leaks(
    records: Records, listed_members: DataFrame, opted_out: DataFrame
) -> DataFrame:
    address_keys = _build_address_match_keys(records)
    match_key = F.explode("marks").alias("mark")
    # A preferred address is only released if the person has a matching address row.
    preferred_addresses = listed_members.withColumnRenamed(
        "preferred_address", "address_id"
    )
    released_addresses = semi_join(
        address_keys, preferred_addresses, ["person_id", "address_id"]
    )
    key_set = F.sort_array(F.collect_set("mark")).alias("marks")
    person_key_sets = materialize(
        released_addresses.select("person_id", match_key)
        .groupBy("person_id")
        .agg(key_set)
    )
    opted_out_keys = semi_join(address_keys, opted_out, ["person_id"]).select(
        "person_id", match_key
    )
    # Count per distinct key set to avoid a many-to-many join at addresses such as residence halls.
    exploded_key_sets = (
        person_key_sets.select("marks").distinct().select("marks", match_key)
    )
    matches_by_key_set = lookup_join(
        materialize(opted_out_keys.distinct()), exploded_key_sets, ["mark"]
    ).groupBy("marks")
    return lookup_join(
        person_key_sets,
        matches_by_key_set.agg(F.count_distinct("person_id").alias("sharers")),
        ["marks"],
    )


def _find_phone_leaks(records: Records, listed_members: DataFrame) -> DataFrame:
    opted_out_contacts = contact_points(
        records.replacing(person=records["person"].where(is_opted_out()))
    )
    contacts_by_phone = opted_out_contacts.where("is_phone").groupBy("contact")
    opted_out_counts = materialize(
        contacts_by_phone.agg(F.count_distinct("id").alias("sharers"))
    )
    return lookup_join(
        listed_members.withColumn("contact", phone_digits("phone")),
        opted_out_counts,
        ["contact"],
    )


def shared_contact_leaks(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Find listed people whose released address or phone is shared with someone who opted out.

    Returns one row per person and contact type (`shared`), with the number of opted-out people
    sharing it. Addresses match on id, or on text after normalising case and whitespace.
    """
    records = open_records(spark, source)
    listed_members = with_phone(
        records, get_releasable_members(records, build_cohort(records, request))
    )
    listed_members = materialize(
        listed_members.select("person_id", "preferred_address", "phone")
    )
    leaks_by_type = {
        "address": _find_address_leaks(
            records, listed_members, people(records).where(is_opted_out())
        ),
        "phone": _find_phone_leaks(records, listed_members),
    }
    opted_out_count = F.col("sharers").alias("opted_out_sharers")
    return union_all(
        leaks.select("person_id", F.lit(contact_type).alias("shared"), opted_out_count)
        for contact_type, leaks in leaks_by_type.items()
    )
