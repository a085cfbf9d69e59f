"""Group people by shared addresses and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.people import is_opted_out
from rollbook.functions.phones import is_dialable, is_printable_phone, phone_digits
from rollbook.operators.graph import with_component_totals
from rollbook.operators.joins import lookup_join
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize


def contact_points(records: Records) -> DataFrame:
    """Return known people's address ids and phone numbers as `id`, `contact` and `is_phone`."""
    addresses = (
        records["person_addresses_view"]
        .where(F.col("address_id").isNotNull())
        .select(
            "id", F.col("address_id").alias("contact"), F.lit(False).alias("is_phone")
        )
    )
    phones = (
        records["perphone"]
        .where(is_printable_phone())
        .select("id", phone_digits().alias("contact"), F.lit(True).alias("is_phone"))
        .where(is_dialable(F.col("contact")))
    )
    person_ids = records["person"].select("id")
    return lookup_join(addresses.unionByName(phones), person_ids, ["id"], "left_semi")


def build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges from the lowest `id` in each group (`a`) to the group's other ids (`b`).

    This connects n nodes with n - 1 edges instead of the n(n-1)/2 needed for all pairs.
    """
    group_stats = df.groupBy(*keys).agg(
        F.min("id").alias("a"), F.count("*").alias("rows")
    )
    shared_keys = group_stats.where(F.col("rows") > 1).drop("rows")
    edges = lookup_join(df, shared_keys, keys).select("a", F.col("id").alias("b"))
    return edges.where(F.col("a") != F.col("b"))


def shared_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group people who share addresses or phones, since publishing one may expose another.

    Returns one row per person. Each group is a connected component of people linked by address ids
    or personal phone numbers, however widely shared. `group_id` is the group's lowest person id.
    """
    records = open_records(spark, source)
    groups = with_component_totals(
        records["person"].select(
            F.col("id").alias("node"), is_opted_out().alias("out")
        ),
        build_star_edges(materialize(contact_points(records)), ["contact", "is_phone"]),
        group_id=F.min("node"),
        group_size=F.count("*"),
        opted_out_members=F.count_if("out"),
    )
    return groups.withColumnRenamed("node", "person_id").drop("out")
