"""Mailing address standardisation and validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.postal import (
    normalise_postal_text,
    normalise_street,
    extract_unit,
    normalise_zip_code,
)
from rollbook.functions.text import coalesce_empty, normalise_whitespace
from rollbook.operators.joins import lookup_join
from rollbook.sources.records import Source, open_records

# Minimum count and fraction of a ZIP code's addresses that must agree to infer its city and state.
MIN_ZIP_SUPPORT = 3
MIN_ZIP_AGREEMENT = 0.9


def _normalise_addresses(addresses_df: DataFrame) -> DataFrame:
    normalised_df = addresses_df.select(
        F.col("id").alias("person_id"),
        "address_id",
        normalise_whitespace(coalesce_empty("address_line2")).alias("remark"),
        *[
            normalise_postal_text(name).alias(name)
            for name in (
                "address_line1",
                "address_line2",
                "city",
                "state",
                "zip",
                "country",
            )
        ],
    )
    line1 = F.col("address_line1")
    line2 = F.col("address_line2")
    is_domestic = F.col("country").isin("", *policy.DOMESTIC_COUNTRIES)
    line2_unit = extract_unit(line2, whole_line=True)
    units = F.array_distinct(F.array(extract_unit(line1, whole_line=False), line2_unit))
    valid_zip = F.when(is_domestic, normalise_zip_code(F.col("zip")))
    return normalised_df.select(
        "person_id",
        "address_id",
        normalise_street(line1).alias("street"),
        F.array_join(units, " ").alias("unit"),
        coalesce_empty(F.when(line2_unit.isNull(), F.col("remark"))).alias(
            "delivery_note"
        ),
        "city",
        "state",
        F.coalesce(valid_zip, "zip").alias("postal_code"),
        F.substring(valid_zip, 1, 5).alias("zip5"),
        F.coalesce(F.when(is_domestic, policy.DOMESTIC_COUNTRIES[0]), "country").alias(
            "country_code"
        ),
        is_domestic.alias("domestic"),
    )


def _build_zip_lookup(addresses_df: DataFrame) -> DataFrame:
    """Return the most common city and state per `zip5`, given enough support and agreement."""
    support = F.col("usual.witnesses")
    return (
        addresses_df.where(
            F.col("zip5").isNotNull() & (F.col("city") != "") & (F.col("state") != "")
        )
        .groupBy("zip5", "city", "state")
        .agg(F.count("*").alias("witnesses"))
        .groupBy("zip5")
        .agg(
            F.max(F.struct("witnesses", "city", "state")).alias("usual"),
            F.sum("witnesses").alias("total"),
        )
        .where(
            (support >= MIN_ZIP_SUPPORT)
            & (support >= MIN_ZIP_AGREEMENT * F.col("total"))
        )
        .select("zip5", "usual.city", "usual.state")
        .toDF("zip5", "zip_city", "zip_state")
    )


def _list_problems() -> Column:
    is_domestic = F.col("domestic")
    street = F.col("street")
    has_postal_code = F.col("postal_code") != ""
    checks = {
        "no_street": street == "",
        "no_house_number": is_domestic
        & (street != "")
        & ~street.rlike(r"^(\d|PO BOX \S)"),
        "no_city": F.col("city") == "",
        "no_state": is_domestic & (F.col("state") == ""),
        "no_zip": is_domestic & ~has_postal_code,
        "bad_zip": is_domestic & has_postal_code & F.col("zip5").isNull(),
        "zip_in_other_state": F.col("state") != F.col("zip_state"),
        "unknown_country": ~is_domestic & F.col("country_name").isNull(),
    }
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in checks.items()]
    )


def address_standardisation(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise every address row and flag undeliverable addresses.

    The second line is either parsed as a `unit` or kept whole as a `delivery_note`. A missing city
    or state is imputed from other addresses with the same ZIP code, which sets `completed`.
    `problems` lists the remaining validation failures that prevent delivery.
    """
    records = open_records(spark, source)
    addresses_df = _normalise_addresses(records["person_addresses_view"])
    countries_df = (
        records["countries"]
        .groupBy(normalise_postal_text("countries_id").alias("country_code"))
        .agg(F.min(F.upper(normalise_whitespace("ctry_desc"))).alias("country_name"))
    )
    imputed_cols = {
        name: F.coalesce(F.nullif(name, F.lit("")), f"zip_{name}", F.lit(""))
        for name in ("city", "state")
    }
    is_imputed = (imputed_cols["city"] != F.col("city")) | (
        imputed_cols["state"] != F.col("state")
    )
    return (
        lookup_join(addresses_df, countries_df, ["country_code"], "left")
        # Safe to broadcast: five-digit ZIP codes limit the lookup to 100,000 rows.
        .join(F.broadcast(_build_zip_lookup(addresses_df)), "zip5", "left")
        .withColumns({**imputed_cols, "completed": is_imputed})
        .withColumn("problems", _list_problems())
        .select(
            "person_id",
            "address_id",
            "street",
            "unit",
            "delivery_note",
            "city",
            "state",
            "postal_code",
            "country_code",
            coalesce_empty(F.when(~F.col("domestic"), F.col("country_name"))).alias(
                "country"
            ),
            "completed",
            (F.col("problems") == "").alias("deliverable"),
            "problems",
        )
    )
