"""Approximate statistics that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import academic_year, is_active_status, is_current
from rollbook.functions.phones import phone_digits
from rollbook.functions.text import coalesce_zero
from rollbook.operators.joins import union_all
from rollbook.plans.cohort import (
    ENROLMENT_ID,
    get_active_enrolments,
    get_countable_enrolments,
)
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.versions import publish_table

# Theta sketches of 2^14 entries take about 128 KB and have a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

LEAD_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

FREQUENT_PHONE_SHARE = 0.002


def write_term_sketches(records: Records, out_dir: str) -> DataFrame:
    """Write one theta `sketch` of active person ids per `term` and return the published table."""
    # Hash the ids first so that '' is counted; theta sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("person_id"), SKETCH_LOG_SIZE)
    sketches = (
        get_active_enrolments(records).groupBy("term").agg(sketch.alias("sketch"))
    )
    return publish_table(sketches, out_dir)


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct people per term, per academic year and over all time."""
    headcount = coalesce_zero(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LOG_SIZE))
    )
    by_year = sketches.where(F.col("term").contains("/")).groupBy(academic_year("term"))
    estimates_by_grain = {
        "term": sketches.select("term", F.theta_sketch_estimate("sketch")),
        "year": by_year.agg(headcount),
        "all": sketches.agg(F.lit(""), headcount),
    }
    return union_all(
        df.toDF("period", "people").select(
            F.lit(grain).alias("grain"), "period", "people"
        )
        for grain, df in estimates_by_grain.items()
    )


def estimate_term_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection headcounts for each pair of terms."""
    numbered_sketches = sketches.withColumn(
        "place", F.row_number().over(Window.orderBy("term"))
    )
    left = numbered_sketches.toDF("term_a", "a", "place")
    right = numbered_sketches.where(F.col("place") > 1).select(
        F.col("term").alias("term_b"),
        F.col("sketch").alias("b"),
        F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place"),
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return left.join(right, "place").select(
        "term_a",
        "term_b",
        union_size.alias("either_people"),
        F.least(intersection_size, union_size).alias("shared_people"),
    )


def approx_headcount(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write per-term sketches and use them to estimate term, year and all-time headcounts.

    `grain` is term, year or all, and `period` is a term code, an academic year or ''. People are
    deduplicated across terms. `estimate_headcounts` can recompute the result from the stored
    sketches without reading the source records.
    """
    records = open_records(spark, source)
    output_folder = resolve_output_folder(spark, out_dir)
    return estimate_headcounts(write_term_sketches(records, output_folder))


def approx_term_overlap(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate the student overlap between terms, to assess what a second request would add.

    Returns one row per pair of non-empty terms, with their union and intersection headcounts.
    """
    records = open_records(spark, source)
    output_folder = resolve_output_folder(spark, out_dir)
    return estimate_term_overlaps(write_term_sketches(records, output_folder))


def approx_registration_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate registration lead time percentiles, to assess how complete an early extract is.

    Lead time is the number of days from an active enrolment's earliest status to its course start.
    Returns one row per term and percentile in `LEAD_PERCENTILES`; `enrolments` is an exact count.
    """
    records = open_records(spark, source)
    active_registrations = (
        records["stc_statuses"]
        .groupBy(ENROLMENT_ID)
        .agg(
            F.min("stc_status_date").alias("registered"),
            F.bool_or(is_current() & is_active_status()).alias("active"),
        )
        .where("active")
    )
    lead_days = days_between(F.col("registered"), F.col("course_start"))
    probabilities = [percentile / 100 for percentile in LEAD_PERCENTILES]
    lead_quantiles = F.percentile_approx(lead_days, probabilities, PERCENTILE_ACCURACY)
    lead_by_percentile = F.map_from_arrays(F.lit(list(LEAD_PERCENTILES)), "leads")
    return (
        get_countable_enrolments(records)
        .dropDuplicates([ENROLMENT_ID])
        .join(active_registrations, ENROLMENT_ID)
        .where(lead_days.isNotNull())
        .groupBy("term")
        .agg(F.count("*").alias("enrolments"), lead_quantiles.alias("leads"))
        .select(
            "term",
            "enrolments",
            F.explode(lead_by_percentile).alias("percentile", "lead_days"),
        )
        .select("term", "percentile", "enrolments", "lead_days")
    )


def approx_frequent_phones(
    spark: SparkSession, source: Source, share: float = FREQUENT_PHONE_SHARE
) -> DataFrame:
    """Find placeholder and switchboard numbers: those on at least `share` of all phone rows.

    Returns one row per frequent number, normalised to its `digits`, with its row count.

    The first pass finds heavy-hitter candidates using a fixed number of counters, with no false
    negatives. The second pass counts only those candidates, so the long tail of infrequent numbers
    is never shuffled.
    """
    phones = open_records(spark, source)["perphone"].select(
        phone_digits().alias("digits")
    )
    non_empty_phones = phones.where(F.col("digits") != "")
    # freqItems returns at most 2 / share candidates.
    frequent_items = non_empty_phones.stat.freqItems(["digits"], share / 2)
    candidates = F.broadcast(
        frequent_items.select(F.explode("digits_freqItems").alias("candidate"))
    )
    return (
        non_empty_phones.join(candidates, F.col("digits") == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
        .where(F.col("candidate").isNotNull() & (F.col("share") >= share))
        .select(
            F.col("candidate").alias("digits"), F.col("count").alias("row_estimate")
        )
    )
