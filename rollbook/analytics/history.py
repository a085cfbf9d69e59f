"""Historical enrolment statistics derived from status histories."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import (
    is_latest_status_active,
    is_active_status,
    is_current,
)
from rollbook.functions.text import coalesce_false
from rollbook.operators.joins import lookup_join
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.cohort import ENROLMENT_ID, get_countable_enrolments
from rollbook.plans.requests import get_term_calendar
from rollbook.sources.records import Source, open_records

CENSUS_DELAY = timedelta(days=14)


def census_cohort(
    spark: SparkSession, source: Source, census_delay: timedelta = CENSUS_DELAY
) -> DataFrame:
    """Compare enrolment as of each term's census date with its current enrolment.

    The census status is the latest dated entry up to `census_delay` after the term's start.
    Returns one row per term and person who was active at census, is active now, or both.
    """
    records = open_records(spark, source)
    enrolments = (
        get_countable_enrolments(records)
        .select(ENROLMENT_ID, "term", "person_id")
        .distinct()
    )
    census_dates = (
        get_term_calendar(records)
        .select("term", (F.col("term_start") + F.lit(census_delay)).alias("census"))
        .dropna()
    )
    statuses = lookup_join(
        lookup_join(records["stc_statuses"], enrolments, [ENROLMENT_ID]),
        census_dates,
        ["term"],
    )
    census_col = "active_at_census"
    current_col = "active_now"
    return (
        statuses.groupBy(ENROLMENT_ID, "term", "person_id")
        .agg(
            is_latest_status_active(F.col("stc_status_date") <= F.col("census")).alias(
                census_col
            ),
            F.bool_or(coalesce_false(is_current() & is_active_status())).alias(
                current_col
            ),
        )
        .where(F.col(census_col) | F.col(current_col))
        .groupBy("term", "person_id")
        .agg(
            F.bool_or(census_col).alias(census_col),
            F.bool_or(current_col).alias(current_col),
        )
    )


def daily_term_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each term's running distinct headcount by day from registrations and drops.

    Returns one row per term and day on which someone becomes active or inactive, based on each
    enrolment's latest dated status at the end of the day.

    Rows are aggregated by day before each window, so partition size is bounded by the number of
    days, even when the data is skewed toward one enrolment or person.
    """
    records = open_records(spark, source)

    def daily_window(*partition_cols: str) -> Window:
        return Window.partitionBy(*partition_cols).orderBy("day")

    delta, active_count = F.col("step"), F.col("held")
    enrolment_deltas = (
        records["stc_statuses"]
        .where(F.col("stc_status_date").isNotNull())
        .groupBy(ENROLMENT_ID, F.col("stc_status_date").cast("date").alias("day"))
        .agg(is_latest_status_active(F.lit(True)).cast("int").alias("active"))
        .withColumn(
            "step",
            F.col("active") - F.lag("active", 1, 0).over(daily_window(ENROLMENT_ID)),
        )
        .where(delta != 0)
    )
    enrolments = get_countable_enrolments(records).dropDuplicates([ENROLMENT_ID])
    person_deltas = (
        enrolment_deltas.join(enrolments, ENROLMENT_ID)
        .groupBy("person_id", "term", "day")
        .agg(F.sum(delta).alias("step"))
        .withColumn("held", F.sum(delta).over(daily_window("person_id", "term")))
        .select(
            "term",
            "day",
            (F.sign(active_count) - F.sign(active_count - delta)).alias("step"),
        )
        .where(delta != 0)
    )
    return (
        person_deltas.groupBy("term", "day")
        .agg(F.count_if(delta > 0).alias("gained"), F.count_if(delta < 0).alias("lost"))
        .withColumn(
            "headcount",
            F.sum(F.col("gained") - F.col("lost")).over(daily_window("term")),
        )
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrolment status transitions and compute the mean days between statuses.

    A transition is a pair of adjacent history entries, from the older to the newer position.
    Transitions from or to a null status are excluded. `mean_days` covers those with both dates.
    """
    statuses = open_records(spark, source)["stc_statuses"]
    history_window = SkewAwareWindow.of(
        statuses, [ENROLMENT_ID], ["pos"], distinct=True
    )
    status_entry = F.struct("stc_status", "stc_status_date")
    status_pairs = history_window.with_previous("newer", status_entry).rows
    days = days_between(F.col("stc_status_date"), F.col("newer.stc_status_date"))
    return (
        status_pairs.select(
            ENROLMENT_ID,
            F.col("stc_status").alias("from_status"),
            F.col("newer.stc_status").alias("to_status"),
            days.alias("days"),
        )
        .dropna(subset=["from_status", "to_status"])
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(ENROLMENT_ID).alias("enrolments"),
            F.avg("days").alias("mean_days"),
        )
    )
