"""Headcount, age and retention statistics for currently active enrolments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.enrolments import same_year_term, season
from rollbook.functions.people import age_years
from rollbook.operators.grouping import compute_subtotals
from rollbook.operators.joins import lookup_join
from rollbook.plans.cohort import (
    ENROLMENT_ID,
    get_attendance,
    aggregate_per_student,
    match_enrolments_to_requests,
)
from rollbook.plans.people import people
from rollbook.plans.requests import get_term_calendar
from rollbook.sources.records import Records, Source, open_records


def _course_loads(active: DataFrame) -> DataFrame:
    """Count each person's `enrolments` by term and level.

    Flags one row per person in each subtotal group, so that headcounts need no distinct count
    over person ids.
    """

    def is_first_in_group(*group_cols: str) -> Column:
        order_cols = [name for name in ("term", "level") if name not in group_cols]
        return (
            F.row_number().over(
                Window.partitionBy("person_id", *group_cols).orderBy(*order_cols)
            )
            == 1
        )

    return (
        active.groupBy("term", "level", "person_id")
        .agg(F.count_distinct(ENROLMENT_ID).alias("enrolments"))
        .withColumn("first_of_term", is_first_in_group("term"))
        .withColumn("first_of_all", is_first_in_group())
        .withColumn("first_of_level", is_first_in_group("level"))
    )


def term_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Count active enrolments and unduplicated people by term and level, with all subtotals.

    `grain` is term_level, term, level or total, and a column that is summed over is ''. Enrolments
    add up across rows; people do not, as each counts once per row.
    """
    course_loads = aggregate_per_student(open_records(spark, source), _course_loads)
    grains = {
        "term_level": ["term", "level"],
        "term": ["term"],
        "level": ["level"],
        "total": [],
    }
    by_term = F.grouping("term") == 0
    by_level = F.grouping("level") == 0
    headcount = (
        F.when(by_term & by_level, F.count("*"))
        .when(by_term, F.count_if("first_of_term"))
        .when(by_level, F.count_if("first_of_level"))
        .otherwise(F.count_if("first_of_all"))
    )
    counts = compute_subtotals(
        course_loads, grains, enrolments=F.sum("enrolments"), people=headcount
    )
    return counts.fillna("", ["term", "level"])


def noncredit_term_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the people added to each main term's cohort by the same year's non-credit term.

    Returns one row per term, excluding non-credit years. The `cohort` count is split into people
    enrolled in the main term only, in non-credit courses only, and in both.
    """
    records = open_records(spark, source)
    main_terms = get_term_calendar(records).where(
        season("term") != policy.NONCREDIT_YEAR
    )
    requests = main_terms.select(
        F.col("term").alias("main_term"),
        same_year_term("term", policy.NONCREDIT_YEAR).alias("nc_term"),
    )
    in_main_term = F.col("term") == F.col("main_term")
    has_main = F.col("main")
    has_noncredit = F.col("noncredit")
    counts = (
        match_enrolments_to_requests(records, requests)
        .groupBy("main_term", "person_id")
        .agg(
            F.bool_or(in_main_term).alias("main"),
            F.bool_or(~in_main_term).alias("noncredit"),
        )
        .groupBy(F.col("main_term").alias("term"))
        .agg(
            F.count_if(~has_noncredit).alias("main_only"),
            F.count_if(~has_main).alias("noncredit_only"),
            F.count_if(has_main & has_noncredit).alias("in_both"),
            F.count("*").alias("cohort"),
        )
    )
    return main_terms.select("term").join(counts, "term", "left").fillna(0)


def term_age_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute student age statistics and the number of minors at the start of each term.

    Returns one row per term that has a start date and students. Withheld students are included.
    The mean and median are exact and cover all known ages, including implausible outliers.
    """
    records = open_records(spark, source)
    dated_terms = get_term_calendar(records).where(F.col("term_start").isNotNull())
    age, count = F.col("age"), F.col("count")
    age_counts = (
        lookup_join(get_attendance(records), dated_terms, ["term"])
        .join(people(records), "person_id", "left")
        .groupBy(
            "term", age_years(F.col("birth_date"), F.col("term_start")).alias("age")
        )
        .count()
    )
    return age_counts.groupBy("term").agg(
        F.sum(count).alias("people"),
        F.sum(F.when(age.isNull(), count).otherwise(0)).alias("unknown_age"),
        F.sum(F.when(age < policy.ADULT_AGE, count).otherwise(0)).alias("minors"),
        (F.sum(age * count) / F.sum(F.when(age.isNotNull(), count))).alias("mean_age"),
        F.percentile(age, 0.5, count).alias("median_age"),
    )


def _regular_attendance(records: Records) -> DataFrame:
    """Return attendance in autumn and winter terms, numbered chronologically by `term_no`.

    A person has at most one row per term, so per-person window partitions stay small.
    """
    is_regular = season("term").isin(policy.AUTUMN, policy.WINTER)
    term_no = F.row_number().over(Window.orderBy("term_start", "term"))
    regular_terms = get_term_calendar(records).where(
        is_regular & F.col("term_start").isNotNull()
    )
    numbered_terms = regular_terms.select("term", term_no.alias("term_no"))
    return lookup_join(get_attendance(records, is_regular), numbered_terms, ["term"])


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each entry cohort across later autumn and winter terms.

    A cohort is everyone whose first active autumn or winter term is `entry_term`. Returns one row
    per cohort and term with any active member. People who return after a gap count as retained.
    """
    entry_term = F.first("term").over(
        Window.partitionBy("person_id").orderBy("term_no")
    )
    entrants = F.max("retained").over(Window.partitionBy("entry_term"))
    return (
        _regular_attendance(open_records(spark, source))
        .withColumn("entry_term", entry_term)
        .groupBy("entry_term", "term")
        .agg(F.count("*").alias("retained"))
        .select("entry_term", "term", entrants.alias("entrants"), "retained")
        .withColumn("retention", F.col("retained") / F.col("entrants"))
    )


def enrolment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Group each person's attendance into spells of consecutive terms (gaps and islands).

    Only autumn and winter terms count. Returns one row per person and spell; `terms_missed` is the
    number of terms skipped since the previous spell, or null for the first spell.
    """
    person_window = Window.partitionBy("person_id").orderBy("term_no")
    term_no = F.col("term_no")
    return (
        _regular_attendance(open_records(spark, source))
        .withColumns(
            {
                "spell": term_no - F.row_number().over(person_window),
                "missed": term_no - F.lag(term_no).over(person_window) - 1,
            }
        )
        .groupBy("person_id", "spell")
        .agg(
            F.min_by("term", term_no).alias("first_term"),
            F.max_by("term", term_no).alias("last_term"),
            F.count("*").cast("int").alias("term_count"),
            F.min_by("missed", term_no).alias("terms_missed"),
        )
        .drop("spell")
    )
