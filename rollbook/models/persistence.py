"""Student retention models: enrolment drop risk and autumn-to-winter persistence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import (
    is_latest_status_active,
    is_active_status,
    is_current,
    same_year_term,
    season,
)
from rollbook.functions.people import age_years
from rollbook.functions.text import coalesce_false
from rollbook.models.logistic import fit_logistic_regression
from rollbook.operators.grouping import create_labels_df
from rollbook.operators.joins import semi_join, lookup_join
from rollbook.plans.cohort import (
    ENROLMENT_ID,
    get_countable_enrolments,
    with_active_flag,
)
from rollbook.plans.people import people
from rollbook.plans.requests import Request, get_request_times, get_term_calendar
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize

DEFAULT_AUTUMN_TERM = "F22/23"
MATURE_AGE = 25


def _get_term_and_prior_terms(records: Records, term: str, *seasons: str) -> DataFrame:
    """Return calendar rows for `term` and for the terms in `seasons` that end before it starts."""
    term_start = get_request_times(records, Request(term))["term_start"]
    is_prior_term = season("term").isin(*seasons) & (F.col("term_end") < term_start)
    return get_term_calendar(records).where((F.col("term") == term) | is_prior_term)


def _build_age_features() -> dict[str, Column]:
    age = age_years(F.col("birth_date"), F.col("term_start"))
    return {"mature": age >= MATURE_AGE, "age_unknown": age.isNull()}


def _get_enrolments_at_term_start(records: Records, terms_df: DataFrame) -> DataFrame:
    """Return each enrolment's state as of term start, and whether it is currently dropped."""
    enrolments_df = semi_join(
        get_countable_enrolments(records), terms_df, ["term"]
    ).drop("course_start")
    statuses_df = lookup_join(
        records["stc_statuses"], enrolments_df.distinct(), [ENROLMENT_ID]
    )
    status_date = F.col("stc_status_date")
    is_active = coalesce_false(is_active_status())
    is_before_term = coalesce_false(status_date < F.col("term_start"))
    return (
        lookup_join(statuses_df, terms_df, ["term"])
        .groupBy(ENROLMENT_ID, "person_id", "term", "term_start", "level")
        .agg(
            F.min(F.when(is_before_term & is_active, status_date)).alias("registered"),
            F.bool_or(is_before_term & ~is_active).alias("wavered"),
            is_latest_status_active(is_before_term).alias("active_at_opening"),
            (~F.bool_or(is_current() & is_active)).alias("dropped"),
        )
        .where(F.col("registered").isNotNull())
    )


def drop_risk(
    spark: SparkSession, source: Source, term: str = DEFAULT_AUTUMN_TERM
) -> DataFrame:
    """Predict which enrolments active at the start of `term` will be dropped.

    Such drops make an early data release stale. Returns one row per enrolment active at term
    start, with its current `dropped` flag and its `drop_probability`.

    The model is trained on prior terms, using features as of the start of each term.
    """
    records = open_records(spark, source)
    terms_df = _get_term_and_prior_terms(
        records, term, policy.AUTUMN, policy.WINTER, policy.SUMMER
    )
    enrolments_df = materialize(_get_enrolments_at_term_start(records, terms_df))
    students_df = (
        enrolments_df.groupBy("person_id", "term")
        .agg(F.count("*").alias("courses"))
        .join(people(records).select("person_id", "birth_date"), "person_id", "left")
    )
    examples_df = lookup_join(
        enrolments_df.where("active_at_opening"),
        materialize(students_df),
        ["person_id", "term"],
    )
    weeks_ahead = F.ceil(days_between(F.col("registered"), F.col("term_start")) / 7)
    features = {
        "weeks_ahead": F.sqrt(weeks_ahead),
        "courses": F.log("courses"),
        "wavered": F.col("wavered"),
        "noncredit": F.col("level") == policy.NONCREDIT_LEVEL,
        **_build_age_features(),
    }
    is_target_term = F.col("term") == term
    probability = fit_logistic_regression(
        examples_df.where(~is_target_term), features, F.col("dropped")
    )
    return examples_df.where(is_target_term).select(
        ENROLMENT_ID, "dropped", probability.alias("drop_probability")
    )


def _get_autumn_students(records: Records, autumn_terms_df: DataFrame) -> DataFrame:
    """Return active students per autumn term, with course counts and a winter `returned` flag."""
    enrolments_df = get_countable_enrolments(
        records, season("term").isin(policy.AUTUMN, policy.WINTER)
    )
    flagged_df = with_active_flag(records, enrolments_df).select(
        ENROLMENT_ID, "person_id", "term", "active"
    )
    is_autumn = season("term") == policy.AUTUMN
    is_active = F.col("active")
    student_years_df = (
        flagged_df.distinct()
        .groupBy("person_id", same_year_term("term", policy.AUTUMN).alias("term"))
        .agg(
            F.count_if(is_autumn & is_active).alias("courses"),
            F.count_if(is_autumn & ~is_active).alias("courses_left"),
            F.bool_or(~is_autumn & is_active).alias("returned"),
        )
        .where(F.col("courses") > 0)
    )
    autumn_no = F.row_number().over(
        Window.partitionBy("person_id").orderBy("term_end", "term")
    )
    return (
        lookup_join(student_years_df, autumn_terms_df, ["term"])
        .withColumn("autumn_no", autumn_no)
        .join(people(records).select("person_id", "birth_date"), "person_id", "left")
    )


def return_next_term(
    spark: SparkSession, source: Source, term: str = DEFAULT_AUTUMN_TERM
) -> DataFrame:
    """Predict which students in the autumn `term` will re-enrol in winter.

    Returns one row per student, with the observed `returned` flag and `return_probability`.

    The model is trained on prior years. Winter data is used only for the label.
    """
    records = open_records(spark, source)
    winter_terms_df = get_term_calendar(records).where(season("term") == policy.WINTER)
    # An autumn term with no following winter term has no labels to train on.
    labelled_terms_df = winter_terms_df.select(
        same_year_term("term", policy.AUTUMN).alias("term")
    )
    autumn_terms_df = semi_join(
        _get_term_and_prior_terms(records, term, policy.AUTUMN),
        labelled_terms_df.unionByName(create_labels_df(spark, "term", [term])),
        ["term"],
    )
    students_df = materialize(_get_autumn_students(records, autumn_terms_df))
    features = {
        "courses": F.log("courses"),
        "courses_left": F.log1p("courses_left"),
        "autumn_no": F.log("autumn_no"),
        **_build_age_features(),
    }
    is_target_term = F.col("term") == term
    probability = fit_logistic_regression(
        students_df.where(~is_target_term), features, F.col("returned")
    )
    return students_df.where(is_target_term).select(
        "person_id", "returned", probability.alias("return_probability")
    )
