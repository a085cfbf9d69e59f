"""Forecast winter headcounts from the preceding autumn term."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import clock, policy
from rollbook.analytics.programs import program_term_population
from rollbook.functions.enrolments import academic_year, season
from rollbook.functions.text import coalesce_zero
from rollbook.operators.joins import lookup_join
from rollbook.plans.requests import (
    DEFAULT_REQUEST,
    Request,
    get_request_times,
    get_term_calendar,
)
from rollbook.sources.records import Source, open_records

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.5
# Prior strength: the headcount at which the program and college-wide ratios have equal weight.
PRIOR_STUDENTS = 500


def previous_year_term(term: str) -> str:
    """Return the same term one academic year earlier, e.g. W21/22 for W22/23."""
    start_year, end_year = (
        f"{(int(year) - 1) % 100:02d}" for year in term[1:].split("/")
    )
    return f"{term[0]}{start_year}/{end_year}"


def forecast_winter(headcounts: DataFrame, term: str, term_start: Column) -> DataFrame:
    """Forecast winter headcounts from rows of `term`, `term_end`, `program_code` and `enrolled`.

    The forecast is the autumn headcount times the program's historical winter-to-autumn ratio. That
    ratio is shrunk toward the college-wide ratio, with stronger shrinkage for smaller programs.
    """
    enrolled = F.col("enrolled")
    is_finished = F.col("term_end") < term_start

    def sum_if(condition: Column, value: Column = enrolled) -> Column:
        return coalesce_zero(F.sum(F.when(condition, value)))

    is_past_year = is_finished & (academic_year("term") != term[1:])
    is_autumn = season("term") == policy.AUTUMN
    is_winter = season("term") == policy.WINTER
    # An autumn term ends one calendar year before the winter term of the same academic year.
    years_ago = F.year(term_start) - F.year("term_end") - is_autumn.cast("int")
    weighted_headcount = enrolled * F.pow(F.lit(YEARLY_DECAY), years_ago)
    is_current_autumn = F.col("term") == policy.AUTUMN + term[1:]
    programs = headcounts.groupBy("program_code").agg(
        sum_if(is_current_autumn).alias("autumn"),
        sum_if(is_current_autumn & is_finished).alias("basis"),
        sum_if(is_past_year & is_autumn, weighted_headcount).alias("past_autumns"),
        sum_if(is_past_year & is_winter, weighted_headcount).alias("past_winters"),
        sum_if(F.col("term") == previous_year_term(term)).alias("last_winter"),
        sum_if(F.col("term") == term).alias("actual"),
    )
    global_window = Window.partitionBy()
    college_ratio = F.try_divide(
        F.sum("past_winters").over(global_window),
        F.sum("past_autumns").over(global_window),
    )
    prior = PRIOR_STUDENTS * F.coalesce(college_ratio, F.lit(1.0))
    smoothed_ratio = (F.col("past_winters") + prior) / (
        F.col("past_autumns") + PRIOR_STUDENTS
    )
    return (
        programs.withColumn("forecast", F.col("basis") * smoothed_ratio)
        .where(F.col("autumn") > 0)
        .select("program_code", "last_winter", "actual", "forecast")
    )


def program_headcount_forecast(
    spark: SparkSession,
    source: Source,
    term: str = DEFAULT_REQUEST.term,
    as_of: datetime | None = None,
) -> DataFrame:
    """Forecast each program's enrolled headcount for a winter term from earlier terms.

    Returns one row per program with students in the preceding autumn. `last_winter` and `actual`
    are included for comparison; `actual` is not used to compute `forecast`.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    populations = program_term_population(spark, records, as_of)
    headcounts = lookup_join(populations, get_term_calendar(records), ["term"])
    return forecast_winter(
        headcounts, term, get_request_times(records, Request(term))["term_start"]
    )
