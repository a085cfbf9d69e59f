"""Statistical disclosure control: small-cell suppression and re-identification risk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import clock, policy
from rollbook.functions.people import age_band, age_years
from rollbook.operators.cell_suppression import suppress_cells
from rollbook.operators.grouping import compute_subtotals
from rollbook.plans.cohort import build_cohort, build_term_cohorts
from rollbook.plans.contact import with_address
from rollbook.plans.people import get_releasable_members, people
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialized

_DIMENSIONS = ["program_code", "age_band"]


def _classify_members(
    records: Records, members: DataFrame, age_as_of: Column, *keys: str
) -> DataFrame:
    """Return all members, including withheld ones, with their `keys`, program and age band."""
    age_band_expr = age_band(age_years(F.col("birth_date"), age_as_of)).alias(
        "age_band"
    )
    enriched_members = with_program(records, members).join(
        people(records), "person_id", "left"
    )
    return enriched_members.select("person_id", *keys, "program_code", age_band_expr)


def _headcount() -> Column:
    return F.count("*").alias("people")


def program_counts_masked(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    smallest: int = policy.MIN_PUBLISHED_COUNT,
) -> DataFrame:
    """Return a term's headcount by program and age band, with small cells masked and no totals.

    Counts the whole cohort, including withheld people. Cells below `smallest` are flagged `masked`
    and have a null count. For a table with totals, use `complementary_cell_suppression`.
    """
    records = open_records(spark, source)
    is_masked = F.col("people") < smallest
    members = _classify_members(records, build_cohort(records, request), F.col("as_of"))
    counts = members.groupBy(*_DIMENSIONS).agg(_headcount())
    return counts.withColumns(
        {"people": F.when(~is_masked, F.col("people")), "masked": is_masked}
    )


def complementary_cell_suppression(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    smallest: int = policy.MIN_PUBLISHED_COUNT,
) -> DataFrame:
    """Return a headcount cube by term, program and age band, protected against differencing.

    A null term, program or age band marks the total over that dimension; totals over terms count a
    person once per term. No published count covers fewer than `smallest` distinct people. Ages are
    computed at the term start, or at `as_of` if the term has no start date.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    members = build_term_cohorts(records, as_of)
    classified = _classify_members(
        records, members, F.coalesce("term_start", "as_of"), "term"
    )
    with materialized(spark, classified) as member_rows:
        cell_counts = member_rows.groupBy("term", *_DIMENSIONS).agg(_headcount())
        distinct_counts = (
            member_rows.drop("term").distinct().cube(*_DIMENSIONS).agg(_headcount())
        )
        return suppress_cells(
            cell_counts, ["term", *_DIMENSIONS], smallest, distinct_counts
        )


def reidentification_risk(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Measure how many listed people could be re-identified by age, ZIP code and program alone.

    People with the same values for `attributes` form a group. Returns one row per attribute set and
    group size; `cumulative_share` is the share of people in groups of that size or smaller.
    """
    records = open_records(spark, source)
    listed_members = get_releasable_members(
        records, with_program(records, build_cohort(records, request))
    )
    members_with_zip = with_address(records, listed_members).withColumn(
        "zip5", F.substring("zip", 1, 5)
    )
    grouping_sets = {
        "age": ["age"],
        "age_zip": ["age", "zip5"],
        "age_zip_program": ["age", "zip5", "program_code"],
    }
    attributes_window = Window.partitionBy("attributes")
    cumulative_people = F.sum("people").over(attributes_window.orderBy("group_size"))
    return (
        compute_subtotals(
            members_with_zip, grouping_sets, group_size=F.count_distinct("person_id")
        )
        .groupBy(F.col("grain").alias("attributes"), "group_size")
        .agg(F.count("*").alias("group_count"), F.sum("group_size").alias("people"))
        .withColumn(
            "cumulative_share",
            cumulative_people / F.sum("people").over(attributes_window),
        )
    )
