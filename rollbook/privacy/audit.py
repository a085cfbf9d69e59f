"""Release audits: who was withheld and why, and who was disclosed to which requesters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import integer_divide
from rollbook.functions.enrolments import is_counted_level
from rollbook.functions.people import (
    date_at_age,
    has_directory_opt_out,
    has_privacy_hold,
    is_adult,
    is_minor,
    is_opted_out,
    is_releasable,
)
from rollbook.functions.text import coalesce_false
from rollbook.operators.joins import lookup_join
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.cohort import (
    build_cohort,
    build_cohorts,
    matches_request,
    get_calendar_enrolments,
    with_active_flag,
)
from rollbook.plans.people import get_releasable_members, people
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request, get_request_times
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize, resolve_output_folder
from rollbook.sources.versions import publish_table


def suppression_funnel(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Count the people remaining after each directory filter, applied in order.

    Returns one row per stage. The same enrolment must pass the first three filters, and the last
    stage counts exactly the people who are released.
    """
    records = open_records(spark, source)
    request_times = get_request_times(records, request)
    has_person_id = F.col("person_id").isNotNull()
    enrolments = get_calendar_enrolments(
        records, has_person_id & matches_request(request, request_times)
    )
    candidates = (
        with_active_flag(records, enrolments)
        .groupBy("person_id")
        .agg(
            F.bool_or(is_counted_level()).alias("counted"),
            F.bool_or(is_counted_level() & F.col("active")).alias("active"),
        )
        .join(people(records).withColumn("known", F.lit(True)), "person_id", "left")
    )
    stage_filters = {
        "enrolled": F.lit(True),
        "level": F.col("counted"),
        "active": F.col("active"),
        "known": F.col("known"),
        "directory_flag": ~has_directory_opt_out(),
        "privacy_flag": ~has_privacy_hold(),
        "adult": is_adult(request_times["as_of"]),
    }
    stages, cumulative_filter = [], F.lit(True)
    for stage_no, (stage, condition) in enumerate(stage_filters.items(), start=1):
        cumulative_filter &= condition
        stages.append(
            F.struct(F.lit(stage_no), F.lit(stage), F.count_if(cumulative_filter))
        )
    stage_counts = candidates.agg(F.array(*stages).alias("stages"))
    return stage_counts.select(F.inline("stages")).toDF("stage_no", "stage", "people")


def withheld_log(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
) -> DataFrame:
    """Write a log of why enrolled people were withheld, without names or contact data.

    One row per withheld cohort member, with a flag for each reason; several may apply. Keep
    `out_dir` separate from the release itself.
    """
    records = open_records(spark, source)
    as_of = F.col("as_of")
    has_person_record = F.col("known").isNotNull()
    withheld_members = (
        build_cohort(records, request)
        .join(people(records).withColumn("known", F.lit(True)), "person_id", "left")
        .where(~is_releasable(as_of))
        .select(
            "person_id",
            (~has_person_record).alias("no_record"),
            has_directory_opt_out().alias("directory_opt_out"),
            has_privacy_hold().alias("privacy_hold"),
            (has_person_record & F.col("birth_date").isNull()).alias("no_birth_date"),
            is_minor(as_of).alias("minor"),
        )
    )
    return publish_table(withheld_members, resolve_output_folder(spark, out_dir))


def coming_of_age(
    spark: SparkSession, source: Source, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """List enrolled people withheld only for being minors, with the date they become releasable.

    `release_date` is the 18th birthday; `within_term` is true if it is on or before the term end.
    """
    records = open_records(spark, source)
    release_date = date_at_age(F.col("birth_date"))
    within_term = coalesce_false(release_date <= F.col("term_end").cast("date"))
    return (
        build_cohort(records, request)
        .join(people(records), "person_id")
        .where(is_minor(F.col("as_of")) & ~is_opted_out())
        .select(
            "person_id",
            release_date.alias("release_date"),
            within_term.alias("within_term"),
        )
    )


def get_disclosures(records: Records) -> DataFrame:
    """Return one row per logged request and released person."""
    members = build_cohorts(
        records, records["directory_requests"], ["request_id", "requester"]
    )
    return get_releasable_members(records, members).select(
        "person_id", "request_id", "requester", "as_of"
    )


def disclosure_log(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise how often, when and to how many requesters each person was disclosed.

    Returns one row per person released by any valid logged request. Each request uses its own terms
    and `as_of` time. Distinct requesters are counted by exact string match.
    """
    return (
        get_disclosures(open_records(spark, source))
        .groupBy("person_id")
        .agg(
            F.count("request_id").alias("requests"),
            F.count_distinct("requester").alias("requesters"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
    )


def sample_by_program(members: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in `one_in` people per program, rounded up, and add `population`.

    Selects the lowest seeded hashes, so the sample is independent of row order and partitioning.
    """
    members = materialize(
        members.withColumn("draw", F.xxhash64(F.lit(seed), "person_id"))
    )
    program_window = SkewAwareWindow.of(
        members, ["program_code"], ["draw", "person_id"]
    )
    program_sizes = members.groupBy("program_code").agg(
        F.count("*").alias("population")
    )
    sample_size = integer_divide(F.col("population") + one_in - 1, one_in)
    ranked = lookup_join(
        program_window.with_row_number("place").rows,
        materialize(program_sizes),
        ["program_code"],
    )
    return ranked.where(F.col("place") <= sample_size).select(
        "person_id", "program_code", "population"
    )


def release_audit_sample(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic sample of listed people, stratified by program, for manual review.

    Samples one in `one_in` per program, rounded up, so every program is represented. `population`
    is the number of listed people in the program.
    """
    records = open_records(spark, source)
    listed_members = get_releasable_members(
        records, with_program(records, build_cohort(records, request))
    )
    return sample_by_program(
        listed_members.select("person_id", "program_code"), one_in, seed
    )
