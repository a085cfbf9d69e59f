"""A record-level release that is k-anonymous on age, ZIP code and program."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.people import age_band
from rollbook.operators.joins import lookup_join, union_all
from rollbook.plans.cohort import ENROLMENT_ID, get_active_enrolments, matches_request
from rollbook.plans.contact import with_address
from rollbook.plans.people import get_releasable_members
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request, get_request_times
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import resolve_output_folder, workspace
from rollbook.sources.versions import publish_table


def _generalisation_levels() -> list[dict[str, Column]]:
    """Return the columns each level retains besides the age band, from finest to coarsest."""
    program_columns = {"program_code": F.col("program_code")}
    return [
        {"age": F.col("age"), "zip": F.substring("zip", 1, 5), **program_columns},
        {"zip": F.substring("zip", 1, 3), **program_columns},
        program_columns,
        {},
    ]


def _get_quasi_identifiers(records: Records, request: Request) -> DataFrame:
    """Return each listed person's quasi-identifiers and course load, using their lowest ZIP."""
    request_times = get_request_times(records, request)
    enrolments_by_person = get_active_enrolments(
        records, matches_request(request, request_times)
    ).groupBy("person_id")
    members = enrolments_by_person.agg(
        F.count_distinct(ENROLMENT_ID).alias("enrolments")
    ).withColumns(request_times)
    directory_rows = with_address(
        records, with_program(records, get_releasable_members(records, members))
    )
    rows_by_person = directory_rows.groupBy(
        "person_id", "age", "program_code", "enrolments"
    )
    quasi_identifiers = rows_by_person.agg(F.min("zip").alias("zip")).drop("person_id")
    return quasi_identifiers.withColumn("age_band", age_band(F.col("age")))


def deidentified_release(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
    smallest: int = policy.MIN_PUBLISHED_COUNT,
) -> DataFrame:
    """Write one record per listed person, generalised into groups of at least `smallest` records.

    Each `level` groups the remaining people and releases the groups that are large enough. Levels
    retain progressively less: age, ZIP code and program; ZIP prefix and program; program; age band
    only. Any records still remaining are suppressed. No id, name or birth date is written.
    """
    with workspace() as materialize:
        remaining, released_by_level = (
            materialize(_get_quasi_identifiers(open_records(spark, source), request)),
            [],
        )
        for level, level_columns in enumerate(_generalisation_levels(), start=1):
            group_keys, generalised = [
                "age_band",
                *level_columns,
            ], remaining.withColumns(level_columns)
            with_counts = materialize(
                lookup_join(
                    generalised, generalised.groupBy(*group_keys).count(), group_keys
                )
            )
            meets_min_size = F.col("count") >= smallest
            output_columns = [
                level_columns.get(name, F.lit(None)).alias(name)
                for name in _generalisation_levels()[0]
            ]
            released_by_level.append(
                with_counts.where(meets_min_size).select(
                    F.lit(level).alias("level"),
                    "age_band",
                    *output_columns,
                    "enrolments"
                )
            )
            remaining = with_counts.where(~meets_min_size).drop("count")
        released_rows = union_all(released_by_level)
        # Sort so that row order in the output files does not leak the earlier ordering by id.
        sorted_rows = released_rows.orderBy(
            *released_rows.columns, F.spark_partition_id()
        )
        return publish_table(sorted_rows, resolve_output_folder(spark, out_dir))
