"""Impact analysis of changes to the directory's code lists and minimum age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, union_all
from rollbook.plans.cohort import build_cohort
from rollbook.plans.directory import RELEASED_COLUMNS, enrich_members
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize

# Proposal under discussion: more eligible enrolments, more opt-out flags and a minimum age of 21.
PROPOSED_POLICY = Policy(
    levels=("C", "N", "H"),
    active_statuses=("N", "A", "P"),
    excluded_phone_types=("FAX", "BUS", "PAR"),
    ranked_phone_types=("CELL", "HOME"),
    domestic_countries=("US",),
    directory_flags=("N", "U"),
    privacy_flags=("DU", "L", "X"),
    minimum_age=21,
)


def directory_policy_impact(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    new_policy: Policy = PROPOSED_POLICY,
    old_policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the directory rows that a new policy would add, remove or change.

    One row per person and directory row whose count differs between the policies, so a changed row
    appears in both its old and new forms. `change_kind` indicates whether the person is added,
    removed or only changed. Both runs use the same `as_of` time and share one program lookup.
    """
    records, request = open_records(spark, source), request.timed()
    policies = {"old": old_policy, "new": new_policy}
    run_label = F.col("run")
    members = union_all(
        build_cohort(records, request, policy).withColumn("run", F.lit(name))
        for name, policy in policies.items()
    )
    members_with_program = materialize(with_program(records, members))
    directory_rows = union_all(
        enrich_members(records, members_with_program.where(run_label == name), policy)
        for name, policy in policies.items()
    )
    count_exprs = [
        F.count_if(run_label == name).alias(f"{name}_rows") for name in policies
    ]
    row_counts = materialize(
        directory_rows.groupBy("person_id", *RELEASED_COLUMNS).agg(*count_exprs)
    )
    change_kind = F.when(F.sum("old_rows") == 0, "added").when(
        F.sum("new_rows") == 0, "removed"
    )
    person_change_kinds = row_counts.groupBy("person_id").agg(
        change_kind.otherwise("changed").alias("change_kind")
    )
    return lookup_join(
        row_counts.where(F.col("old_rows") != F.col("new_rows")),
        person_change_kinds,
        ["person_id"],
    )
