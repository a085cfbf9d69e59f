"""Opt-out history, derived from the person table and its change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.people import is_opted_out
from rollbook.functions.text import coalesce_false
from rollbook.operators.joins import semi_join, lookup_join
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.changes import (
    CHANGE_ORDER,
    snapshot_to_inserts,
    latest_changes,
    is_opt_out,
)
from rollbook.privacy.audit import get_disclosures
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize


def opt_out_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build the periods in which each person was opted out; an open start or end is null.

    Returns one row per contiguous period, numbered chronologically. `valid_from` is null if the
    person table already shows the opt-out, and `valid_to` is exclusive. A delete ends a period, and
    timestamp ties are broken by the highest `change_id`.
    """
    records = open_records(spark, source)
    changes = records["person_changes"]
    state_columns = ["id", *CHANGE_ORDER, is_opt_out().alias("opted_out")]
    initial_states = snapshot_to_inserts(
        records["person"].where(is_opted_out())
    ).select(*state_columns)
    states = latest_changes(
        changes.select(*state_columns), ["id", "changed_at"]
    ).unionByName(initial_states)

    changed_at = F.col("changed_at")
    opted_out = F.col("opted_out")
    transitions = (
        SkewAwareWindow.of(states, ["id"], [changed_at], probe=changes)
        .with_previous("before", opted_out)
        .where(opted_out != coalesce_false(F.col("before")))
        .with_running_total("period_no", opted_out.cast("int"))
    )
    period_keys = F.col("id").alias("person_id"), F.col("period_no").cast("int").alias(
        "period_no"
    )
    return transitions.rows.groupBy(*period_keys).agg(
        F.max(F.when(opted_out, changed_at)).alias("valid_from"),
        F.max(F.when(~opted_out, changed_at)).alias("valid_to"),
    )


def _get_disclosures_for_changes(records: Records, changes: DataFrame) -> DataFrame:
    """Return disclosures for the few people in `changes`, pre-filtering to their enrolments."""
    person_ids = changes.select(F.col("id").alias("stc_person_id"))
    matching_enrolments = semi_join(
        records["student_acad_cred"], person_ids, ["stc_person_id"]
    )
    return get_disclosures(records.replacing(student_acad_cred=matching_enrolments))


def release_recall(spark: SparkSession, source: Source) -> DataFrame:
    """List, per request, the released people whose latest change is an opt-out.

    Each requester should be asked to remove these people.
    """
    records = open_records(spark, source)
    changes = records["person_changes"].select(
        "id", *CHANGE_ORDER, is_opt_out().alias("opted_out")
    )
    current_opt_outs = materialize(latest_changes(changes).where("opted_out"))
    return (
        _get_disclosures_for_changes(records, current_opt_outs)
        .join(current_opt_outs.withColumnRenamed("id", "person_id"), "person_id")
        .select("request_id", "requester", "person_id", "change_id", "changed_at")
    )


def missed_opt_outs(spark: SparkSession, source: Source) -> DataFrame:
    """Find people released from the snapshot even though they had opted out since it was taken.

    Returns one row per logged request and person, with the change in effect at the request's
    `as_of` time. `received_late` is true if that change arrived after `as_of`.
    """
    records = open_records(spark, source)
    changes = records["person_changes"]
    candidate_disclosures = _get_disclosures_for_changes(
        records, changes.where(is_opt_out())
    ).drop("requester")
    states = changes.select(
        F.col("id").alias("person_id"),
        "change_id",
        "changed_at",
        "received_at",
        is_opt_out().alias("opted_out"),
    )
    prior_changes = lookup_join(states, candidate_disclosures, ["person_id"]).where(
        F.col("changed_at") <= F.col("as_of")
    )
    return (
        latest_changes(prior_changes, ["person_id", "request_id"])
        .where("opted_out")
        .select(
            "request_id",
            "person_id",
            "change_id",
            "changed_at",
            (F.col("received_at") > F.col("as_of")).alias("received_late"),
        )
    )
