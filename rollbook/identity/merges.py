"""Resolve manually merged person records to their surviving ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graph import resolve_pointer_chains
from rollbook.operators.joins import lookup_join
from rollbook.plans.changes import CHANGE_ORDER, latest_changes
from rollbook.sources.records import Records, Source, open_records


def get_merge_targets(records: Records) -> DataFrame:
    """Return each merged id (`node`) with the id it was most recently merged into (`target`)."""
    merges = records["person_changes"].where(F.col("merged_into").isNotNull())
    latest_merges = latest_changes(merges.select("id", "merged_into", *CHANGE_ORDER))
    return latest_merges.select(
        F.col("id").alias("node"), F.col("merged_into").alias("target")
    )


def merged_id_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve merge chains to their surviving ids and flag cycles.

    Returns one row per merged id, based on its latest merge. `hops` is the number of merges
    followed. Both `hops` and `surviving_id` are null when `cyclic` is true.
    """
    return resolve_pointer_chains(
        get_merge_targets(open_records(spark, source))
    ).select(
        F.col("node").alias("person_id"),
        F.col("target").alias("surviving_id"),
        F.col("hops").cast("int").alias("hops"),
        F.col("target").isNull().alias("cyclic"),
    )


def rekeyed_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Rekey merged people's enrolments to the surviving id, keeping the old id in `merged_from`.

    Enrolments with a cyclic merge chain are left unchanged. The result can replace
    `student_acad_cred` via `Records.replacing`.
    """
    records = open_records(spark, source)
    enrolments = records["student_acad_cred"]
    id_mapping = merged_id_resolution(spark, records).withColumnRenamed(
        "person_id", "stc_person_id"
    )
    merged_from = F.when(F.col("surviving_id").isNotNull(), F.col("stc_person_id"))
    resolved_id = F.coalesce("surviving_id", "stc_person_id")
    return (
        lookup_join(enrolments, id_mapping, ["stc_person_id"], "left")
        .withColumns({"stc_person_id": resolved_id, "merged_from": merged_from})
        .select(*enrolments.columns, "merged_from")
    )
