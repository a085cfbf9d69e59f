"""A static enrolment lookup, partitioned so each micro-batch reads only the ID ranges it needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.operators.partitions import aggregate_per_key, estimate_task_count
from rollbook.plans.cohort import ENROLMENT_ID, get_enrolments
from rollbook.sources.records import Records
from rollbook.sources.scratch import create_scratch_folder
from rollbook.sources.tables import write_partitioned

RANGE_FOLDERS = 1024
# IDs that differ only in this many trailing digits were issued together, so their statuses
# arrive together.
RANGE_DIGITS = 4


def _id_range_bucket() -> Column:
    id_prefix = F.left(ENROLMENT_ID, F.length(ENROLMENT_ID) - RANGE_DIGITS)
    return F.pmod(F.hash(id_prefix), F.lit(RANGE_FOLDERS))


def _partition_enrolments_by_range(records: Records) -> DataFrame:
    lookup = get_enrolments(records).select(ENROLMENT_ID, "person_id", "term")
    lookup = aggregate_per_key(lookup, [ENROLMENT_ID], lambda rows: rows.distinct())
    lookup, spark = (
        lookup.withColumn("id_range", _id_range_bucket()),
        lookup.sparkSession,
    )
    path = f"{create_scratch_folder(spark)}/owners"
    write_partitioned(lookup, path, "id_range")
    return spark.read.schema(lookup.schema).parquet(path)


def with_enrolment_column(
    records: Records, entries: DataFrame, column: str
) -> DataFrame:
    """Add `person_id` or `term` to status entries, dropping those without a non-null match."""
    lookup = records.prepared(_partition_enrolments_by_range, "student_acad_cred")
    buckets = [
        bucket for (bucket,) in entries.select(_id_range_bucket()).distinct().collect()
    ]
    pruned_lookup = (
        lookup.where(F.col("id_range").isin(buckets))
        .select(ENROLMENT_ID, column)
        .dropna()
    )
    join_keys = [ENROLMENT_ID]
    return lookup_join(
        entries,
        prefilter_by_keys(pruned_lookup, entries, join_keys),
        join_keys,
        tasks=estimate_task_count(entries),
    )
