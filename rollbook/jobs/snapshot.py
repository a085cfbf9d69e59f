"""Write a bucketed snapshot of the records, optimized for repeated directory requests."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.enrolments import is_current
from rollbook.jobs.parallel import for_each_table
from rollbook.plans.contact import select_best_phones
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import DIRECTORY_TABLES


def _reduce_to_one_row_per_key(records: Records) -> dict[str, DataFrame]:
    """Return the rows the directory needs from each large table, with the join key column first."""
    return {
        "student_acad_cred": records["student_acad_cred"].distinct(),
        "stc_statuses": records["stc_statuses"].where(is_current()).distinct(),
        "student_programs": records["student_programs"],
        "stpr_dates": records["stpr_dates"].where(is_current()).distinct(),
        "person": records["person"],
        "perphone": select_best_phones(records).withColumnRenamed("person_id", "id"),
    }


def write_directory_snapshot(
    spark: SparkSession, source: Source, database: str, buckets: int
) -> Records:
    """Write the directory's tables to an empty catalog database, bucketed by their join keys.

    A directory built from the returned records joins enrolments to statuses, and programs to
    their dates, without a shuffle. Each bucketed table has one row per key, which avoids skew.
    Older history entries and unused phones are dropped, so the snapshot supports the directory
    and its exports, but not data quality checks or jobs that analyze history.
    """
    records = open_records(spark, source)
    tables_to_bucket = _reduce_to_one_row_per_key(records)

    def write_table(table: str) -> None:
        writer = records[table].write
        if table in tables_to_bucket:
            key = tables_to_bucket[table].columns[0]
            writer = (
                tables_to_bucket[table]
                .repartition(buckets, key)
                .write.bucketBy(buckets, key)
                .sortBy(key)
            )
        writer.format("parquet").saveAsTable(f"{database}.{table}")

    for_each_table(spark, DIRECTORY_TABLES, write_table)
    return Records.from_catalog(spark, database)
