"""Write copies of the source tables with deleted people removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.programs import extract_person_id
from rollbook.jobs.parallel import for_each_table
from rollbook.operators.grouping import create_labels_df
from rollbook.operators.joins import anti_join, semi_join, union_all
from rollbook.plans.changes import CHANGE_ORDER, is_delete, latest_changes
from rollbook.plans.cohort import ENROLMENT_ID, get_enrolments
from rollbook.sources.paths import SharedPath
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize, resolve_output_folder
from rollbook.sources.versions import publish_once

PURGED_TABLES = (
    "person",
    "person_addresses_view",
    "perphone",
    "student_acad_cred",
    "stc_statuses",
    "student_programs",
    "stpr_dates",
)


def get_deleted_person_ids(records: Records) -> DataFrame:
    """Return the ids whose latest change is a delete, excluding those merged into another id."""
    changes_df = records["person_changes"].select(
        "id", "op", "merged_into", *CHANGE_ORDER
    )
    deletes_df = latest_changes(changes_df).where(
        is_delete() & F.col("merged_into").isNull()
    )
    return deletes_df.select(F.col("id").alias("person_id"))


def exclude_people(
    records: Records, table: str, deleted_ids_df: DataFrame
) -> DataFrame:
    """Return `table` without the rows belonging to any `person_id` in `deleted_ids_df`."""
    df = records[table]
    if table == "stc_statuses":
        enrolment_ids_df = semi_join(
            get_enrolments(records), deleted_ids_df, ["person_id"]
        ).select(ENROLMENT_ID)
        return anti_join(df, materialize(enrolment_ids_df), [ENROLMENT_ID])
    if table in ("student_programs", "stpr_dates"):
        person_id = extract_person_id()
    else:
        person_id = F.col("stc_person_id" if table == "student_acad_cred" else "id")
    retained_df = anti_join(
        df.withColumn("person_id", person_id), deleted_ids_df, ["person_id"]
    )
    return retained_df.select(*df.columns)


def deleted_person_purge(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Copy the seven person-related tables without deleted people and count the removed rows.

    Returns one row per table with its before, removed and after row counts.

    Each output folder holds one purge. The deleted ids are persisted first and every copy is built
    from the unmodified inputs, so a resumed run removes the same people from the remaining tables.
    Raises `FileExistsError` if the folder's purge is complete, as a rerun would miss newer deletes.
    """
    records = open_records(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    success_marker = SharedPath(spark, folder) / "_SUCCESS"
    if success_marker.exists():
        raise FileExistsError(f"{folder} holds a finished purge; use a new folder")
    deleted_ids_df = publish_once(
        spark, folder, "purged_ids.parquet", lambda: get_deleted_person_ids(records)
    )

    def purge_table(table: str) -> None:
        name = f"{table}.parquet"
        publish_once(
            spark, folder, name, lambda: exclude_people(records, table, deleted_ids_df)
        )

    for_each_table(spark, PURGED_TABLES, purge_table)
    success_marker.write_text("")

    purged_records = Records.from_folder(spark, folder)
    tagged_df = union_all(
        tables[table].select(
            F.lit(table).alias("table_name"), F.lit(is_copy).alias("is_copy")
        )
        for is_copy, tables in ((False, records), (True, purged_records))
        for table in PURGED_TABLES
    )
    rows_before = F.count_if(~F.col("is_copy"))
    rows_after = F.count_if("is_copy")
    return (
        tagged_df.unionByName(
            create_labels_df(spark, "table_name", PURGED_TABLES),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_removed"),
            rows_after.alias("rows_after"),
        )
    )
