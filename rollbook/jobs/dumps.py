"""Write and ingest CSV dumps of the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.parallel import for_each_table
from rollbook.plans.directory import directory_extract
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.delimited import read_dump, write_csv
from rollbook.sources.paths import SharedPath
from rollbook.sources.records import table_path
from rollbook.sources.schemas import DIRECTORY_TABLES, SCHEMAS, TEXT, schema
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.tables import create_empty_df
from rollbook.sources.versions import VersionedFolder, draft_folder

QUARANTINE_SCHEMA = schema(problem=TEXT, record=TEXT, table_name=TEXT)


def dump_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], dump_dir: str
) -> None:
    """Write each table as CSV to a new `dump_dir/<table name>` folder."""
    for_each_table(
        spark, tables, lambda name: write_csv(tables[name], f"{dump_dir}/{name}")
    )


def load_dumps(spark: SparkSession, dump_dir: str, out_dir: str) -> str:
    """Convert CSV dumps to a folder of Parquet tables that any job can use as its source.

    Each dump is parsed once. Malformed records are written to the `quarantine` subfolder.
    """
    with (
        VersionedFolder(spark, out_dir).next_version() as version,
        draft_folder(spark, out_dir) as staging_dir,
    ):

        def load_table(table: str) -> None:
            df = read_dump(spark, f"{dump_dir}/{table}", table)
            flagged = df.withColumn("readable", F.col("problem").isNull())
            flagged.write.partitionBy("readable").parquet(str(staging_dir / table))
            valid_dir = staging_dir / f"{table}/readable=true"
            malformed_dir = staging_dir / f"{table}/readable=false"
            target_path = table_path(str(version.path), table)
            if valid_dir.exists():
                valid_dir.move_to(SharedPath(spark, target_path))
            else:
                create_empty_df(spark, SCHEMAS[table]).write.parquet(target_path)
            if malformed_dir.exists():
                malformed_dir.move_to(version.path / f"quarantine/table_name={table}")

        for_each_table(spark, DIRECTORY_TABLES, load_table)
    return str(version.path)


def read_dump_quarantine(spark: SparkSession, loaded_dir: str) -> DataFrame:
    """Read the records quarantined by `load_dumps`, with their table name and error reason."""
    folder = SharedPath(spark, loaded_dir) / "quarantine"
    if not folder.exists():
        return create_empty_df(spark, QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(str(folder))


def directory_extract_from_dumps(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
) -> DataFrame:
    """Build the directory extract for a request from CSV dumps, quarantining malformed records.

    `dump_dir` contains one folder of CSV files per table. The converted tables and quarantined
    records are saved as a new version in `out_dir`.
    """
    loaded_dir = load_dumps(spark, dump_dir, resolve_output_folder(spark, out_dir))
    return directory_extract(spark, loaded_dir, request)
