"""Export results for requesters as CSV, Parquet or JSON files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.people import is_releasable
from rollbook.functions.phones import phone_priority
from rollbook.operators.joins import lookup_join
from rollbook.plans.cohort import get_attendance
from rollbook.plans.contact import get_printable_phones
from rollbook.plans.directory import COLUMN_LABELS, RELEASED_COLUMNS, directory_extract
from rollbook.plans.people import people
from rollbook.plans.programs import get_valid_programs
from rollbook.plans.requests import DEFAULT_REQUEST, Request, get_term_calendar
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.delimited import (
    RECORDS_PER_FILE,
    read_csv,
    with_record_number,
    write_csv,
)
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import TEXT, schema
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.versions import VersionedFolder, publish_table, replacing

EXPORT_SCHEMA = schema(
    **{COLUMN_LABELS[name]: dtype for name, dtype in RELEASED_COLUMNS.items()}
)

NESTED_SCHEMA = schema(
    person_id=TEXT,
    phones=ArrayType(schema(type=TEXT, number=TEXT)),
    programs=ArrayType(schema(code=TEXT, title=TEXT)),
    active_terms=ArrayType(TEXT),
)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export, adding a `row_no` that is sequential across its files."""
    numbered = with_record_number(read_csv(spark, folder, EXPORT_SCHEMA), "row_no")
    return numbered.toDF("row_no", *RELEASED_COLUMNS)


def directory_export_csv(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
    records_per_file: int = RECORDS_PER_FILE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the sorted directory as CSV with column labels and return the exported rows.

    Each run fully replaces `out_dir/current`, the folder delivered to the requester. Previous
    exports are archived in `out_dir/_superseded`, subject to the owner's retention policy.
    """
    labelled = directory_extract(spark, source, request, policy).withColumnsRenamed(
        COLUMN_LABELS
    )
    with replacing(spark, resolve_output_folder(spark, out_dir), "current") as export:
        write_csv(labelled, str(export.path), records_per_file=records_per_file)
    return read_export(spark, str(export.path))


def directory_export_parquet(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    request: Request = DEFAULT_REQUEST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the sorted directory as Parquet and return the exported rows."""
    directory = directory_extract(spark, source, request, policy)
    return publish_table(directory, resolve_output_folder(spark, out_dir))


def _collect_sorted_by_person(
    df: DataFrame, output_col: str, order: list[Column | str], item: Column
) -> DataFrame:
    entries = F.collect_list(F.struct(*order, item.alias("item")))
    return df.groupBy("person_id").agg(F.sort_array(entries)["item"].alias(output_col))


def build_nested_records(records: Records, as_of: datetime) -> DataFrame:
    """Build one row per releasable person, with arrays of all their phones, programs and terms."""
    persons = (
        people(records)
        .where(is_releasable(timestamp_ntz_lit(as_of)))
        .select("person_id")
    )
    # The catalog and calendar bound the size of the program and term arrays. Phones have no such
    # bound, so filter them to exported people before aggregating.
    phones = lookup_join(
        get_printable_phones(records), persons, ["person_id"], "left_semi"
    ).distinct()
    programs = get_valid_programs(records, as_of)
    terms = lookup_join(get_attendance(records), get_term_calendar(records), ["term"])
    phone = F.struct("personal_phone_type", "personal_phone_number")
    program = F.struct("program_code", "program_title")
    for aggregated in (
        _collect_sorted_by_person(phones, "phones", [phone_priority(), "pos"], phone),
        _collect_sorted_by_person(
            programs, "programs", ["start_date", "program_code"], program
        ),
        _collect_sorted_by_person(terms, "active_terms", ["term_start"], F.col("term")),
    ):
        field = NESTED_SCHEMA[aggregated.columns[-1]]
        items = F.coalesce(F.col(field.name).cast(field.dataType), F.array())
        persons = persons.join(aggregated, "person_id", "left").withColumn(
            field.name, items
        )
    return persons


def student_record_nested(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export each releasable person's phones, programs and active terms as a JSON Lines record.

    Arrays are untruncated, sorted by priority or date, and empty rather than null. Returns the
    records read back from the export.
    """
    as_of = as_of or clock.now()
    nested = build_nested_records(open_records(spark, source), as_of)
    with VersionedFolder(
        spark, resolve_output_folder(spark, out_dir)
    ).next_version() as export:
        nested.write.json(str(export.path), ignoreNullFields=False)
    return spark.read.json(str(export.path), NESTED_SCHEMA, mode="FAILFAST")
