"""Build the directory of enrolled adults who have not opted out, with contact details and program."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.cohort import build_cohort
from rollbook.plans.contact import ADDRESS_COLUMNS, with_address, with_phone
from rollbook.plans.people import get_releasable_members
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import DATE, INT, TEXT

# Released columns in output order, mapped to the labels shown to the requester.
COLUMN_LABELS = {
    "last_name": "Last Name",
    "first_name": "First Name",
    "suffix": "Suffix",
    "birthdate": "Birthdate",
    "age": "Age",
    "address_line1": "Address Line 1",
    "address_line2": "Address Line 2",
    "city": "City",
    "state": "State",
    "zip": "ZIP Code",
    "country": "Country",
    "phone": "Phone",
    "program_code": "Program Code",
    "program_title": "Program Title",
}
RELEASED_COLUMNS = dict.fromkeys(COLUMN_LABELS, TEXT) | {"birthdate": DATE, "age": INT}

# People without a program sort first. The columns after the names are deterministic tie-breakers.
RELEASE_ORDER = [
    "catalog_title",
    "last_name",
    "first_name",
    "person_id",
    *ADDRESS_COLUMNS,
]


def enrich_members(
    records: Records, members_with_program: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter `members_with_program` to releasable people and add personal and contact details.

    The program, person and phone joins all use the person id and share one partitioning. The
    address join comes last because it uses a different join key and is the only one that can fan out.
    """
    releasable_members = get_releasable_members(records, members_with_program, policy)
    return with_address(
        records, with_phone(records, releasable_members, policy), policy
    )


def build_directory_rows(
    records: Records, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build unsorted directory rows from a members table, retaining person ids and sort columns."""
    return enrich_members(records, with_program(records, members), policy)


def sort_for_release(df: DataFrame, *keys: str) -> DataFrame:
    """Sort directory rows within `keys`, and select only `keys` and the released columns."""
    # Rows that still tie are identical; the partition id spreads large groups of them across sort tasks.
    sorted_df = df.orderBy(*keys, *RELEASE_ORDER, F.spark_partition_id())
    return sorted_df.select(*keys, *RELEASED_COLUMNS)


def directory_extract(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the directory extract for a public-records request, sorted by program and name.

    Returns enrolled adults who have not opted out, with the 14 columns in `COLUMN_LABELS` and no
    ids. Each person has one row per matching address row, or one row if there is no match. Missing
    values are empty strings, except for first and last name. An unknown term returns no rows.
    `policy` defines all code lists and the minimum age.
    """
    records = open_records(spark, source)
    return sort_for_release(
        build_directory_rows(records, build_cohort(records, request, policy), policy)
    )


def directory_extract_main_term_only(
    spark: SparkSession,
    source: Source,
    request: Request = DEFAULT_REQUEST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the directory extract, ignoring the request's non-credit term.

    Enrolments at the non-credit level are still included if they are in the main term.
    """
    return directory_extract(spark, source, replace(request, nc_term=None), policy)
