"""Tables maintained by the streaming jobs. They are safe to read while a job is running.

`folder` is always the job's `out_dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.enrolments import status_sort_key
from rollbook.operators.grouping import last_per_group
from rollbook.plans.changes import latest_changes
from rollbook.plans.cohort import ENROLMENT_ID
from rollbook.sources.schemas import DATE, INT, LONG, SCHEMAS, TEXT, TIME, schema
from rollbook.sources.tables import MergeTable

SESSION_KEY = ["person_id", "session_start"]

PRIVACY_STATE = schema(
    id=TEXT,
    op=TEXT,
    directory_flag=TEXT,
    privacy_flag=TEXT,
    birth_date=TIME,
    changed_at=TIME,
    change_id=LONG,
)


def _totals_table(
    spark: SparkSession, path: str, keys: StructType, *count_columns: str
) -> MergeTable:
    """Return a table that sums `count_columns` by key across merges."""

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys.names).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )

    table_schema = StructType([*keys, *schema(**dict.fromkeys(count_columns, LONG))])
    return MergeTable(spark, path, table_schema, keys.names, sum_counts)


def cohort_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of qualifying enrolment counts per cohort member."""
    return _totals_table(
        spark, f"{folder}/cohort", schema(person_id=TEXT), "enrolments"
    )


def daily_counts_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of status entry counts per term and day."""
    keys = schema(term=TEXT, day=DATE)
    return _totals_table(
        spark, f"{folder}/daily_counts", keys, "active_entries", "other_entries"
    )


def latest_entries(statuses: DataFrame) -> DataFrame:
    """Return the latest status entry for each enrolment, by status date."""
    return last_per_group(statuses, [ENROLMENT_ID], [status_sort_key()])


def latest_status_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of each enrolment's latest status, as selected by `latest_entries`."""
    table_schema = SCHEMAS["stc_statuses"]
    return MergeTable(
        spark, f"{folder}/latest_status", table_schema, [ENROLMENT_ID], latest_entries
    )


def activity_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of status entry timestamps for each person's enrolments."""
    table_schema = schema(
        person_id=TEXT, student_acad_cred_id=TEXT, pos=INT, time=TIME, day=DATE
    )
    return MergeTable(
        spark, f"{folder}/activity", table_schema, ["person_id"], DataFrame.distinct
    )


def sessions_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the sessions table, versioned by `batch`. Rows with null counts are tombstones."""
    time_fields = {"session_start": TIME, "session_end": TIME}
    table_schema = schema(
        person_id=TEXT, **time_fields, entries=LONG, enrolments=LONG, batch=LONG
    )
    get_latest = partial(last_per_group, keys=SESSION_KEY, order=["batch"])
    is_present = F.isnotnull("entries")
    return MergeTable(
        spark, f"{folder}/sessions", table_schema, SESSION_KEY, get_latest, is_present
    )


def privacy_state_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the internal state table that determines whether each ID may be released."""
    return MergeTable(
        spark, f"{folder}/privacy_state", PRIVACY_STATE, ["id"], latest_changes
    )


def suppression_list_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of IDs that must not be released. Rows with a null reason are tombstones."""
    table_schema = schema(person_id=TEXT, reason=TEXT, change_id=LONG, merge_no=INT)
    keys = ["person_id"]
    get_latest = partial(last_per_group, keys=keys, order=["merge_no"])
    is_present = F.isnotnull("reason")
    return MergeTable(
        spark, f"{folder}/suppression_list", table_schema, keys, get_latest, is_present
    )


def weekly_lag_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of total and late-arriving change counts per 7-day window."""
    keys = schema(week_start=DATE)
    return _totals_table(
        spark, f"{folder}/weekly_lag", keys, "changes", "late_changes", "late_opt_outs"
    )
