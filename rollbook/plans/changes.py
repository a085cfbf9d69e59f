"""Change ordering and operation semantics for the person change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.people import is_opted_out
from rollbook.operators.grouping import last_per_group

CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether a change deletes the person."""
    return F.col("op") == "D"


def is_opt_out() -> Column:
    """Return whether a change is an upsert that leaves the person opted out."""
    return ~is_delete() & is_opted_out()


def latest_changes(changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest change for each key by event time, regardless of arrival order."""
    return last_per_group(changes, keys, CHANGE_ORDER)


def snapshot_to_inserts(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to inserts with null timestamps, so any real change supersedes them."""
    return snapshot.withColumns(
        {
            "op": F.lit("I"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("long"),
        }
    )
