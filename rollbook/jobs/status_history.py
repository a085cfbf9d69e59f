"""Incrementally merge incoming statuses into stored enrolment status histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import interval_since_epoch
from rollbook.operators.grouping import last_per_group
from rollbook.operators.joins import lookup_join, reduce_duplicates
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.plans.cohort import ENROLMENT_ID
from rollbook.sources.schemas import INT, SCHEMAS, TEXT, TIME, schema
from rollbook.sources.scratch import materialized
from rollbook.sources.tables import MergeTable

_COLUMNS = SCHEMAS["stc_statuses"].names
_KEYS = [ENROLMENT_ID, "pos"]

# `arrival_pos` is a merged entry's original position, used to detect redelivered entries.
_STORED_SCHEMA = schema(
    student_acad_cred_id=TEXT,
    pos=INT,
    stc_status=TEXT,
    stc_status_date=TIME,
    arrival_pos=INT,
    merge_no=INT,
)


def _rank_new_entries(new_df: DataFrame) -> DataFrame:
    """Rank each enrolment's new entries by date descending (nulls last), then by position."""
    status_date = F.col("stc_status_date")
    order_by = [status_date.isNull(), -interval_since_epoch(status_date), "pos"]
    window = SkewAwareWindow.of(new_df, [ENROLMENT_ID], order_by)
    return window.with_row_number("new_pos").rows


def _shift_existing_entries(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each updated enrolment's existing entries, offset by its number of new entries."""
    new_counts_df = new_df.groupBy(ENROLMENT_ID).agg(F.count("*").alias("arrived"))
    affected_df = lookup_join(existing_df, new_counts_df, [ENROLMENT_ID])
    return affected_df.withColumn("new_pos", F.col("pos") + F.col("arrived"))


class StatusHistory:
    """Status histories in the `stc_statuses` schema, with contiguous positions starting at 1.

    A merge writes only the histories that have new entries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = MergeTable(
            spark,
            folder,
            _STORED_SCHEMA,
            _KEYS,
            lambda df: last_per_group(df, _KEYS, ["merge_no"]),
        )

    def read(self) -> DataFrame:
        """Return all entries with the `stc_statuses` columns."""
        return self._table.read().select(*_COLUMNS)

    def compact(self) -> None:
        """Compact the table so that it no longer depends on older versions."""
        self._table.compact()

    def create(self, history_df: DataFrame) -> None:
        """Load the initial histories, deduplicated and renumbered. No-op if already initialized."""
        if self._table.merges():
            return
        window = SkewAwareWindow.of(history_df, [ENROLMENT_ID], ["pos"], distinct=True)
        numbered_df = window.with_row_number("new_pos").rows
        self._store(numbered_df.withColumn("arrival_pos", F.lit(None).cast(INT)))

    def merge(self, incoming_df: DataFrame) -> None:
        """Prepend incoming entries to each history, latest first, skipping any already merged."""
        existing_df = self._table.read()
        arrival_pos = F.col("arrival_pos")
        seen_df = existing_df.where(arrival_pos.isNotNull()).withColumn(
            "pos", arrival_pos
        )
        unseen_df = reduce_duplicates(incoming_df.select(*_COLUMNS)).subtract(
            seen_df.select(*_COLUMNS)
        )
        with materialized(
            self._spark, unseen_df.withColumn("arrival_pos", F.col("pos"))
        ) as new_df:
            if not new_df.isEmpty():
                self._store(
                    _rank_new_entries(new_df).unionByName(
                        _shift_existing_entries(existing_df, new_df),
                        allowMissingColumns=True,
                    )
                )

    def _store(self, entries_df: DataFrame) -> None:
        column_updates = {
            "pos": F.col("new_pos").cast(INT),
            "merge_no": F.lit(self._table.merges()),
        }
        self._table.merge(entries_df.withColumns(column_updates))
