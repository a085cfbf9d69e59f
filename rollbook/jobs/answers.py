"""Process logged requests with exactly-once delivery.

The output folder contains `answers/request_id=<id>/` with each response's sorted CSV files, and
`register/` with one receipt per request. Each response folder is published atomically and includes
its receipt. If a run fails between delivery and registration, the next run recovers the receipt
instead of delivering the response again.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rollbook.jobs.export import EXPORT_SCHEMA
from rollbook.plans.cohort import build_cohorts
from rollbook.plans.directory import (
    COLUMN_LABELS,
    RELEASED_COLUMNS,
    build_directory_rows,
    sort_for_release,
)
from rollbook.plans.requests import validate_requests
from rollbook.sources.delimited import read_csv, write_csv
from rollbook.sources.paths import SharedPath
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import LONG, TEXT, schema
from rollbook.sources.scratch import materialized, resolve_output_folder
from rollbook.sources.tables import create_empty_df
from rollbook.sources.versions import Publication, draft_folder

# Requests processed per scan of the source tables. A failure loses at most one batch of work.
REQUEST_BATCH_SIZE = 32

_REQUEST_COLUMNS = ("term", "nc_term", "as_of")
_COUNT_COLUMNS = ("row_count", "people", "with_phone", "with_program")
REGISTER_SCHEMA = schema(
    request_id=LONG, outcome=TEXT, reason=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


class ResponseStore:
    """Storage for delivered responses and the register of processed requests."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = SharedPath(spark, root)

    def register(self) -> DataFrame:
        """Return one row per processed request with its outcome, rejection reason and counts."""
        folder = self._root / "register"
        if not folder.exists():
            return create_empty_df(self._spark, REGISTER_SCHEMA)
        return self._spark.read.json(str(folder), REGISTER_SCHEMA)

    def delivered_rows(self) -> DataFrame:
        """Return the rows of all delivered responses with their `request_id`."""
        folder = self._root / "answers"
        read_schema = StructType([*EXPORT_SCHEMA, StructField("request_id", LONG)])
        if folder.exists():
            df = read_csv(self._spark, str(folder), read_schema)
        else:
            df = create_empty_df(self._spark, read_schema)
        return df.toDF(*RELEASED_COLUMNS, "request_id").select(
            "request_id", *RELEASED_COLUMNS
        )

    def answer(
        self, records: Records, requests: DataFrame, wave_size: int = REQUEST_BATCH_SIZE
    ) -> None:
        """Answer or reject the `requests` not yet in the register.

        Valid requests are processed in batches of `wave_size`. If they fill at least one batch,
        active enrolments, phones and programs are computed once and reused across batches.
        """
        self._register_stranded()
        validated = validate_requests(records, requests).select(
            "request_id", "verdict", *_REQUEST_COLUMNS
        )
        unprocessed = validated.join(self.register(), "request_id", "left_anti")
        with materialized(
            self._spark, unprocessed.dropDuplicates(["request_id"])
        ) as pending:
            is_valid = F.col("verdict") == "ok"
            rejected = pending.where(~is_valid).select(
                "request_id", F.col("verdict").alias("reason")
            )
            self._register(
                rejected.withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(0))),
                "rejected",
            )
            remaining = accepted = pending.where(is_valid).drop("verdict")
            accepted_count = accepted.count()
            if accepted_count >= wave_size and not records.is_reusing:
                records = records.reusing({})
            for _ in range(0, accepted_count, wave_size):
                next_batch = remaining.orderBy("request_id").limit(wave_size)
                with materialized(self._spark, next_batch) as batch:
                    last_id = self._deliver(records, batch)
                remaining = accepted.where(F.col("request_id") > last_id)

    def _answer_path(self, request_id: int) -> SharedPath:
        return self._root / f"answers/request_id={request_id}"

    def _register(self, receipts: DataFrame, outcome: str) -> None:
        with draft_folder(self._spark, str(self._root)) as staging_dir:
            receipts_dir = staging_dir / "receipts"
            receipts.withColumn("outcome", F.lit(outcome)).write.json(str(receipts_dir))
            for name in receipts_dir.names():
                if name.startswith("part-") and (receipts_dir / name).size():
                    (receipts_dir / name).move_to(self._root / f"register/{name}")

    def _register_stranded(self) -> None:
        """Register responses that a failed run delivered but did not record (at most one batch)."""
        partitions = (name.partition("=") for name in (self._root / "answers").names())
        delivered = [
            {key: int(value)} for key, _, value in partitions if key == "request_id"
        ]
        if not delivered:
            return
        unregistered = self._receipts(delivered).join(
            self.register(), "request_id", "left_anti"
        )
        entries = [
            {
                "request_id": request_id,
                **Publication.at(self._answer_path(request_id)).notes,
            }
            for (request_id,) in unregistered.select("request_id").collect()
        ]
        if entries:
            self._register(
                self._receipts(entries).fillna(0, _COUNT_COLUMNS), "answered"
            )

    def _receipts(self, entries: list[dict]) -> DataFrame:
        receipt_array = F.from_json(
            F.lit(json.dumps(entries)), ArrayType(REGISTER_SCHEMA)
        )
        return self._spark.range(0, 1, 1, 1).select(F.inline(receipt_array))

    def _deliver(self, records: Records, batch: DataFrame) -> int:
        """Deliver and register one batch of responses, and return its highest request id."""
        with (
            materialized(
                self._spark, _build_response_rows(records, batch)
            ) as response_rows,
            materialized(
                self._spark, _count_by_request(batch, response_rows)
            ) as receipts,
            draft_folder(self._spark, str(self._root)) as staging_dir,
        ):
            labelled = sort_for_release(response_rows, "request_id").withColumnsRenamed(
                COLUMN_LABELS
            )
            write_csv(labelled, str(staging_dir / "answers"), "request_id")
            for request_id, *counts in receipts.orderBy("request_id").collect():
                folder = staging_dir / f"answers/request_id={request_id}"
                if not folder.exists():
                    (folder / "part-00000.csv").write_text(
                        ",".join(COLUMN_LABELS.values()) + "\n"
                    )
                response = Publication(folder, dict(zip(_COUNT_COLUMNS, counts)))
                response.publish_as(self._answer_path(request_id))
            self._register(receipts, "answered")
        return request_id


def _build_response_rows(records: Records, batch: DataFrame) -> DataFrame:
    """Build the directory rows for each request in a batch, reading only the requested terms."""
    term_codes = batch.select(F.explode(F.array("term", "nc_term"))).dropna().distinct()
    term_filter = F.col("term").isin(sorted(code for (code,) in term_codes.collect()))
    # Deduplicate requests with identical parameters and compute them once under the lowest id.
    unique_requests = batch.groupBy(*_REQUEST_COLUMNS).agg(
        F.min("request_id").alias("request_id"),
        F.collect_list("request_id").alias("askers"),
    )
    cohorts = build_cohorts(
        records, unique_requests.drop("askers"), ["request_id"], term_filter
    )
    id_mapping = F.broadcast(unique_requests.select("request_id", "askers"))
    response_rows = build_directory_rows(records, cohorts).join(
        id_mapping, "request_id"
    )
    return response_rows.withColumn("request_id", F.explode("askers")).drop("askers")


def _count_by_request(batch: DataFrame, response_rows: DataFrame) -> DataFrame:
    counts = response_rows.groupBy("request_id").agg(
        F.count("*"),
        F.count_distinct("person_id"),
        F.count_if(F.col("phone") != ""),
        F.count_if(F.col("program_code") != ""),
    )
    counts = counts.toDF("request_id", *_COUNT_COLUMNS)
    return (
        batch.select("request_id")
        .join(counts, "request_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def directory_request_batch(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Write each pending request's response to its own folder and return all delivered rows.

    Each request uses its own terms and `as_of` timestamp. Requests without a known term or a
    timestamp are rejected, with the reason recorded in the register.
    """
    records = open_records(spark, source)
    store = ResponseStore(spark, resolve_output_folder(spark, out_dir))
    store.answer(records, records["directory_requests"], wave_size)
    return store.delivered_rows()
