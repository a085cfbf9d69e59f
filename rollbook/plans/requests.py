"""Directory requests and the term calendar that they refer to."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.operators.joins import lookup_join
from rollbook.sources.records import Records, Source, open_records


@dataclass(frozen=True)
class Request:
    """Parameters of a directory request.

    `nc_term` adds non-credit students whose course starts during `term`. `as_of` is the reference
    time for ages and open-ended periods, and defaults to the time of the run. Current statuses
    are always used, regardless of `as_of`.
    """

    term: str
    nc_term: str | None = None
    as_of: datetime | None = None

    def timed(self) -> "Request":
        """Return a copy with `as_of` defaulted to now, so downstream steps use the same timestamp."""
        return replace(self, as_of=self.as_of or clock.now())


# Used when a job is called without a request: winter 2022/23, as of the current time.
DEFAULT_REQUEST = Request("W22/23", "N22/23")


def get_term_calendar(records: Records) -> DataFrame:
    """Return each `term` in the calendar with its `term_start` and `term_end`."""
    return records["terms"].select(
        F.col("terms_id").alias("term"),
        F.col("term_start_date").alias("term_start"),
        F.col("term_end_date").alias("term_end"),
    )


def get_request_times(records: Records, request: Request) -> dict[str, Column]:
    """Return a request's `term_start`, `term_end` and `as_of` as literals for predicate pushdown.

    An unknown term has null bounds. Raises ValueError if the term is duplicated in the calendar.
    """
    term_rows = (
        get_term_calendar(records).where(F.col("term") == F.lit(request.term)).take(2)
    )
    if len(term_rows) > 1:
        raise ValueError(f"term {request.term} is listed more than once")
    start, end = (
        (term_rows[0].term_start, term_rows[0].term_end) if term_rows else (None, None)
    )
    as_of = request.timed().as_of
    return {
        "term_start": timestamp_ntz_lit(start),
        "term_end": timestamp_ntz_lit(end),
        "as_of": timestamp_ntz_lit(as_of),
    }


def create_requests_df(
    spark: SparkSession, requests: Mapping[int, Request]
) -> DataFrame:
    """Create a DataFrame shaped like `directory_requests` from a small mapping of ids to requests."""
    request_structs = [
        F.struct(
            F.lit(request_id).cast("long").alias("request_id"),
            F.lit(request.term).cast("string").alias("term"),
            F.lit(request.nc_term).cast("string").alias("nc_term"),
            timestamp_ntz_lit(request.timed().as_of).alias("as_of"),
        )
        for request_id, request in requests.items()
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*request_structs)))


def validate_requests(records: Records, requests: DataFrame) -> DataFrame:
    """Add the term bounds and a `verdict`: ok, or the reason the request is invalid."""
    calendar = get_term_calendar(records).withColumn("_listed", F.lit(True))
    verdict = (
        F.when(F.col("term").isNull(), "no_term")
        .when(F.col("_listed").isNull(), "unknown_term")
        .when(F.col("as_of").isNull(), "no_as_of")
        .otherwise("ok")
    )
    validated = lookup_join(requests, calendar, ["term"], "left").withColumn(
        "verdict", verdict
    )
    return validated.drop("_listed")


def term_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each logged request and look up its term's start and end dates.

    One row per request. `verdict` is ok, no_term, unknown_term or no_as_of; a term without dates
    is still ok. `nc_term_listed` is null if no non-credit term was requested.
    """
    records = open_records(spark, source)
    nc_terms = records["terms"].select(
        F.col("terms_id").alias("nc_term"), F.lit(True).alias("listed")
    )
    validated = validate_requests(records, records["directory_requests"])
    return lookup_join(validated, nc_terms, ["nc_term"], "left").select(
        "request_id",
        "term_start",
        "term_end",
        "verdict",
        F.when(F.col("nc_term").isNotNull(), F.col("listed").isNotNull()).alias(
            "nc_term_listed"
        ),
    )
