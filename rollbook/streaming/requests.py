"""Streaming job that responds to directory requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.answers import ResponseStore
from rollbook.streaming.intake import Intake, StreamJob


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Respond to each incoming request exactly once, and return the request register.

    The register has one row per request, with its `outcome` and the number of records and people
    delivered. The output folder has the same layout as for `directory_request_batch`.
    """
    job = StreamJob(spark, data_dir, out_dir, intake)
    store = ResponseStore(spark, job.folder)
    job.run(
        job.read("directory_requests"),
        lambda batch, _: store.answer(job.records, batch),
    )
    return store.register().drop("reason")
