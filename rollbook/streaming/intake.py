"""Streaming ingestion of source tables, with exactly-once micro-batch writes.

Each table is a Parquet file source: any file added to `<table>.parquet/` is new input. None of
the jobs uses a watermark, because records arrive months late and must still be processed. State
therefore grows without bound, and is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.partitions import estimate_task_count
from rollbook.sources.paths import SharedPath
from rollbook.sources.records import Records, table_path
from rollbook.sources.schemas import SCHEMAS, check_schema
from rollbook.sources.scratch import materialized, resolve_output_folder
from rollbook.sources.tables import MergeTable
from rollbook.sources.versions import pin_parameters

# Use one state partition per core, or more for a large backlog. Each keeps a state store open.
MAX_PARTITIONS_PER_CORE = 8
MIN_SCAN_BYTES = 1024**2

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Each open state store has its own off-heap write buffer.
    f"{_STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class Intake:
    """File ingestion settings for a streaming job.

    Without a `poll_interval` (e.g. "1 minute"), the job processes the available data and returns;
    the next run resumes from the checkpoint. `state_partitions` is fixed on the job's first run,
    and defaults to a value based on the core count and backlog size.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None
    state_partitions: int | None = None


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob:
    """Manages a streaming job's sources and the output folder for its checkpoint and tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, intake: Intake
    ):
        self.folder = resolve_output_folder(spark, out_dir)
        self._spark = spark
        self._data_dir = str(data_dir)
        self._intake = intake
        self._backlog_bytes = 0
        self._backlog_tasks = 0
        self._shelf: dict = {}

    def fix(self, **parameters) -> None:
        """Pin `parameters` for the output folder, raising if they differ from its first run."""
        pin_parameters(self._spark, self.folder, **parameters)

    @property
    def records(self) -> Records:
        """The static tables, reloaded on each access so a long-running job sees new files.

        Data derived from them is cached across batches until the source files change.
        """
        return Records.from_folder(self._spark, self._data_dir).reusing(self._shelf)

    def read(self, table: str) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        path = table_path(self._data_dir, table)
        backlog = self._spark.read.schema(SCHEMAS[table]).parquet(path)
        if backlog.inputFiles():
            check_schema(table, self._spark.read.parquet(path).schema)
            self._backlog_tasks += estimate_task_count(backlog) or 0
        self._backlog_bytes += SharedPath(self._spark, path).size()
        return (
            self._spark.readStream.schema(SCHEMAS[table]).option(
                "maxFilesPerTrigger", self._intake.files_per_batch
            )
            # By default, Spark skips files more than a week older than the newest it has seen.
            .option("maxFileAge", "36500d")
            # A glob pattern allows a single-file path; Spark otherwise requires a directory.
            .parquet(table_path(self._data_dir, f"{{{table}}}"))
        )

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID. A restart may replay the last."""
        interval = self._intake.poll_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        cores = self._spark.sparkContext.defaultParallelism
        target_partitions = max(self._backlog_tasks, cores)
        num_partitions = self._intake.state_partitions or min(
            target_partitions, MAX_PARTITIONS_PER_CORE * cores
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session's settings when it starts.
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with _override_session_settings(self._spark, self._scan_settings()):
            with _override_session_settings(self._spark, settings):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _scan_settings(self) -> dict[str, str]:
        """Return settings that reduce the file split size for a large backlog.

        Splits must be small because each task holds its rows to deduplicate them. File sources read
        these settings from the original session, so they must stay set until the query ends.
        """
        if not self._backlog_tasks:
            return {}
        split_bytes = max(self._backlog_bytes // self._backlog_tasks, MIN_SCAN_BYTES)
        return {"spark.sql.files.maxPartitionBytes": str(split_bytes)}

    def run_on_copies(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Like `run`, but materialize each batch so `process_batch` can read it zero or more times.

        Stateful streams require this, since each batch must be computed exactly once.
        """

        def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
            with materialized(self._spark, batch) as rows:
                process_batch(rows, batch_id)

        self.run(stream, materialize_and_process)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Unlike streaming `dropDuplicates`, this collapses duplicates before the shuffle. A row is new
    if all its occurrences have the same batch timestamp, which Spark logs and reuses on replay.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("new")).where("new").drop("new")


def merge_once(table: MergeTable, rows: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch idempotently, skipping it if `batch_id` is already committed."""
    if table.progress().get("batch_id", -1) < batch_id:
        table.merge(rows, batch_id=batch_id)
