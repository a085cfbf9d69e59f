"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Unlike cached blocks, a materialized table survives executor loss and gives Spark accurate size
statistics for planning downstream joins.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.paths import OwnedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary folder that is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="rollbook-", ignore_cleanup_errors=True)


def _create_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(spark, f"{get_shared_folder(spark)}/rollbook-{uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _create_folder(spark)
    folder.remove_at_exit()
    return str(folder)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a new scratch folder for a dry run if it is None."""
    return create_scratch_folder(spark) if out_dir is None else str(out_dir)


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to truncate lineage, keeping the files until the application exits."""
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block and read them back using `spark`."""
    folder = _create_folder(spark)
    try:
        yield _write_and_read(spark, rows, str(folder))
    finally:
        folder.remove()


Materialiser = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace() -> Iterator[Materialiser]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows.sparkSession, rows))


@contextmanager
def succession() -> Iterator[Materialiser]:
    """Like `workspace`, but for iterative jobs: each table is deleted once the next is written."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(rows.sparkSession, rows))

        yield materialize_next
