"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def for_each_table(
    spark: SparkSession, tables: Collection[str], job: Callable[[str], None]
) -> None:
    """Run `job` for all tables concurrently so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), table)
            for table in tables
        ]
    for future in futures:
        future.result()
