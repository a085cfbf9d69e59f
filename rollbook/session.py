"""SparkSession builder with settings tuned for these jobs.

The settings do not affect results, so every job also works with a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Use a shuffled hash join to avoid sorting both sides when AQE finds all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split partitions that are still skewed after salting, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cache more generated code, since iterative and streaming jobs rerun the same stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "rollbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
