"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import Materialiser

# Narrow numeric tables are broadcast up to this many rows; larger ones are shuffled.
BROADCAST_ROWS = 250_000
ROWS_PER_FILE = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width columns if it is small enough.

    This avoids shuffling the other side of the join, which holds the texts.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to a narrow, materialized table: broadcast it if small, else salt keys."""
    hinted = broadcast_if_small(lookup)
    return (
        lookup_join(rows, lookup, [key], how)
        if hinted is lookup
        else rows.join(hinted, key, how)
    )


def with_file_compaction(materialize: Materialiser, rows: int) -> Materialiser:
    """Wrap `materialize` to avoid writing many small files for narrow tables of about `rows` rows.

    Uses repartition because a coalesced task holds the buffers of all its partitions at once.
    """

    def materialize_compacted(df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        num_files = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_FILE)
        needs_compaction = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) > 4 * num_files
        )
        return materialize(df.repartition(num_files) if needs_compaction else df)

    return materialize_compacted


def deterministic_uniform(seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) determined by `seed`, `doc_id` and `text`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53


def excerpt(max_chars: int) -> Column:
    """Return up to `max_chars` characters of `text`, starting at an offset derived from its hash."""
    num_offsets = F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    return F.substring(
        "text", (F.pmod(F.xxhash64("text"), num_offsets) + 1).cast("int"), max_chars
    )


def sample_training_excerpts(
    documents: DataFrame, max_samples: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample documents uniformly and return up to `max_samples` distinct excerpts as `text`."""
    fraction = max_samples / max(documents.count(), 1)
    sampled = documents.where(
        (deterministic_uniform(seed) < fraction) & F.col("text").isNotNull()
    )
    excerpts = sampled.select(excerpt(max_chars).alias("text")).distinct()
    return excerpts.orderBy(F.xxhash64("text")).limit(max_samples)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    group_col: str,
    order: list[str],
    materialize: Materialiser,
) -> DataFrame:
    """Add column `name`: the sum of `amount` over preceding rows with the same non-null `group_col`.

    Rows are range-partitioned evenly, so no task has to hold a whole group. Only subtotals are
    carried across partitions. The partitions are materialized because their bounds are sampled.
    """
    repartitioned = rows.repartitionByRange(group_col, *order)
    ranges = materialize(repartitioned.withColumn("_range", F.spark_partition_id()))

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    subtotals = ranges.groupBy(group_col, "_range").agg(F.sum(amount).alias("_carried"))
    group_window = Window.partitionBy(group_col).orderBy("_range")
    range_offsets = subtotals.withColumn(
        "_carried", sum_preceding(F.col("_carried"), group_window)
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(*order)
    return (
        ranges.join(range_offsets, [group_col, "_range"])
        .withColumn(name, F.col("_carried") + sum_preceding(amount, range_window))
        .drop("_range", "_carried")
    )
