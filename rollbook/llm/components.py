"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a `node` to a smaller `parent`. Minima are partially aggregated before each
shuffle and adjacency lists are never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import with_file_compaction
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import Materialiser, succession


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, min_parents_df, ["parent"], "left")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _get_min_parents(edges_df), ["node"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False))
    )
    by_node = endpoints_df.toDF("node", "is_child").groupBy("node")
    is_inner = F.bool_or("is_child") & (F.count("*") > 1)
    return by_node.agg(is_inner.alias("is_inner")).where("is_inner").count() == 0


def find_connected_components(
    pairs_df: DataFrame, materialize: Materialiser
) -> DataFrame:
    """Map each `node` in the (a, b) pairs to its component's smallest node, which is itself omitted.

    Each step is checkpointed to the shared folder and deleted once the next one is written.
    """
    edge_cols = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    edges_df = materialize(
        pairs_df.where(F.col("a") != F.col("b")).select(*edge_cols).distinct()
    )
    with succession() as materialize_step:
        checkpoint = with_file_compaction(materialize_step, edges_df.count())
        while not _is_star_forest(edges_df):
            edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
        return materialize(edges_df.toDF("node", "component"))
