"""Graph algorithms that handle any depth in O(log depth) iterations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.scratch import materialize, materialized, succession


def _relabel_nodes(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    mapping_df = leaders_df.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined_df = lookup_join(df, mapping_df, [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )


def normalise_edges(edges_df: DataFrame) -> DataFrame:
    """Order endpoints so that `a` < `b`, and remove self-loops and duplicate edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader by taking two hops, each to the neighbour with the lowest hash.

    The leader is the lowest-hash node on that path, including the starting node. The second hop
    lets all neighbours of a high-degree node converge on one leader in a single iteration.
    """

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col), F.col(node_col).alias("node")
        )

    bidirectional_edges = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "node", "neighbour"
    )
    by_node = edges_df.select(bidirectional_edges).groupBy("node")
    min_neighbour_df = by_node.agg(
        F.min(hash_sort_key("neighbour"))["node"].alias("first")
    )
    with materialized(edges_df.sparkSession, min_neighbour_df) as one_hop_df:
        two_hop_df = lookup_join(
            one_hop_df, one_hop_df.toDF("first", "second"), ["first"]
        )
        leader = F.least(*map(hash_sort_key, two_hop_df.columns))["node"]
        return materialize(two_hop_df.select("node", leader.alias("leader")))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its component's representative, `leader`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a nearby one, shrinking the graph by a constant factor regardless of topology. Fully
    contracted components drop out of later iterations. Nodes with only self-loops are excluded.
    """
    with succession() as checkpoint:
        edges_df, leader_mappings = checkpoint(normalise_edges(edges_df)), []
        while not leader_mappings or not edges_df.isEmpty():
            leaders_df = _elect_leaders(edges_df, seed=len(leader_mappings))
            edges_df = checkpoint(
                normalise_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges_df, "a", leaders_df), "b", leaders_df
                    )
                )
            )
            leader_mappings.append(leaders_df)
    return reduce(
        lambda acc, leaders_df: _relabel_nodes(leaders_df, "leader", acc),
        reversed(leader_mappings),
    )


def with_component_totals(
    nodes_df: DataFrame, edges_df: DataFrame, /, **agg_exprs: Column
) -> DataFrame:
    """Add per-component aggregates to each row of `nodes_df`, which is keyed by `node`."""
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    labelled_df = materialize(
        labelled_df.withColumn("leader", F.coalesce("leader", "node"))
    )
    totals_df = labelled_df.groupBy("leader").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return lookup_join(labelled_df, totals_df, ["leader"]).drop("leader")


def resolve_pointer_chains(pointers_df: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` pointer to a terminal node, using pointer jumping.

    Returns `node`, the terminal `target` and `hops`; the last two are null if the path enters a
    cycle. Each iteration doubles the distance covered. If an iteration resolves no paths, all
    remaining paths must lead into cycles.
    """
    initial_state = {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
    unresolved_df = materialize(
        pointers_df.select("node", "target").withColumns(initial_state)
    )
    resolved_dfs = []
    while True:
        next_hop_df = union_all([unresolved_df, *resolved_dfs]).toDF(
            "target", "next", "next_hops", "next_ended"
        )
        extended_df = materialize(
            lookup_join(unresolved_df, next_hop_df, ["target"], "left").select(
                "node",
                F.coalesce("next", "target").alias("target"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        )
        unresolved_df = extended_df.where(~F.col("ended"))
        resolved_dfs.append(extended_df.where("ended"))
        any_resolved, all_resolved = extended_df.agg(
            F.bool_or("ended"), F.bool_and("ended")
        ).first()
        if all_resolved or not any_resolved:
            break
    return union_all([unresolved_df, *resolved_dfs]).select(
        "node",
        *[
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ],
    )
