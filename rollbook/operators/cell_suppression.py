"""Primary and secondary cell suppression, so small counts cannot be inferred from a table's totals.

A *move* adds one person to some cells and subtracts one from others. If every count that a move
changes is suppressed, the published counts cannot distinguish the true table from the perturbed
one. Each small count is therefore protected by the lowest-cost move that increments it, chosen
from two kinds:

- hypercubes, as in the hypercube method: a cell is mirrored along one dimension after another, with
  its deltas negated, so that the totals along that dimension are unchanged;
- transfers of one person from a donor cell, which need not be aligned with the small cell.

Readers are assumed to know that missing cells are zero and that suppressed cells are non-zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize, workspace


def _build_cell_delta(dimensions: Sequence[str], delta: int) -> Column:
    return F.struct(*dimensions, F.lit(delta).alias("change"))


def _mirror_move(dimension: str, value: Column) -> Column:
    """Return `move` with `dimension` set to `value` and every delta negated."""
    return F.transform(
        "move",
        lambda cell: cell.withField(dimension, value).withField(
            "change", -cell["change"]
        ),
    )


def _get_top_two_per_key(
    df: DataFrame, key_col: str, order: list[str], value: Column
) -> DataFrame:
    """Collect the first two values per key, by `order`, into `choices`; the second is a fallback."""
    rank = F.row_number().over(Window.partitionBy(key_col).orderBy(*order))
    top_two_by_key = (
        df.withColumn("rank", rank).where(F.col("rank") <= 2).groupBy(key_col)
    )
    ranked_values = F.array_sort(F.collect_list(F.struct("rank", value.alias("value"))))
    return top_two_by_key.agg(ranked_values["value"].alias("choices"))


def _expand_hypercubes(
    hypercubes_df: DataFrame,
    cells_df: DataFrame,
    dimensions: Sequence[str],
    dimension: str,
) -> DataFrame:
    """Extend each hypercube that has one value in `dimension` with its lowest-cost mirror image.

    A mirror image is feasible if all its cells exist and the decremented ones stay above zero.
    """
    dimension_values = F.col("move")[dimension]
    unexpanded_df = hypercubes_df.where(
        F.array_min(dimension_values) == F.array_max(dimension_values)
    )
    unexpanded_df = unexpanded_df.withColumn(
        "shape", _mirror_move(dimension, F.lit(""))
    )
    mirrored_df = (
        unexpanded_df.select("shape")
        .distinct()
        .select("shape", F.inline("shape"))
        .drop(dimension)
    )
    feasible_df = (
        mirrored_df.join(cells_df, [name for name in dimensions if name != dimension])
        .where(F.col("people") + F.col("change") > 0)
        .groupBy("shape", dimension)
        .agg(F.count("*").alias("corners"), F.sum("cost").alias("cost"))
        .where(F.col("corners") == F.size("shape"))
    )
    candidates_df = _get_top_two_per_key(
        feasible_df, "shape", ["cost", dimension], F.col(dimension)
    )
    mirror_value = F.get(F.array_remove("choices", dimension_values[0]), 0)
    paired_df = (
        unexpanded_df.join(candidates_df, "shape")
        .withColumn("partner", mirror_value)
        .dropna()
    )
    hypercube = F.concat("move", _mirror_move(dimension, F.col("partner")))
    return paired_df.select(F.array_sort(hypercube).alias("move"))


def _build_transfer_moves(cells_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build moves that transfer one person from a donor cell to each small cell.

    Donors come from the cell's own section or from one of the two smallest sections, where a
    section is a value of the first dimension. Its candidates are its two smallest eligible cells
    per value of the last dimension, so that a small total also has a donor outside itself.
    """
    section_col = dimensions[0]
    donor_delta = _build_cell_delta(dimensions, -1)
    eligible_df = cells_df.where("people > 1").withColumn(
        "line", F.struct(section_col, dimensions[-1])
    )
    candidates_df = _get_top_two_per_key(
        eligible_df, "line", ["people", *dimensions], donor_delta
    )
    section_donors_df = candidates_df.groupBy(
        F.col("line")[section_col].alias(section_col)
    ).agg(F.array_sort(F.flatten(F.collect_list("choices"))).alias("choices"))
    sections_df = section_donors_df.join(
        cells_df.groupBy(section_col).agg(F.sum("people").alias("size")), section_col
    )
    smallest_sections_df = sections_df.orderBy("size", section_col).limit(2)
    global_donors = smallest_sections_df.agg(
        F.collect_list(F.col("choices")[0])
    ).scalar()
    return (
        cells_df.where("small")
        .join(section_donors_df, section_col, "left")
        .withColumn("donors", F.concat(F.coalesce("choices", F.array()), global_donors))
        .withColumn("donor", F.explode("donors"))
        .select(
            F.array_sort(F.array(_build_cell_delta(dimensions, 1), "donor")).alias(
                "move"
            )
        )
    )


def _get_affected_cells(moves_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return every cell and total that each move changes, identifying the move by its hash."""
    deltas_df = moves_df.select(
        F.sha2(F.to_json("move"), 256).alias("move"), F.inline("move")
    )
    for dimension in dimensions:
        deltas_df = deltas_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    by_move_and_cell = deltas_df.groupBy("move", F.struct(*dimensions).alias("place"))
    return by_move_and_cell.agg(F.sum("change").alias("change")).where(
        F.col("change") != 0
    )


def _select_min_cost_moves(
    affected_df: DataFrame, cube_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Select a `move` per small count, minimising the cost to main totals, then the overall cost.

    Cells affected by many moves are discounted, so that the selected moves tend to share them.
    """
    is_main_total = F.coalesce(*dimensions[1:]).isNull()
    main_total_cost = F.when(is_main_total, F.col("cost")).otherwise(0)
    discounted_cost = (F.col("cost") / F.sqrt("count")).cast("decimal(28, 6)")
    move_costs = [
        F.sum(cost).over(Window.partitionBy("move"))
        for cost in (main_total_cost, discounted_cost)
    ]
    return (
        affected_df.join(
            cube_df.join(affected_df.groupBy("place").count(), "place"), "place"
        )
        .withColumn("offer", F.struct(*move_costs, "move"))
        .where(F.col("small") & (F.col("change") > 0))
        .groupBy("place")
        .agg(F.min("offer")["move"].alias("move"))
    )


def suppress_cells(
    cells_df: DataFrame,
    dimensions: Sequence[str],
    threshold: int,
    headcounts_df: DataFrame | None = None,
) -> DataFrame:
    """Add all marginal totals and suppress the cells needed to protect counts below `threshold`.

    `cells_df` has one row per non-empty combination of two or more string `dimensions`, with a
    `people` count. Where totals count a person more than once, `headcounts_df` supplies their
    distinct `people` counts, and the threshold applies to those.

    In the result, a null dimension marks a total and `people` is null where `masked` is true.
    Primary and secondary suppressions are not distinguished. The main totals (the grand total and
    those per value of the first dimension) are suppressed only when no other move is available.
    """
    with workspace() as checkpoint:
        counts_df = cells_df.cube(*dimensions).agg(F.sum("people").alias("people"))
        if headcounts_df is not None:
            counts_df = counts_df.unionByName(headcounts_df, allowMissingColumns=True)
        is_below_threshold = F.min("people") < threshold
        cube_df = checkpoint(
            counts_df.groupBy(*dimensions)
            .agg(F.max("people").alias("people"), is_below_threshold.alias("small"))
            .withColumn("cost", F.when(F.col("small"), 0).otherwise(F.col("people")))
            .withColumn("place", F.struct(*dimensions))
        )
        cells_df = cube_df.dropna(subset=dimensions)
        hypercubes_df = cells_df.where("small").select(
            F.array(_build_cell_delta(dimensions, 1)).alias("move")
        )
        # Repeat dimensions to try several expansion orders, as an early choice can block a later one.
        for dimension in (dimensions[-1], *dimensions, dimensions[0]):
            hypercubes_df = checkpoint(
                hypercubes_df.union(
                    _expand_hypercubes(hypercubes_df, cells_df, dimensions, dimension)
                ).distinct()
            )
        moves_df = hypercubes_df.union(_build_transfer_moves(cells_df, dimensions))
        affected_df = checkpoint(_get_affected_cells(moves_df, dimensions))
        selected_moves_df = _select_min_cost_moves(affected_df, cube_df, dimensions)
        suppressed_df = (
            affected_df.join(selected_moves_df, "move", "left_semi")
            .groupBy("place")
            .count()
        )
        is_suppressed = F.col("count").isNotNull()
        output_cols = F.when(~is_suppressed, F.col("people")).alias(
            "people"
        ), is_suppressed.alias("masked")
        return materialize(
            cube_df.join(suppressed_df, "place", "left").select(
                *dimensions, *output_cols
            )
        )
