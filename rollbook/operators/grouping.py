"""Aggregations that use map-side combine, so a hot key shuffles only one row per task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_zero
from rollbook.operators.joins import lookup_join


def _select_one_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_func
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    sortable_row = F.struct(F.struct(*order).alias("_order"), *value_cols)
    selected_df = rows.groupBy(*keys).agg(agg_func(sortable_row).alias("_winner"))
    return selected_df.select(
        *[name if name in keys else f"_winner.{name}" for name in rows.columns]
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order` ascending with nulls first."""
    return _select_one_per_group(rows, keys, order, F.min)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group, sorted by `order` ascending with nulls first."""
    return _select_one_per_group(rows, keys, order, F.max)


def newest_rows(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the rows with the latest `version` in each group, including ties."""
    max_version_df = rows.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_newest"))
    return (
        lookup_join(rows, max_version_df, keys)
        .where(F.struct(*version) == F.col("_newest"))
        .drop("_newest")
    )


def create_labels_df(
    spark: SparkSession, output_col: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per label, so that summaries can include empty categories."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias(output_col)
    )


def compute_subtotals(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], /, **count_exprs: Column
) -> DataFrame:
    """Compute counts at several named grains in one pass; rolled-up columns are null.

    Unlike a plain cube, a grand total (a grain with no columns) gives a row of zeros on empty input.
    """
    group_cols = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in grain
        )

    grain_name = F.coalesce(
        *[
            F.when(F.grouping_id() == grouping_id(grain), name)
            for name, grain in grains.items()
        ]
    )
    counts_df = rows.groupingSets(
        [list(grain) for grain in grains.values()], *group_cols
    ).agg(
        grain_name.alias("grain"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    total_grains = [name for name, grain in grains.items() if not grain]
    if not total_grains:
        return counts_df.select("grain", *group_cols, *count_exprs)
    return (
        counts_df.unionByName(
            create_labels_df(rows.sparkSession, "grain", total_grains),
            allowMissingColumns=True,
        )
        .groupBy("grain", *group_cols)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in count_exprs])
    )
