"""Equi-joins that broadcast a side only after checking its size, and salt hot keys otherwise."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import overlaps
from rollbook.operators.skew import find_hot_keys, is_small

MAX_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _find_hot_join_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a hot-key predicate or None, skipping broadcastable inputs (too small to overload a task)."""
    return None if is_small(df) else find_hot_keys(df, keys)


def _salt(
    skewed_df: DataFrame, lookup_df: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt`: hot rows in `skewed_df` get one salt; those in `lookup_df` are replicated per salt.

    The salt is derived from the row's partition ID. This distributes even exact duplicates,
    and a retried task assigns each row the same salt.
    """
    num_salts = min(
        int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salt = F.when(is_hot, F.pmod(F.spark_partition_id(), F.lit(num_salts))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return skewed_df.withColumn("_salt", salt), lookup_df.withColumn(
        "_salt", F.explode(all_salts)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have few rows per key.

    `how` is inner, left, left_semi or left_anti. Filter `df` first: Spark does not push predicates
    down through a salted join. If `tasks` is given, a shuffle join uses at least that many tasks.
    """
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, tasks)


def _partitioned_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks is None:
        return df.join(lookup_df, keys, how)
    df = df.repartition(tasks, *keys)
    lookup_df = lookup_df.repartition(tasks, *keys)
    if how == "left_semi":
        # Use an inner join: Spark would push a semi join below the repartition and size tasks by bytes.
        return df.join(lookup_df.select(*keys).distinct(), keys)
    return df.join(lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join on `keys`, salting hot keys in `df` and replicating their matching rows in `lookup_df`."""
    is_hot = _find_hot_join_keys(df, keys)
    if is_hot is None:
        return _partitioned_join(df, lookup_df, list(keys), how, tasks)
    df, lookup_df = _salt(df, lookup_df, is_hot)
    return _partitioned_join(df, lookup_df, [*keys, "_salt"], how, tasks).drop("_salt")


def left_join_skewed(
    parent_df: DataFrame, details_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `parent_df`, which must have few rows per key, to a possibly skewed `details_df`.

    Adaptive query execution cannot split the right side of a left join, so its hot keys are salted.
    """
    details_df = details_df.dropna(subset=keys)
    is_hot = _find_hot_join_keys(details_df, keys)
    if is_hot is None:
        return parent_df.join(details_df, list(keys), "left")
    details_df, parent_df = _salt(
        details_df.withColumn("_matched", F.lit(True)), parent_df, is_hot
    )
    joined_df = parent_df.join(details_df, [*keys, "_salt"], "left")
    # A hot key always has detail rows, so its unmatched rows are salting artefacts and are dropped.
    return joined_df.where(F.col("_matched") | ~is_hot).drop("_salt", "_matched")


def aggregate_details(
    parent_df: DataFrame,
    details_df: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    probe: DataFrame,
) -> DataFrame:
    """Add an aggregate over a possibly skewed `details_df` to each row of `parent_df`.

    Parent rows must be distinct. `agg_expr` may use columns from both sides, and must ignore rows
    whose detail columns are null. Hot keys are detected in `probe`, a cheaper proxy for `details_df`.
    """
    parent_cols = parent_df.columns
    is_hot = _find_hot_join_keys(probe, keys)
    if is_hot is not None:
        details_df, parent_df = _salt(details_df, parent_df, is_hot)
        keys = [*keys, "_salt"]
    return (
        parent_df.join(details_df, list(keys), "left")
        .groupBy(*parent_cols)
        .agg(agg_expr)
    )


def reduce_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate only the rows that are repeated often enough to overload a task.

    This is much cheaper than `distinct` when the remaining duplicates do not affect the result.
    """
    is_hot = _find_hot_join_keys(df, df.columns)
    if is_hot is None:
        return df
    return df.where(~is_hot).unionByName(df.where(is_hot).distinct())


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Return rows of `left_df` whose key is in `right_df`. Either side may be skewed."""
    return lookup_join(
        left_df, reduce_duplicates(right_df.select(*keys)), keys, "left_semi", tasks
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left_df` whose key is null or not in `right_df`. Either side may be skewed."""
    return lookup_join(
        left_df, reduce_duplicates(right_df.select(*keys)), keys, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `df` to the keys of a small batch, to avoid shuffling all of it in a later join.

    Returns `df` unchanged if the batch's keys are too large to broadcast.
    """
    keys_df = batch_df.select(*keys)
    return (
        df.join(F.broadcast(keys_df), list(keys), "left_semi")
        if is_small(keys_df)
        else df
    )


def overlap_join(
    df: DataFrame,
    bounds: tuple[str, str],
    periods_df: DataFrame,
    period_bounds: tuple[str, str],
) -> DataFrame:
    """Join each row to every calendar period that it overlaps; null bounds never match.

    Both sides are exploded into the years they span, which turns the range join into an
    equi-join. To avoid duplicates, each pair is kept only in its first shared year.
    """
    df = df.dropna(subset=bounds)
    periods_df = periods_df.dropna(subset=period_bounds)
    period_start_year = F.year(F.least(*period_bounds))
    period_end_year = F.year(F.greatest(*period_bounds))
    # Clamp to the calendar so that a sentinel such as 9999-12-31 does not explode into thousands of rows.
    start_year = F.greatest(
        F.year(F.least(*bounds)), periods_df.agg(F.min(period_start_year)).scalar()
    )
    end_year = F.least(
        F.year(F.greatest(*bounds)), periods_df.agg(F.max(period_end_year)).scalar()
    )
    rows_by_year_df = (
        df.withColumns({"_first": start_year, "_last": end_year})
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("_year", F.explode(F.sequence("_first", "_last")))
    )
    periods_by_year_df = periods_df.withColumn(
        "_year", F.explode(F.sequence(period_start_year, period_end_year))
    )
    return (
        lookup_join(rows_by_year_df, periods_by_year_df, ["_year"])
        .where(F.col("_year") == F.greatest("_first", period_start_year))
        .where(overlaps(*map(F.col, bounds + period_bounds)))
        .drop("_first", "_last", "_year")
    )
