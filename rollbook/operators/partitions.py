"""Partition sizing based on row count.

Spark sizes partitions by compressed bytes. Narrow rows use many times that much memory in a hash
table or sort, so a default-sized partition would hold millions of them and need gigabytes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollbook.operators.skew import find_hot_keys, is_small

ROWS_PER_TASK = 500_000


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Return the number of tasks needed for the largest of `dfs`, or None if one task is enough.

    This runs `count()` on every input that is not small, so pass materialized DataFrames, which
    are cheap to count.
    """
    max_row_count = max(0 if is_small(df) else df.count() for df in dfs)
    if max_row_count <= ROWS_PER_TASK:
        return None
    return max(
        -(-max_row_count // ROWS_PER_TASK),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def aggregate_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply `agg_func`, which must aggregate each key independently, in partitions of bounded size.

    Most keys have few rows, which are shuffled once and aggregated within their partition. Hot
    keys are instead partially aggregated before the shuffle. If given, `probe` is used as a
    cheaper proxy for `rows` to estimate size and detect hot keys.
    """
    probe = rows if probe is None else probe
    num_tasks = estimate_task_count(probe)
    if num_tasks is None:
        return agg_func(rows)
    is_hot = find_hot_keys(probe, keys)
    if is_hot is None:
        return agg_func(rows.repartition(num_tasks, *keys))
    non_skewed_df = rows.where(~is_hot).repartition(num_tasks, *keys)
    return agg_func(non_skewed_df).unionByName(agg_func(rows.where(is_hot)))
