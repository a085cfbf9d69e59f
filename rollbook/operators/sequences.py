"""Skew-aware window functions for tables in which a single key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_zero
from rollbook.operators.joins import reduce_duplicates
from rollbook.operators.skew import find_hot_keys, with_range_blocks


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows partitioned by key and ordered, for window functions that share one shuffle.

    A regular window sorts all rows of a key in one task. This class splits hot keys into range
    blocks and evaluates the window on each block independently. A second window, over one
    aggregate row per block, computes the value carried over from the preceding blocks.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_hot: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        *,
        distinct: bool = False,
        probe: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Create a window over `df`, partitioned by `keys` and sorted by `order`.

        Keys must be non-null, and `order` must be ascending with no ties. With `distinct`, tied
        rows are treated as duplicates and only one is kept. If `df` is expensive to compute, pass
        a cheaper DataFrame as `probe` for hot key detection.
        """
        is_hot = find_hot_keys(df if probe is None else probe, keys, miss_none=True)
        if is_hot is not None:
            df = reduce_duplicates(df) if distinct else df
            df = with_range_blocks(df, "_block", is_hot, F.struct(*keys, *order))
        window = cls(df, keys, order, is_hot)
        return window._without_copies() if distinct else window

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def where(self, condition: Column) -> SkewAwareWindow:
        return replace(self, blocked=self.blocked.where(condition))

    def with_previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the previous row's `value` (null for a key's first row). `value` must not be null."""
        block_expr = F.lag(value).over(self._within_block)
        carry_expr = F.lag(F.max_by(value, F.struct(*self.order))).over(
            self._over_blocks
        )
        return self._with(name, block_expr, carry_expr, F.coalesce(name, "_carried"))

    def with_running_total(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the sum of `value` up to and including each row. `value` must not be null."""
        start = Window.unboundedPreceding
        block_expr = F.sum(value).over(self._within_block.rowsBetween(start, 0))
        carry_expr = F.sum(F.sum(value)).over(self._over_blocks.rowsBetween(start, -1))
        return self._with(
            name, block_expr, carry_expr, F.col(name) + coalesce_zero("_carried")
        )

    def with_row_number(self, name: str) -> SkewAwareWindow:
        """Add a 1-based row number within each key."""
        return self.with_running_total(name, F.lit(1))

    @property
    def _block_keys(self) -> list[str]:
        return list(self.keys) if self.is_hot is None else [*self.keys, "_block"]

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys).orderBy(*self.order)

    @property
    def _over_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def _without_copies(self) -> SkewAwareWindow:
        is_first = F.row_number().over(self._within_block) == F.rank().over(
            self._within_block
        )
        deduplicated = (
            self.blocked.withColumn("_first", is_first).where("_first").drop("_first")
        )
        return replace(self, blocked=deduplicated)

    def _with(
        self, name: str, block_expr: Column, carry_expr: Column, combined_expr: Column
    ) -> SkewAwareWindow:
        df = self.blocked.withColumn(name, block_expr)
        if self.is_hot is not None:
            hot_blocks = self.blocked.where(self.is_hot).groupBy(*self._block_keys)
            # Only one key can span each block boundary, so at most MAX_BLOCKS rows are broadcast.
            carry_values = F.broadcast(
                hot_blocks.agg(carry_expr.alias("_carried")).dropna()
            )
            joined = df.join(carry_values, self._block_keys, "left")
            df = joined.select(*self.blocked.columns, combined_expr.alias(name))
        return replace(self, blocked=df)
