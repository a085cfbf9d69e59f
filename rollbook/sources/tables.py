"""Incrementally updated Parquet tables backed by versioned folders."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.text import coalesce_empty
from rollbook.operators.joins import anti_join, semi_join, union_all
from rollbook.operators.skew import is_small
from rollbook.sources.versions import VersionedFolder

MAX_SEGMENTS = 8


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class MergeTable:
    """A keyed merge-on-read table whose write cost scales with batch size, not table size.

    `combine` aggregates rows by key, for example by taking the latest row or a sum. It must be
    associative and commutative, so that the result does not depend on how rows are batched.
    Each merge appends a segment, and reads combine the segments. Once the table has
    `MAX_SEGMENTS` segments, a merge also compacts the most recent ones.

    A combined row that fails `is_present` is a tombstone: it deletes its key and is purged by
    `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        is_present: Column | None = None,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._schema = schema
        self._keys = list(keys)
        self._combine = lambda rows: combine(rows).select(*schema.names)
        self._is_present = F.lit(True) if is_present is None else is_present

    def merges(self) -> int:
        """Return the number of committed merges, including compactions."""
        return self._versions.notes().get("merges", 0)

    def progress(self) -> dict:
        """Return the input progress recorded by previous merges, such as the last batch ID."""
        return self._versions.notes().get("progress", {})

    def merge(self, rows: DataFrame, **progress) -> None:
        """Atomically merge `rows` and record `progress`. The rows must already be combined."""
        rows = rows.select(*self._schema.names)
        segments_to_compact = self._segments_to_absorb(
            self._versions.notes().get("segments", {})
        )
        if segments_to_compact:
            rows = self._combine(
                rows.unionByName(self._read_segments(segments_to_compact))
            )
        self._publish(rows, segments_to_compact, progress)

    def compact(self) -> None:
        """Rewrite the table as a single segment, so it no longer depends on older versions."""
        if len(self._segments()) > 1:
            self._publish(self.read(), self._segments(), {})

    def compact_if_worthwhile(self) -> None:
        """Compact if so many keys have changed that every read would shuffle the whole table."""
        if not is_small(self._read_segments(self._segments()[1:]).select(*self._keys)):
            self.compact()

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by `where` and semi-joined with `only`.

        `only` has some or all of the key columns. `where` is pushed down to the scans, so if it
        matches a row, it must also match all later rows with the same key.
        """
        segments = self._segments()
        if only is None and where is None:
            return self._combined(segments).where(self._is_present)
        rows = self._read_segments(segments).where(
            F.lit(True) if where is None else where
        )
        if only is not None:
            rows = semi_join(
                rows, only, [key for key in self._keys if key in only.columns]
            )
        return (self._combine(rows) if len(segments) > 1 else rows).where(
            self._is_present
        )

    def _segments(self) -> list[str]:
        return list(self._versions.notes().get("segments", {}))

    def _combined(self, segments: Sequence[str]) -> DataFrame:
        base = self._read_segments(segments[:1])
        deltas = self._read_segments(segments[1:])
        if len(segments) < 2:
            return base
        if is_small(base) or not is_small(deltas.select(*self._keys)):
            return self._combine(base.unionByName(deltas))
        # Few keys have changed, so combine only those and avoid shuffling the rest of the table.
        changed = self._combine(semi_join(base, deltas, self._keys).unionByName(deltas))
        return changed.unionByName(anti_join(base, deltas, self._keys))

    def _publish(
        self, rows: DataFrame, compacted: Sequence[str], progress: dict
    ) -> None:
        with self._versions.next_version() as draft:
            metadata = draft.notes
            segments = metadata.get("segments", {})
            rows.write.parquet(str(draft.path))
            retained = {
                name: size for name, size in segments.items() if name not in compacted
            }
            metadata["segments"] = retained | {metadata["version"]: draft.path.size()}
            metadata["merges"] = metadata.get("merges", 0) + 1
            metadata["progress"] = metadata.get("progress", {}) | progress

    def _read_segments(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_empty_df(self._spark, self._schema)
        paths = [str(self._versions.path(name)) for name in segments]
        return self._spark.read.schema(self._schema).parquet(*paths)

    @staticmethod
    def _segments_to_absorb(sizes: dict[str, int]) -> list[str]:
        """Select the segments to compact once the table reaches `MAX_SEGMENTS`.

        Takes the two newest, then adds older ones until one exceeds the total size selected.
        """
        if len(sizes) < MAX_SEGMENTS:
            return []
        selected: list[str] = []
        for name in reversed(sizes):
            if len(selected) >= 2 and sizes[name] > sum(
                sizes[segment] for segment in selected
            ):
                break
            selected.append(name)
        return selected


def write_partitioned(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write partitioned Parquet, rebalancing to even out file sizes and split skewed partitions."""
    rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(path)


class PartitionedTable:
    """A table partitioned by one non-null string column, with per-partition overwrites."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, partition_column: str
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._schema = schema
        self._column = partition_column

    def partitions(self) -> dict[str, str]:
        """Map each written partition, including empty ones, to the version that contains it."""
        return self._versions.notes().get("partitions", {})

    def replace(self, partition_values: Collection[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, leaving all others unchanged."""
        with self._versions.next_version() as draft:
            write_partitioned(
                rows.select(*self._schema.names), str(draft.path), self._column
            )
            replaced = dict.fromkeys(partition_values, draft.notes["version"])
            draft.notes["partitions"] = draft.notes.get("partitions", {}) | replaced

    def read(self) -> DataFrame:
        """Read all rows. Filters on the partition column benefit from partition pruning."""
        values_by_version: dict[str, list[str]] = {}
        for value, version in self.partitions().items():
            values_by_version.setdefault(version, []).append(value)
        dfs = [create_empty_df(self._spark, self._schema)]
        for version, values in values_by_version.items():
            rows = self._spark.read.schema(self._schema).parquet(
                str(self._versions.path(version))
            )
            # Partition directory names do not distinguish '' from null.
            rows = rows.withColumn(self._column, coalesce_empty(self._column))
            dfs.append(rows.where(F.col(self._column).isin(values)))
        return union_all(dfs)
