"""Size estimation and skew detection for choosing join and sort strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from rollbook.functions.text import coalesce_false

# Lookup tables up to this size are broadcast even if the session disables automatic broadcasts.
CODE_TABLE_BYTES = 32 * 1024

# Approximate row count at which a key is hot. If there are too many hot keys, joins salt only the
# largest; any other key holds at most 1/256 of the rows and is split by adaptive query execution.
# Windows split all keys into blocks in that case.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 256

# Fraction of rows sampled for hot key detection.
PROBE_FRACTION = 0.005

# Maximum number of range blocks across all hot keys.
MAX_BLOCKS = 8192


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= max(threshold, CODE_TABLE_BYTES)


def _to_portable_type(kind: DataType) -> DataType:
    """Map non-binary leaf types to strings so collected timestamps avoid time zone conversion."""
    if isinstance(kind, ArrayType):
        return ArrayType(_to_portable_type(kind.elementType))
    if isinstance(kind, StructType):
        return StructType(
            [
                StructField(field.name, _to_portable_type(field.dataType))
                for field in kind
            ]
        )
    return kind if isinstance(kind, BinaryType) else StringType()


def _to_literal(value) -> Column:
    if isinstance(value, Row):
        return F.struct(*map(_to_literal, value))
    return (
        F.array(*map(_to_literal, value)) if isinstance(value, list) else F.lit(value)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *, miss_none: bool = False
) -> Column | None:
    """Return a predicate matching the hot values of `keys`, or None if there are none.

    Runs one Spark job that counts a sample of the key columns across all files. The predicate only
    affects how work is distributed across tasks, never query results. If there are too many hot
    keys to list, it matches the largest ones or, with `miss_none`, every row.
    """
    rows = rows.select(*keys)
    hot_keys = (
        rows.sample(fraction=PROBE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
        .where(F.col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            *[
                F.col(key.name).cast(_to_portable_type(key.dataType))
                for key in rows.schema
            ]
        )
        .collect()
    )
    if miss_none and len(hot_keys) == MAX_HOT_KEYS:
        return F.lit(True)
    return _null_safe_isin(hot_keys, rows.schema) if hot_keys else None


def _null_safe_isin(values: Sequence[Row], keys: StructType) -> Column:
    """Build an IN predicate that treats null keys as ordinary values and never evaluates to null."""

    def to_typed_literals(row: Row) -> list[Column]:
        fields = keys.toNullable()
        return [
            _to_literal(row[key.name]).cast(key.dataType).alias(key.name)
            for key in fields
        ]

    if len(keys) > 1:
        return F.struct(*keys.names).isin(
            [F.struct(*to_typed_literals(row)) for row in values]
        )
    # A predicate on a plain column is faster and allows Parquet row group skipping.
    key = F.col(keys.names[0])
    is_match = key.isNotNull() & key.isin(
        [to_typed_literals(row)[0] for row in values if row[0] is not None]
    )
    return is_match | key.isNull() if (None,) in values else is_match


def with_range_blocks(
    rows: DataFrame, name: str, is_hot: Column, sort_key: Column
) -> DataFrame:
    """Add a block number that splits hot rows into roughly equal ranges of `sort_key`.

    Block numbers are non-decreasing in `sort_key`. Runs one Spark job to sample range boundaries
    from the hot rows, so they adapt to any distribution, even when most rows tie on the leading
    fields of `sort_key`. Rows that are not hot are assigned to block 0.
    """
    sort_keys = rows.where(is_hot).select(sort_key.alias("place"))
    sample = sort_keys.sample(fraction=1 / HOT_KEY_ROWS, seed=0)
    capped_sample = sample.orderBy(F.xxhash64("place")).limit(MAX_BLOCKS - 1)
    bounds = [
        bound
        for (bound,) in capped_sample.orderBy("place")
        .select(F.to_json("place"))
        .collect()
    ]

    # Binary search with one projection per level; unlike a lambda, this supports codegen.
    block = F.col(name)
    blocked = rows.withColumns({"_place": F.when(is_hot, sort_key), name: F.lit(0)})
    for height in reversed(range(len(bounds).bit_length())):
        level_bounds = ",".join(bounds[2**height - 1 :: 2 ** (height + 1)])
        pivots = F.from_json(
            F.lit(f"[{level_bounds}]"), ArrayType(sort_keys.schema["place"].dataType)
        )
        goes_right = coalesce_false(F.get(pivots, block) <= F.col("_place"))
        blocked = blocked.withColumn(name, 2 * block + goes_right.cast("int"))
    return blocked.drop("_place")
