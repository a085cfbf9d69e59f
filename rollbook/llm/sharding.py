"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using Spark built-ins.

Each row has a 62-bit hash address. A bucket holds the addresses that share a prefix, and only
buckets over the size limit are split on the next bit, so all other shards keep their names and rows
as the corpus grows. Prefixes are encoded with a leading sentinel 1 bit: the root is 1 and the
children of bucket b are 2b and 2b + 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import text_or_empty
from rollbook.llm.frames import skew_join, broadcast_if_small, with_exclusive_prefix_sum
from rollbook.operators.joins import union_all
from rollbook.sources.scratch import materialize
from rollbook.sources.versions import VersionedFolder

# The id hash supplies the high bits. The text hash only matters when many rows share an id.
ID_BITS, TEXT_BITS = 40, 22
ADDRESS_BITS = ID_BITS + TEXT_BITS
# Number of split levels resolved in each pass over the row sizes.
BITS_PER_PASS = 12

SHARD_BYTES = 16 * 2**20


def _hash_address() -> Column:
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - TEXT_BITS)
    return 2**ADDRESS_BITS + F.shiftleft(id_hash, TEXT_BITS) + text_hash


def _shift_bits(bits: Column, shift: Column) -> Column:
    """Shift `bits` left by `shift`, or right if `shift` is negative."""
    shifted_right = F.call_function("shiftright", bits, -shift)
    return F.when(shift >= 0, F.call_function("shiftleft", bits, shift)).otherwise(
        shifted_right
    )


def _bucket_at(depth: Column | int, address: str = "address") -> Column:
    return _shift_bits(F.col(address), F.lit(depth) - ADDRESS_BITS)


def _build_bucket_levels(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets at `min_depth` and, down to `max_depth`, the children of split buckets."""

    def aggregate_buckets(df: DataFrame, depth: Column) -> DataFrame:
        return df.groupBy(
            depth.alias("depth"), _bucket_at(depth, "low").alias("bucket")
        ).agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.max("largest").alias("largest"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )

    row_stats = {
        "low": F.col("address"),
        "high": F.col("address"),
        "largest": F.col("n_bytes"),
    }
    deepest_buckets = aggregate_buckets(sizes.withColumns(row_stats), F.lit(max_depth))
    by_level = deepest_buckets.withColumn(
        "level", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    should_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    buckets = aggregate_buckets(by_level, F.col("level")).withColumn(
        "splits", should_split
    )
    parents = buckets.where("splits").select(F.col("bucket").alias("parent"))
    joined = buckets.join(parents, F.shiftright("bucket", 1) == F.col("parent"), "left")
    return joined.where(
        F.col("parent").isNotNull() | (F.col("depth") == min_depth)
    ).drop("parent")


def split_buckets(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets: bucket, depth, n_bytes and largest (max row size)."""
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    sizes = remaining = materialize(
        documents.select(_hash_address().alias("address"), n_bytes)
    )
    leaf_buckets = []
    for min_depth in range(0, ADDRESS_BITS, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS, ADDRESS_BITS)
        buckets = materialize(
            _build_bucket_levels(remaining, min_depth, max_depth, max_bytes)
        )
        leaf_buckets.append(buckets.where(~F.col("splits")))
        oversized = buckets.where(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("bucket")
        if oversized.isEmpty():
            break
        in_bucket = _bucket_at(max_depth) == F.col("bucket")
        remaining = sizes.join(broadcast_if_small(oversized), in_bucket, "left_semi")
    return union_all(leaf_buckets).select("bucket", "depth", "n_bytes", "largest")


def _build_hash_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each directory `entry`, a prefix of `global_depth` bits, to its buckets.

    A shallow bucket spans several entries. Buckets deeper than the directory share an entry, which
    prevents a few deep splits from repeatedly doubling the directory size.
    """
    depth_diff = global_depth - F.col("depth")
    first_entry = _shift_bits(F.col("bucket"), depth_diff)
    last_entry = F.when(
        depth_diff > 0, _shift_bits(F.col("bucket") + 1, depth_diff) - 1
    ).otherwise(first_entry)
    return buckets.withColumn("entry", F.explode(F.sequence(first_entry, last_entry)))


def with_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `shard`, a hash prefix such as `s0110` that covers at most `max_bytes` of UTF-8 text.

    A shard exceeds the limit only if it holds a single oversized text. Duplicate rows that cannot
    be split by hash go into overflow shards, such as `s0110-2`. Null text counts as zero bytes, and
    a null id is hashed like any other value. An existing `shard` column is replaced; other columns
    are preserved.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    buckets = split_buckets(documents, max_bytes)
    is_overflow = F.col("n_bytes") > F.greatest(F.lit(max_bytes), "largest")
    bucket_count, max_depth, has_overflow = buckets.agg(
        F.count("*"), F.max("depth"), F.bool_or(is_overflow)
    ).first()
    global_depth = min(max_depth or 0, bucket_count.bit_length() + 1)

    rows = documents.drop("shard").select(
        F.struct("*").alias("row"), _hash_address().alias("address")
    )
    rows = rows.withColumn("entry", _bucket_at(global_depth))
    in_bucket = _bucket_at(F.col("depth")) == F.col("bucket")
    bucketed = skew_join(
        rows, _build_hash_directory(buckets, global_depth), "entry"
    ).where(in_bucket)
    bucketed = bucketed.withColumn("shard", F.overlay(F.bin("bucket"), F.lit("s"), 1))
    if not has_overflow:
        return bucketed.select("row.*", "shard")

    tiebreaker = F.monotonically_increasing_id()
    overflow_rows = materialize(
        bucketed.where(is_overflow).withColumn("tie", tiebreaker)
    )
    numbered = with_exclusive_prefix_sum(
        overflow_rows, "number", F.lit(1), "bucket", ["tie"], materialize
    )
    rows_per_shard = F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    shard_name = F.concat_ws(
        "-", "shard", F.floor(F.col("number") / rows_per_shard)
    ).alias("shard")
    return (
        bucketed.where(~is_overflow)
        .select("row.*", "shard")
        .union(numbered.select("row.*", shard_name))
    )


def write_shards(
    documents: DataFrame, out_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new version under `out_dir`, and read them back."""
    spark = documents.sparkSession
    sharded = with_shards(documents, max_bytes)
    with VersionedFolder(spark, out_dir).next_version() as version:
        sharded.repartitionByRange("shard").write.partitionBy("shard").parquet(
            str(version.path)
        )
        version.notes["max_bytes"] = max_bytes
    return spark.read.schema(sharded.schema).parquet(str(version.path))
