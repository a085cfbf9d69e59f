"""Tests for sharding by extendible hashing."""

from collections import Counter

from pyspark.sql import functions as F

from rollbook.llm import frames, sharding
from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import with_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_runs_in_the_jvm,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

ROWS = [(i, "é" * (i * 37 % 200)) for i in range(500)]


def get_shard_assignments(df, max_bytes):
    return dict(with_shards(df, max_bytes).select("doc_id", "shard").collect())


def split_recursively(rows: list, max_bytes: int, shard: str = "s") -> dict:
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: shard for doc_id, _, _ in rows}
    buckets = [
        [row for row in rows if row[1] >> 64 - len(shard) & 1 == bit] for bit in (0, 1)
    ]
    low, high = (
        split_recursively(bucket, max_bytes, f"{shard}{i}")
        for i, bucket in enumerate(buckets)
    )
    return low | high


def test_splits_only_oversized_buckets_regardless_of_pass_count(spark, monkeypatch):
    df = documents(spark, [*ROWS, (500, "x" * 9000)])
    hashed_rows = df.select(
        "doc_id", F.xxhash64("doc_id"), F.octet_length("text")
    ).collect()
    expected = split_recursively(hashed_rows, 3000)
    assert len({len(shard) for shard in expected.values()}) > 2
    assert get_shard_assignments(df, 3000) == expected
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 3)
    assert get_shard_assignments(df, 3000) == expected


def test_adding_rows_only_splits_existing_shards(spark):
    before, after = (
        get_shard_assignments(documents(spark, ROWS[:n]), 3000) for n in (450, 500)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_shards_respect_size_limit_with_hot_key_and_duplicate_rows(spark):
    skewed_rows = [(7, "the same row")] * 300 + [
        (None, f"text number {i}") for i in range(300)
    ]
    df = with_conflicting_columns(
        documents(spark, skewed_rows + EDGE_CASE_ROWS),
        "shard",
        "bucket",
        "address",
        "depth",
    )
    sharded_rows = with_shards(df, 500).collect()
    shard_sizes = Counter()
    assert to_multiset(row[:-1] for row in sharded_rows) == to_multiset(
        df.drop("shard")
    )
    for row in sharded_rows:
        shard_sizes[row.shard] += len((row.text or "").encode())
    assert [row.doc_id for row in sharded_rows if shard_sizes[row.shard] > 500] == [
        9005
    ]


def test_salts_join_when_hash_directory_cannot_be_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    df = documents(spark, ROWS + [(None, None)] * 250)
    hashed_df = df.select(
        "doc_id", F.xxhash64("doc_id"), F.expr("nvl(octet_length(text), 0)")
    )
    sharded_df = with_shards(df, 3000).select("doc_id", "shard")
    assert "_salt" in get_query_plan(sharded_df) and sharded_df.count() == 750
    assert dict(sharded_df.collect()) == split_recursively(hashed_df.collect(), 3000)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "in"))
    df = spark.read.parquet(str(tmp_path / "in"))
    assert_runs_in_the_jvm(with_shards(df, 20_000))
    written_df = write_shards(df, str(tmp_path), 20_000)
    assert to_multiset(written_df.drop("shard")) == to_multiset(df)
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("v000001/*/*.parquet")
    )
    assert partition_dirs == sorted(
        {f"shard={row.shard}" for row in written_df.collect()}
    )
    assert not write_shards(documents(spark, []), str(tmp_path)).collect()


def test_sample_corpus_fits_in_root_shard(spark, sample, sample_documents):
    expected = [(d.doc_id, "s", 0, len(d.text.encode())) for d in sample_documents]
    assert to_multiset(document_shards(spark, sample)) == to_multiset(expected)
