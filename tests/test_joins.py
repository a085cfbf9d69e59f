"""Tests that skew-aware joins and windows split hot keys and match native Spark results."""

from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook import Records
from rollbook.operators import skew
from rollbook.operators.grouping import (
    first_per_group,
    last_per_group,
    newest_rows,
    compute_subtotals,
)
from rollbook.operators.joins import (
    left_join_skewed,
    lookup_join,
    prefilter_by_keys,
    overlap_join,
    aggregate_details,
    reduce_duplicates,
)
from rollbook.operators.sequences import SkewAwareWindow
from rollbook.operators.skew import find_hot_keys, with_range_blocks
from tests.support import add_file, to_multiset, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: 1/3 with key 7, 1/6 with the unmatched key -1 and 1/6 with a null key."""
    n = F.col("id")
    key = F.when(n % 3 == 0, 7).when(n % 6 == 1, -1).when(n % 6 != 2, n % 500)
    return spark.range(0, 3000, 1, 8).select(key.alias("key"), n.alias("n"))


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(skewed, table, as_if_large, how):
    joined_df = lookup_join(skewed, table, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(table, "key", how))


@pytest.mark.parametrize(
    "nested",
    [
        "array(key, 1)",
        "if(key = 7, array(), array(key || ', [x]'))",
        "struct(key, array(key))",
    ],
)
def test_lookup_join_salts_array_and_struct_keys(skewed, table, as_if_large, nested):
    left_df, right_df = (df.withColumn("key", F.expr(nested)) for df in (skewed, table))
    joined_df = lookup_join(left_df, right_df, ["key"], "left")
    assert "_salt" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))


def test_lookup_join_broadcasts_small_table(skewed, table):
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(skewed, table, ["key"]))


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, table, as_if_large
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key_partitions = (
            lookup_join(skewed, table, ["key"])
            .select("key", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(to_multiset(key_partitions).values()) <= 500


def test_left_join_skewed_matches_native_left_join(skewed, table, as_if_large):
    parent_df = table.withColumn("key", F.nullif("key", F.lit(3)))
    # With one partition, all hot-key rows get the same salt, leaving the other salts unmatched.
    for details_df in (skewed, skewed.coalesce(1)):
        assert to_multiset(
            left_join_skewed(parent_df, details_df, ["key"])
        ) == to_multiset(parent_df.join(details_df, "key", "left"))


def test_aggregate_details_matches_grouped_left_join(skewed, table, as_if_large):
    total = F.sum(F.col("n") * F.col("value"))
    # In the second case, skew detection reports a hot key that has no detail rows.
    for details_df in (skewed, skewed.where("key <> 7")):
        expected_df = (
            table.join(details_df, "key", "left").groupBy(*table.columns).agg(total)
        )
        assert to_multiset(
            aggregate_details(table, details_df, ["key"], total, skewed)
        ) == to_multiset(expected_df)


def test_prefilter_applies_only_to_small_batches(
    spark, table, monkeypatch, without_broadcasts
):
    batch_df = spark.range(3).toDF("key")
    assert prefilter_by_keys(table, batch_df, ["key"]).count() == 3
    monkeypatch.setattr(skew, "CODE_TABLE_BYTES", 0)
    assert prefilter_by_keys(table, batch_df, ["key"]) is table


def test_reduce_duplicates_preserves_distinct_rows(skewed, as_if_large):
    keys_df = skewed.select("key")
    reduced_counts = to_multiset(reduce_duplicates(keys_df))
    assert reduced_counts.keys() == to_multiset(keys_df).keys()
    assert max(reduced_counts.values()) < 25


def test_default_skew_detection_finds_only_hot_key(spark):
    n = F.col("id")
    df = spark.range(300_000).select(F.when(n % 3 == 0, -1).otherwise(n).alias("key"))
    assert to_multiset(df.where(find_hot_keys(df, ["key"])).distinct()) == {(-1,): 1}
    assert find_hot_keys(spark.range(300_000), ["id"]) is None


def test_find_hot_keys_supports_non_utf8_binary_keys(spark):
    df = spark.range(100_000).select(F.unhex(F.lit("ff00fe")).alias("key"))
    assert df.where(find_hot_keys(df, ["key"])).count() == 100_000


def test_find_hot_keys_detects_key_confined_to_one_of_many_files(spark, tmp_path):
    for file_index in range(1000):
        keys = (
            [(f"hot {file_index}",)] * 50_000
            if file_index % 125 == 0
            else [(str(file_index),)]
        )
        add_file(tmp_path, "student_programs", keys)
    df = Records.from_folder(spark, str(tmp_path))["student_programs"]
    hot_keys_df = spark.createDataFrame(
        [(f"hot {n}",) for n in range(0, 1000, 125)], df.schema
    )
    assert hot_keys_df.where(find_hot_keys(df, df.columns)).count() == 8


def test_window_splits_all_hot_keys_when_max_hot_keys_is_exceeded(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    df, n = skewed.dropna(), F.col("n")
    skew_window = SkewAwareWindow.of(df, ["key"], ["n"])
    assert (
        skew_window.blocked.groupBy("key", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 250
    )
    result_df = (
        skew_window.with_previous("before", n).with_running_total("total", n).rows
    )
    window = Window.partitionBy("key").orderBy("n")
    assert to_multiset(result_df) == to_multiset(
        df.select("*", F.lag(n).over(window), F.sum(n).over(window))
    )


def test_skew_aware_window_matches_native_window(skewed, as_if_large):
    df, n = skewed.dropna(), F.col("n")
    skew_window = SkewAwareWindow.of(df.union(df), ["key"], ["n"], distinct=True)
    result_df = (
        skew_window.with_previous("before", n).with_running_total("total", n).rows
    )
    window = Window.partitionBy("key").orderBy("n")
    assert "_block" in get_query_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        df.select("*", F.lag(n).over(window), F.sum(n).over(window))
    )


def test_range_blocks_are_balanced_when_leading_sort_key_ties(spark):
    df = spark.range(400_000).withColumn("day", F.lit("same"))
    blocks = with_range_blocks(df, "block", F.lit(True), F.struct("day", "id")).groupBy(
        "block"
    )
    bounds = sorted(blocks.agg(F.min("id"), F.max("id")).collect())
    assert all(previous[2] < current[1] for previous, current in pairwise(bounds))
    assert max(max_id - min_id for _, min_id, max_id in bounds) < 80_000


def test_overlap_join_matches_nested_loop_join(spark):
    timestamps = [
        None,
        *(datetime(year, 6, 1) for year in (1900, 2019, 2020, 2021, 2023, 9999)),
    ]
    intervals_df = spark.createDataFrame(
        [(a, b) for a in timestamps for b in timestamps],
        "a timestamp_ntz, b timestamp_ntz",
    )
    periods_df = intervals_df.where(
        F.year("a").between(2000, 2030) & (F.year("b") < 2022)
    ).toDF("c", "d")
    periods = periods_df.collect()
    expected = [
        (a, b, c, d)
        for a, b in intervals_df.dropna().collect()
        for c, d in periods
        if a <= d and b >= c
    ]
    assert to_multiset(
        overlap_join(intervals_df, ("a", "b"), periods_df, ("c", "d"))
    ) == to_multiset(expected)


def test_selects_first_last_and_latest_rows_per_group(spark):
    df = spark.createDataFrame(
        [
            ("a", None, "w"),
            ("a", 2, "x"),
            ("a", 2, "y"),
            ("a", 1, "z"),
            ("b", None, None),
        ],
        "key string, version int, value string",
    )
    null_row = ("b", None, None)
    assert to_multiset(first_per_group(df, ["key"], ["version"])) == to_multiset(
        [("a", None, "w"), null_row]
    )
    assert to_multiset(last_per_group(df, ["key"], ["version"])) == to_multiset(
        [("a", 2, "y"), null_row]
    )
    assert to_multiset(newest_rows(df, ["key"], ["version"])) == to_multiset(
        [("a", 2, "x"), ("a", 2, "y"), null_row]
    )


def test_subtotals_include_grand_total_for_empty_input(skewed):
    counts_df = compute_subtotals(
        skewed.limit(0), {"by_key": ["key"], "total": []}, rows=F.count("*")
    )
    assert counts_df.collect() == [("total", None, 0)]
