"""Task counts scale with the row counts of large tables without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook import Records, analytics, models, plans, quality, streaming
from rollbook.analytics import sql as analytics_sql
from rollbook.models.sql import ATTENDANCE_FEATURES
from rollbook.operators import partitions
from rollbook.operators.joins import lookup_join
from rollbook.plans import sql as plans_sql
from rollbook.plans.cohort import get_active_enrolments
from rollbook.quality import sql as quality_sql
from rollbook.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, to_multiset, get_query_plan, sql_rows

TASKS = 24


@pytest.fixture
def long_tables(spark, awkward, as_if_large, monkeypatch):
    """Return the edge-case dataset, with `ROWS_PER_TASK` set so statuses need >= `TASKS` tasks."""
    status_count = Records.from_folder(spark, awkward)["stc_statuses"].count()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", status_count // TASKS)
    return awkward


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count across this test's stages."""
    sc = spark.sparkContext
    job_group = request.node.nodeid
    tracker = sc.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def count_rows_per_partition(df) -> list[int]:
    return list(to_multiset(df.select(F.spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_repartitioned_lookup_join_matches_plain_join(spark, as_if_large, how):
    id_col = F.col("id")
    df = spark.range(3000).select(
        F.when(id_col < 90, 7).when(id_col > 99, id_col).alias("key"), id_col
    )
    lookup_df = spark.range(3000).select(
        (id_col % 1500).alias("key"), id_col.alias("value")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, tasks=TASKS)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert len(count_rows_per_partition(joined_df)) >= TASKS


def test_state_store_partitions_scale_with_backlog_size(spark, long_tables, tmp_path):
    original_conf = spark.conf.getAll
    counts_df = streaming.stream_status_counts(spark, long_tables, tmp_path)
    assert_matches_sql(counts_df, long_tables, streaming_sql.DAILY_STATUS_COUNTS)
    state_store_dirs = list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))
    assert len(state_store_dirs) >= min(
        TASKS, 8 * spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == original_conf


def test_source_key_check_scales_task_count(spark, long_tables, widest_stage):
    result_df = quality.source_key_check(spark, long_tables)
    assert_matches_sql(result_df, long_tables, quality_sql.SOURCE_KEY_CHECK)
    assert "REPARTITION_BY_NUM" in get_query_plan(result_df) and widest_stage() >= TASKS


def test_current_entry_limits_partition_size(spark, long_tables):
    entries_df = plans.current_entry(spark, long_tables)
    assert_matches_sql(entries_df, long_tables, plans_sql.CURRENT_ENTRY)
    assert max(count_rows_per_partition(entries_df)) <= 2 * partitions.ROWS_PER_TASK


def test_history_list_check_scales_task_count(spark, long_tables, widest_stage):
    violations_df = quality.history_list_check(spark, long_tables)
    assert_matches_sql(violations_df, long_tables, quality_sql.HISTORY_LIST_CHECK)
    assert widest_stage() >= TASKS


def test_get_active_enrolments_scales_partition_count(spark, long_tables):
    active_df = get_active_enrolments(Records.from_folder(spark, long_tables))
    assert active_df.rdd.getNumPartitions() >= TASKS


def test_attendance_aggregation_scales_task_count(spark, long_tables, widest_stage):
    features_df = models.attendance_segments(spark, long_tables).drop("segment")
    assert to_multiset(features_df) == to_multiset(
        sql_rows(long_tables, ATTENDANCE_FEATURES)
    )
    assert widest_stage() >= TASKS


def test_term_headcount_scales_partition_count(spark, long_tables, monkeypatch):
    active_count = get_active_enrolments(
        Records.from_folder(spark, long_tables)
    ).count()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", active_count // TASKS)
    headcount_df = analytics.term_headcount(spark, long_tables)
    partition_counts = re.findall(
        r"hashpartitioning\(person_id#\d+, (\d+)\)", get_query_plan(headcount_df)
    )
    assert max(map(int, partition_counts), default=0) >= TASKS
    assert_matches_sql(headcount_df, long_tables, analytics_sql.TERM_HEADCOUNT)
