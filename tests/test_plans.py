"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from rollbook import analytics, plans, privacy, quality
from rollbook.jobs.snapshot import write_directory_snapshot
from rollbook.plans.sql import DIRECTORY_EXTRACT
from tests.support import assert_matches_sql, get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        plans.directory_extract,
        analytics.concurrent_programs,
        analytics.noncredit_term_attribution,
        analytics.program_term_population,
        privacy.disclosure_log,
        quality.address_standardisation,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, sample, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        get_query_plan(query(spark, sample)),
    )


def test_active_cohort_pushes_down_filters_and_prunes_columns(spark, sample):
    plan = get_query_plan(plans.active_cohort(spark, sample))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "EqualTo(stc_term,W22/23)" in pushed_filters
    assert "GreaterThanOrEqual(stc_start_date" in pushed_filters
    assert "EqualTo(pos,1)" in pushed_filters
    assert "stc_status_date" not in plan


def test_best_phone_uses_partial_aggregation_before_shuffle(spark, sample):
    plan = get_query_plan(plans.best_phone(spark, sample))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_tables_above_size_threshold_are_not_broadcast(spark, awkward, as_if_large):
    assert "Broadcast" not in get_query_plan(plans.directory_extract(spark, awkward))


def test_bucketed_snapshot_joins_enrolments_and_programs_without_shuffle(
    spark, sample, tmp_path, without_broadcasts
):
    spark.sql(f"CREATE DATABASE snapshot LOCATION '{tmp_path}'")
    records = write_directory_snapshot(spark, sample, "snapshot", buckets=8)
    shuffle_pattern = r"hashpartitioning\((student_acad_cred_id|student_programs_id)"
    assert re.search(
        shuffle_pattern, get_query_plan(plans.directory_extract(spark, sample))
    )
    directory_df = plans.directory_extract(spark, records)
    assert not re.search(shuffle_pattern, get_query_plan(directory_df))
    assert_matches_sql(directory_df, sample, DIRECTORY_EXTRACT)
