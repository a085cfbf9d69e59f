"""Tests for data sources, scratch storage, versioned folders and the tables built on them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook import Records, plans
from rollbook.sources.paths import OwnedFolder
from rollbook.sources.schemas import LONG, SchemaError, schema
from rollbook.sources.scratch import (
    materialized,
    get_shared_folder,
    succession,
    workspace,
)
from rollbook.sources.tables import MAX_SEGMENTS, MergeTable
from rollbook.sources.versions import VersionedFolder, pin_parameters, publish_table
from tests.support import to_multiset, get_query_plan


def test_rejects_person_table_missing_privacy_flag(spark, awkward, tmp_path):
    person_df = Records.from_folder(spark, awkward)["person"]
    person_df.drop("privacy_flag").write.parquet(f"{tmp_path}/person.parquet")
    with pytest.raises(SchemaError, match="privacy_flag is missing"):
        plans.releasable(spark, tmp_path)


def test_rejects_non_string_ids(spark, awkward):
    person_df = Records.from_folder(spark, awkward)["person"].withColumn("id", F.lit(1))
    with pytest.raises(SchemaError, match="id is int, not string"):
        plans.releasable(spark, Records.from_frames(person=person_df))


def test_reads_records_from_catalog_views(spark, awkward):
    phones_df = Records.from_folder(spark, awkward)["perphone"]
    phones_df.select(
        F.lit(0).alias("extra"), *reversed(phones_df.columns)
    ).createTempView("perphone")
    try:
        view_result = to_multiset(plans.best_phone(spark, Records.from_catalog(spark)))
    finally:
        spark.catalog.dropTempView("perphone")
    assert view_result == to_multiset(plans.best_phone(spark, awkward))


def test_intermediate_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with materialized(spark, spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert not file.exists()


def test_workspace_retains_all_tables_and_succession_retains_only_latest(spark):
    def files_exist(*dfs):
        return [Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs]

    for scope, expected in ((workspace, [True, True]), (succession, [False, True])):
        with scope() as materialize:
            first_df = materialize(spark.range(3))
            second_df = materialize(first_df)
            assert files_exist(first_df, second_df) == expected
        assert files_exist(first_df, second_df) == [False, False]


def test_shared_folder_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, tmp_path)


def test_failed_write_preserves_current_version(spark, tmp_path):
    publish_table(spark.range(2), tmp_path, attempt=1)
    with pytest.raises(Exception, match="broken"):
        publish_table(
            spark.range(2).where(F.raise_error("broken").isNull()), tmp_path, attempt=2
        )
    assert VersionedFolder(spark, tmp_path).notes() == {
        "version": "v000001",
        "attempt": 1,
    }
    assert not list((tmp_path / "_drafts").iterdir())


def test_first_committer_wins_on_concurrent_writes(spark, tmp_path):
    versions = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileExistsError), versions.next_version():
        publish_table(spark.range(2), tmp_path, writer="quicker")
    assert versions.notes()["writer"] == "quicker"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return MergeTable(spark, tmp_path, schema(id=LONG, total=LONG), ["id"], sum_by_id)


def test_merges_accumulate_totals_with_bounded_segment_count(spark, totals):
    assert totals.read().collect() == []
    num_merges = MAX_SEGMENTS + 3
    for batch_id in range(num_merges):
        totals.merge(
            spark.range(0, batch_id + 1, 1, 1).withColumn("total", F.lit(1)),
            batch=batch_id,
        )
    assert to_multiset(totals.read()) == to_multiset(
        (n, num_merges - n) for n in range(num_merges)
    )
    assert totals.read(only=spark.range(1)).collect() == [(0, num_merges)]
    assert len(totals.read().inputFiles()) <= MAX_SEGMENTS
    assert (totals.merges(), totals.progress()) == (
        num_merges,
        {"batch": num_merges - 1},
    )

    before_compaction = to_multiset(totals.read())
    totals.compact()
    assert len({Path(file).parent for file in totals.read().inputFiles()}) == 1
    assert (to_multiset(totals.read()), totals.progress()) == (
        before_compaction,
        {"batch": num_merges - 1},
    )


def test_pin_parameters_rejects_changed_values(spark, tmp_path):
    pin_parameters(spark, tmp_path, term="F22/23", nc_term=None)
    pin_parameters(spark, tmp_path, term="F22/23", nc_term=None)
    with pytest.raises(ValueError, match="F22/23"):
        pin_parameters(spark, tmp_path, term="W22/23", nc_term=None)


def test_small_merge_does_not_shuffle_large_table(spark, totals, without_broadcasts):
    totals.merge(spark.range(20_000).withColumn("total", F.col("id")))
    totals.merge(spark.range(19_999, 20_001).withColumn("total", F.col("id")))
    result_df = totals.read()
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        (n, n * (2 if n == 19_999 else 1)) for n in range(20_001)
    )
