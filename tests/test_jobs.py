"""Tests that batch jobs are idempotent and can resume after an interruption."""

import re
from collections import defaultdict
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rollbook import Records, Request, clock, jobs
from rollbook.jobs import sql
from rollbook.jobs.answers import ResponseStore
from rollbook.jobs.enrolments import EnrolmentStore
from rollbook.jobs.status_history import StatusHistory
from rollbook.sources import records as records_module
from rollbook.sources.schemas import SCHEMAS, SchemaError
from rollbook.sources.tables import MergeTable, PartitionedTable
from rollbook.sources.versions import Publication
from rollbook.streaming.sql import REQUEST_REGISTER
from tests.awkward import T, generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    to_multiset,
    list_files,
    get_query_plan,
    sql_rows,
    stopping_at,
    write_tables,
)

LATER = T("2026-01-01")


def test_request_batches_materialize_shared_tables_once(spark, awkward):
    with patch.object(
        records_module, "materialize", wraps=records_module.materialize
    ) as spy:
        result_df = jobs.directory_request_batch(spark, awkward, wave_size=3)
    assert spy.call_count == len(["active enrolments", "phones", "programs"])
    assert_matches_sql(result_df, awkward, sql.DIRECTORY_REQUEST_BATCH)


def test_responses_are_delivered_exactly_once_after_interruption(
    spark, awkward, tmp_path
):
    with stopping_at(Publication, "publish_as", call=3):
        jobs.directory_request_batch(spark, awkward, tmp_path, wave_size=5)
    delivered_files = list_files(tmp_path / "answers")
    assert {file.parent.name for file in delivered_files} == {
        "request_id=1",
        "request_id=2",
    }

    result_df = jobs.directory_request_batch(spark, awkward, tmp_path, wave_size=5)
    assert_matches_sql(result_df, awkward, sql.DIRECTORY_REQUEST_BATCH)
    assert delivered_files < list_files(tmp_path / "answers")
    register_df = ResponseStore(spark, tmp_path).register()
    assert_matches_sql(register_df.drop("reason"), awkward, REQUEST_REGISTER)
    reasons = dict(register_df.select("request_id", "reason").dropna().collect())
    assert reasons == {5: "unknown_term", 6: "no_term", 7: "no_as_of"}
    rows_in_file_order = result_df.where("request_id = 1").drop("request_id").collect()
    assert rows_in_file_order == [
        row[1:] for row in sorted(sql_rows(awkward, sql.NUMBERED_DIRECTORY))
    ]

    files_before_rerun = list_files(tmp_path)
    jobs.directory_request_batch(spark, awkward, tmp_path)
    assert list_files(tmp_path) == files_before_rerun


def test_rejected_requests_are_registered_without_being_collected(
    spark, awkward, tmp_path
):
    requests_df = spark.range(100).selectExpr(
        "id AS request_id",
        "'none' AS term",
        "'none' AS nc_term",
        "localtimestamp() AS as_of",
    )
    store = ResponseStore(spark, tmp_path)
    original_collect = type(requests_df).collect
    collected_rows = []

    def collect_spy(df):
        collected_rows.extend(result := original_collect(df))
        return result

    with patch.object(type(requests_df), "collect", collect_spy):
        store.answer(
            Records.from_folder(spark, awkward), requests_df.union(requests_df)
        )
    assert not [row for row in collected_rows if "request_id" in row]
    expected = [(i, "rejected", "unknown_term", 0, 0, 0, 0) for i in range(100)]
    assert to_multiset(store.register()) == to_multiset(expected)


def test_backfill_resumes_and_reprocesses_selected_terms(
    spark, awkward, tmp_path, monkeypatch
):
    with stopping_at(PartitionedTable, "replace", call=2):
        jobs.directory_term_backfill(spark, awkward, tmp_path, wave_size=6)
    backfill_df = jobs.directory_term_backfill(spark, awkward, tmp_path, wave_size=6)
    assert_matches_sql(backfill_df, awkward, sql.DIRECTORY_TERM_BACKFILL)

    records = Records.from_folder(spark, awkward)
    records_without_people = records.replacing(person=records["person"].limit(0))
    rerun_df = jobs.directory_term_backfill(
        spark, records_without_people, tmp_path, redo=["W22/23"]
    )
    assert (
        to_multiset(rerun_df)
        == to_multiset(backfill_df.where("term <> 'W22/23'"))
        != to_multiset(backfill_df)
    )

    monkeypatch.setattr(clock, "_fixed", LATER)
    later_rerun_df = jobs.directory_term_backfill(
        spark, awkward, tmp_path, redo=["W22/23"]
    )
    assert to_multiset(later_rerun_df) == to_multiset(backfill_df)
    with pytest.raises(ValueError, match="begun with as_of 2023-02-28"):
        jobs.directory_term_backfill(
            spark, awkward, tmp_path, as_of=LATER, redo=["W22/23"]
        )


def test_directory_refresh_pins_as_of_and_stores_no_withheld_details(
    spark, awkward, tmp_path, monkeypatch
):
    directory_df = jobs.directory_refresh(spark, awkward, tmp_path)
    stored_df = spark.read.parquet(*directory_df.inputFiles()).select(
        *directory_df.columns
    )
    assert to_multiset(
        stored_df.dropna("all", subset=directory_df.columns[1:])
    ) == to_multiset(directory_df)
    assert "phone" not in spark.read.parquet(f"{tmp_path}/cohort").columns

    monkeypatch.setattr(clock, "_fixed", LATER)
    assert to_multiset(jobs.directory_refresh(spark, awkward, tmp_path)) == to_multiset(
        directory_df
    )
    with pytest.raises(ValueError, match="begun with as_of 2023-02-28"):
        jobs.directory_refresh(
            spark, awkward, tmp_path, Request("W22/23", "N22/23", LATER)
        )


def test_person_table_is_read_without_shuffle_after_large_merge(
    spark, awkward, as_if_large
):
    assert "Exchange" not in get_query_plan(
        jobs.person_merge(spark, awkward, batches=1)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.person_merge, sql.PERSON_MERGE),
        (jobs.directory_refresh, sql.DIRECTORY_REFRESH),
    ],
    ids=["person_merge", "directory_refresh"],
)
def test_cdc_jobs_handle_interruption_late_data_and_replays(
    spark, tmp_path, job, statement
):
    tables = generate_edge_case_tables(seed=1)
    output_dir = tmp_path / "out"
    # The feed is unordered, so the second file has changes received before those in the first.
    changes = tables["person_changes"]
    input_dir = write_tables(
        tmp_path / "data", **{**tables, "person_changes": changes[:100]}
    )
    with stopping_at(MergeTable, "merge", call=3):
        job(spark, input_dir, output_dir)
    add_file(input_dir, "person_changes", changes[80:])
    assert_matches_sql(
        job(spark, input_dir, output_dir, batches=2), input_dir, statement
    )

    files_before_rerun = list_files(output_dir)
    job(spark, input_dir, output_dir)
    assert list_files(output_dir) == files_before_rerun
    add_file(input_dir, "person_changes", changes)
    assert_matches_sql(
        job(spark, input_dir, output_dir, batches=1), input_dir, statement
    )


def test_late_update_does_not_restore_deleted_person(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        person=[("1", "Gone"), ("2", "Stays")],
        person_changes=[
            (11, "1", "D", T("2023-03-02"), T("2023-03-02")),
            (10, "1", "U", T("2023-03-01"), T("2023-04-15"), None, "Late"),
        ],
    )
    assert [row.id for row in jobs.person_merge(spark, input_dir).collect()] == ["2"]


def test_enrolment_load_is_idempotent_and_releases_repaired_rows_from_quarantine(
    spark, awkward, tmp_path
):
    records = Records.from_folder(spark, awkward)
    store = EnrolmentStore(spark, tmp_path)
    raw_df = records["student_acad_cred"]
    in_first_batch = F.col("student_acad_cred_id") < "4"
    partial_records = records.replacing(
        person=records["person"].where("id > '0000040'")
    )
    store.load(partial_records, raw_df.where(in_first_batch))
    store.load(records, raw_df.where(~in_first_batch))
    files_before_rerun = list_files(tmp_path)
    assert_matches_sql(
        jobs.enrolment_load(spark, awkward, tmp_path), awkward, sql.ENROLMENT_LOAD
    )
    assert list_files(tmp_path) == files_before_rerun

    for term in ("W22/23", "007", ""):
        assert to_multiset(store.accepted(term)) == to_multiset(
            store.accepted().where(F.col("stc_term") == term)
        )
    assert re.search(
        "PartitionFilters: .*W22/23", get_query_plan(store.accepted("W22/23"))
    )
    with pytest.raises(SchemaError, match="stc_term is missing"):
        store.load(records, raw_df.drop("stc_term"))


def test_resumed_purge_deletes_originally_selected_people(spark, awkward, tmp_path):
    input_files = list_files(awkward)
    records = Records.from_folder(spark, awkward)
    with stopping_at(Publication, "publish_as", call=8):
        jobs.deleted_person_purge(spark, records, tmp_path)
    records_without_changes = records.replacing(
        person_changes=records["person_changes"].limit(0)
    )
    report_df = jobs.deleted_person_purge(spark, records_without_changes, tmp_path)
    assert_matches_sql(report_df, awkward, sql.DELETED_PERSON_PURGE)
    assert all(row.rows_removed for row in report_df.collect())
    assert list_files(awkward) == input_files
    with pytest.raises(FileExistsError, match="finished purge"):
        jobs.deleted_person_purge(spark, records, tmp_path)


def test_status_history_merge_prepends_new_entries_idempotently(
    spark, tmp_path, as_if_large
):
    entries = generate_edge_case_tables()["stc_statuses"]
    initial_rows, *batches = (
        [row for row in entries if row[1] % 3 == n] for n in (2, 0, 1)
    )
    history = StatusHistory(spark, tmp_path)
    expected = defaultdict(list)

    history.create(spark.createDataFrame(initial_rows, SCHEMAS["stc_statuses"]))
    for enrolment_id, _, *entry in sorted(set(initial_rows), key=lambda row: row[1]):
        expected[enrolment_id].append(entry)
    for batch in batches:
        history.merge(spark.createDataFrame(batch, SCHEMAS["stc_statuses"]))
        oldest_first = sorted(
            set(batch), key=lambda row: (row[3] or datetime.min, -row[1])
        )
        for enrolment_id, _, *entry in oldest_first:
            expected[enrolment_id].insert(0, entry)

    files_before_replay = list_files(tmp_path)
    history.merge(spark.createDataFrame(batches[0], SCHEMAS["stc_statuses"]))
    assert list_files(tmp_path) == files_before_replay
    assert to_multiset(history.read()) == to_multiset(
        (enrolment_id, pos, *entry)
        for enrolment_id in expected
        for pos, entry in enumerate(expected[enrolment_id], start=1)
    )
