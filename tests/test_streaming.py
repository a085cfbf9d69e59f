"""Tests that streams match batch results regardless of arrival order, batching or restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook import Records, streaming
from rollbook.sources.versions import Publication
from rollbook.streaming import sql
from rollbook.streaming.intake import Intake
from rollbook.streaming.lookups import with_enrolment_column
from rollbook.streaming.people import read_suppression_list
from tests.awkward import T, generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    to_multiset,
    get_query_plan,
    stopping_at,
    write_tables,
)

ONE_FILE_PER_BATCH = Intake(files_per_batch=1, state_partitions=2)

# Maps each job to the reference SQL for its final result and its streaming source tables.
JOBS = {
    streaming.stream_active_cohort: (
        sql.COHORT_ENROLMENT_COUNTS,
        ["student_acad_cred", "stc_statuses"],
    ),
    streaming.stream_latest_status: (sql.LATEST_STATUS, ["stc_statuses"]),
    streaming.stream_status_counts: (sql.DAILY_STATUS_COUNTS, ["stc_statuses"]),
    streaming.stream_registration_sessions: (
        sql.REGISTRATION_SESSIONS,
        ["stc_statuses"],
    ),
    streaming.stream_suppression_list: (sql.SUPPRESSION_LIST, ["person_changes"]),
    streaming.stream_change_lag: (sql.WEEKLY_CHANGE_LAG, ["person_changes"]),
    streaming.stream_request_answers: (sql.REQUEST_REGISTER, ["directory_requests"]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_data_duplicates_and_batch_replay(
    spark, tmp_path, job
):
    (statement, source_names), tables = JOBS[job], generate_edge_case_tables(seed=2)
    input_dir = write_tables(
        tmp_path / "data", **tables | {name: tables[name][::3] for name in source_names}
    )
    for name in source_names:
        add_file(input_dir, name, tables[name][1::3])

    # Fail after a micro-batch is written but before Spark commits it to the checkpoint.
    with stopping_at(Publication, "publish_as", call=2, after=True):
        job(spark, input_dir, tmp_path / "out", intake=ONE_FILE_PER_BATCH)
    for name in source_names:
        add_file(input_dir, name, tables[name][2::3] + tables[name][::6])
    assert_matches_sql(
        job(spark, input_dir, tmp_path / "out", intake=ONE_FILE_PER_BATCH),
        input_dir,
        statement,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_event_merges_two_sessions_without_rewriting_others(spark, tmp_path):
    noon_events = [
        ("1", 10 + day, "N", T(f"2023-01-{day:02d} 12:00")) for day in range(1, 21)
    ]
    midnight_events = [
        ("1", 1, "N", T("2023-01-10 00:30")),
        ("1", 2, "N", T("2023-01-09 23:30")),
    ]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(
        input_dir,
        student_acad_cred=[("1", "P")],
        stc_statuses=noon_events + midnight_events,
    )
    assert (
        streaming.stream_registration_sessions(spark, input_dir, output_dir).count()
        == 22
    )

    add_file(input_dir, "student_acad_cred", [("2", "P")])
    add_file(input_dir, "stc_statuses", [("2", 1, "N", T("2023-01-10 00:00"))])
    sessions = streaming.stream_registration_sessions(
        spark, input_dir, output_dir
    ).collect()
    assert len(sessions) == 21
    assert ("P", T("2023-01-09 23:30"), T("2023-01-10 00:30"), 3, 2) in sessions
    assert spark.read.parquet(f"{output_dir}/sessions/v000002").count() == 2


def test_enrolment_lookup_prunes_partitions_and_is_cached_until_source_changes(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, student_acad_cred=[("10001", "P"), ("20001", "Q")]
    )
    cache = {}

    def lookup_person_id(enrolment_id):
        batch_df = spark.createDataFrame(
            [(enrolment_id,)], "student_acad_cred_id string"
        )
        records = Records.from_folder(spark, input_dir).reusing(cache)
        return with_enrolment_column(records, batch_df, "person_id")

    first_df = lookup_person_id("10001")
    second_df = lookup_person_id("20001")
    assert (first_df.collect(), second_df.collect()) == (
        [("10001", "P")],
        [("20001", "Q")],
    )
    assert re.search(r"PartitionFilters: .*id_range#\d+ = ", get_query_plan(first_df))
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    add_file(input_dir, "student_acad_cred", [("30001", "R")])
    assert lookup_person_id("30001").collect() == [("30001", "R")]


def test_suppression_list_is_persisted_and_removes_minor_on_18th_birthday(
    spark, tmp_path
):
    birth_dates = {
        "minor": T("2005-03-01"),
        "opts in": T("1990-01-01"),
        "never listed": T("1990-01-01"),
    }
    people = [
        {"id": person_id, "birth_date": birth_date}
        for person_id, birth_date in birth_dates.items()
    ]
    changes = [{**people[1], "change_id": 1, "op": "U", "changed_at": T("2023-02-28")}]
    changes += [(2, "gone", "D", T("2023-02-28"))]
    people[1]["directory_flag"] = "N"
    input_dir = write_tables(tmp_path / "data", person=people, person_changes=changes)
    deleted_row = ("gone", "deleted", 2)
    minor_row = ("minor", "minor", None)
    for as_of, expected in (
        ("2023-02-28", [deleted_row, minor_row]),
        ("2023-03-01", [deleted_row]),
    ):
        suppressed_df = streaming.stream_suppression_list(
            spark, input_dir, tmp_path / "out", T(as_of)
        )
        stored_df = spark.read.parquet(*suppressed_df.inputFiles()).select(
            "person_id", "reason", "change_id"
        )
        assert to_multiset(stored_df) == to_multiset(expected)


def test_polling_job_updates_suppression_list_while_running(spark, tmp_path):
    adult = {"id": "1", "birth_date": T("1990-01-01")}
    input_dir = write_tables(tmp_path / "data", person=[adult])
    output_dir = tmp_path / "out"

    def publish_change_and_wait(change_id, flag, expected):
        # Move the file into place atomically so the running job cannot read a partial write.
        change = {"change_id": change_id, "op": "U", "changed_at": T("2023-03-01")}
        add_file(
            tmp_path, "person_changes", [{**adult, **change, "directory_flag": flag}]
        )
        (staged_file,) = (tmp_path / "person_changes.parquet").iterdir()
        staged_file.rename(
            f"{input_dir}/person_changes.parquet/change-{change_id}.parquet"
        )
        deadline = time.monotonic() + 120
        while read_suppression_list(spark, output_dir).collect() != expected:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        polling_config = Intake(poll_interval="1 second")
        future = pool.submit(
            streaming.stream_suppression_list,
            spark,
            input_dir,
            output_dir,
            intake=polling_config,
        )
        try:
            publish_change_and_wait(1, "N", [("1", "directory_flag", 1)])
            publish_change_and_wait(2, None, [])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == []
