"""Tests for CSV exports and dumps. All edge-case and malformed inputs are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from rollbook import Records, Request, jobs
from rollbook.jobs.dumps import dump_tables, read_dump_quarantine
from rollbook.jobs.sql import NUMBERED_DIRECTORY
from rollbook.plans.directory import COLUMN_LABELS
from rollbook.plans.sql import DIRECTORY_EXTRACT
from rollbook.sources.delimited import read_csv, read_dump, write_csv
from rollbook.sources.schemas import DIRECTORY_TABLES, TEXT, TIME, SchemaError, schema
from tests.support import assert_matches_sql, to_multiset, sql_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "\\N",
    "NULL",
    "#x",
    "a\r\nb",
    "\r",
    "\n",
]
EDGE_CASE_STRINGS += ['\0"', "\0"]
texts = st.sampled_from(EDGE_CASE_STRINGS) | st.text(' ,"\\\r\n\t#é𠀙a0', max_size=8)


@given(
    rows=st.lists(
        st.tuples(texts, st.none() | st.datetimes(), texts), min_size=50, max_size=80
    )
)
@example(rows=[(a, None, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS])
def test_round_trip_preserves_all_values(spark, tmp_path_factory, rows):
    path = f"{tmp_path_factory.mktemp('csv')}/rows"
    csv_schema = schema(a=TEXT, at=TIME, b=TEXT)
    write_csv(spark.createDataFrame(rows, csv_schema), path)
    assert to_multiset(read_csv(spark, path, csv_schema)) == to_multiset(rows)


def test_export_writes_sorted_standard_csv_and_overwrites_on_rerun(
    spark, sample, tmp_path
):
    exported_df = jobs.directory_export_csv(
        spark, sample, tmp_path, records_per_file=100
    )
    assert_matches_sql(exported_df, sample, NUMBERED_DIRECTORY)

    files = sorted(tmp_path.glob("current/*.csv"))
    records = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == list(COLUMN_LABELS.values())
        records += data_rows
    expected = [row[1:] for row in sorted(sql_rows(sample, NUMBERED_DIRECTORY))]
    assert len(files) > 1
    assert records == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]

    assert (
        jobs.directory_export_csv(spark, sample, tmp_path, Request("none")).collect()
        == []
    )
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 0
    )
    assert not any(file.exists() for file in files)


def test_directory_extract_from_dumps_quarantines_malformed_records(
    spark, awkward, tmp_path
):
    records = Records.from_folder(spark, awkward)
    dumps_dir = tmp_path / "dumps"
    dump_tables(spark, {table: records[table] for table in DIRECTORY_TABLES}, dumps_dir)
    (dumps_dir / "perphone/damaged.csv").write_text(
        "id,pos,personal_phone_type,personal_phone_number\n1,first,PAR,5\n2,1\n3,1,PAR,5,extra\n"
    )
    directory_df = jobs.directory_extract_from_dumps(
        spark, dumps_dir, tmp_path / "loaded"
    )
    assert_matches_sql(directory_df, awkward, DIRECTORY_EXTRACT)

    loaded_dir = f"{tmp_path}/loaded/v000001"
    for table in DIRECTORY_TABLES:
        assert to_multiset(
            Records.from_folder(spark, loaded_dir)[table]
        ) == to_multiset(records[table])
    assert to_multiset(read_dump_quarantine(spark, loaded_dir).drop("record")) == {
        ("bad pos", "perphone"): 1,
        ("wrong number of fields", "perphone"): 2,
    }


def test_read_dump_accepts_reordered_columns(spark, tmp_path):
    Path(tmp_path, "terms.csv").write_bytes(
        b"TERM_END_DATE,note,terms_id,term_start_date\r\n2023-04-28 09:00:00,x,007,\r\n"
    )
    rows = read_dump(spark, str(tmp_path), "terms").collect()
    assert rows == [("007", None, datetime(2023, 4, 28, 9), None, None)]


def test_read_dump_rejects_missing_required_column(spark, tmp_path):
    Path(tmp_path, "countries.csv").write_text("countries_id\nNA\n")
    with pytest.raises(SchemaError, match="lacks ctry_desc"):
        read_dump(spark, str(tmp_path), "countries")


def test_read_dump_rejects_inconsistent_headers(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text("countries_id,ctry_desc\nNA,Farland\n")
    Path(tmp_path, "b.csv").write_text("ctry_desc,countries_id\nNearland,QA\n")
    with pytest.raises(Exception, match="header"):
        read_dump(spark, str(tmp_path), "countries").collect()
