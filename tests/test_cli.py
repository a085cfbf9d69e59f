"""Tests for the command-line interface."""

import pytest

from rollbook.analytics.sql import RELEASE_DIFF
from rollbook.cli import build_parser, main
from tests.support import assert_matches_sql


def test_prints_result_when_out_dir_is_omitted(spark, awkward, capsys):
    main(["term_bounds", awkward], spark)
    assert "unknown_term" in capsys.readouterr().out


def test_builds_requests_from_options_and_writes_result(spark, awkward, tmp_path):
    current_args = "--term W22/23 --nc-term N22/23 --as-of 2023-02-28T12:00"
    earlier_args = "--earlier-term F22/23 --earlier-nc-term N22/23 --earlier-as-of 2022-10-03T09:30"
    main(
        [
            "release_diff",
            awkward,
            "--out-dir",
            str(tmp_path),
            *current_args.split(),
            *earlier_args.split(),
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/v000001"), awkward, RELEASE_DIFF)


def test_stream_writes_checkpoint_and_table_to_out_dir(spark, awkward, tmp_path):
    main(["stream_latest_status", awkward, "--out-dir", str(tmp_path)], spark)
    assert {path.name for path in tmp_path.iterdir()} == {"checkpoint", "latest_status"}


@pytest.mark.parametrize(
    ("job", "option"), [("directory_extract", "--term"), ("person_merge", "--out-dir")]
)
def test_rejects_missing_required_option(capsys, job, option):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "records"])
    assert f"required: {option}" in capsys.readouterr().err
