"""Tests for the corpus jobs' command-line interface."""

import pytest

from rollbook.llm import queries
from rollbook.llm.cli import build_parser, main
from rollbook.llm.token_records import read_token_records
from tests.llm.support import documents


def test_report_and_writer_jobs_produce_output(spark, tmp_path, capsys):
    documents(spark, [(1, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_token_counts", str(tmp_path)], spark)
    assert "n_tokens" in capsys.readouterr().out
    main(
        ["document_token_counts", str(tmp_path), "--out-dir", f"{tmp_path}/counts"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/counts/v000001").collect() == [
        (1, 11, 2, False)
    ]
    main(
        ["token_record_digests", str(tmp_path), "--out-dir", f"{tmp_path}/tokens"],
        spark,
    )
    assert read_token_records(spark, f"{tmp_path}/tokens").collect() == [
        (1, 0, [15496, 995, 2])
    ]


def test_writer_job_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["document_shards", "corpus"])
    assert "required: --out-dir" in capsys.readouterr().err


def test_read_table_splits_single_file_and_preserves_rows(
    spark, sample, sample_documents, monkeypatch
):
    monkeypatch.setattr(queries, "MODEST_FILE_BYTES", range(2**30))
    df = queries.read_table(spark, sample)
    assert len(df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert sorted(df.collect()) == sample_documents
