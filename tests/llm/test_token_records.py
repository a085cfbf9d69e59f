"""Tests for binary token records: round trips, on-disk format and corruption detection."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollbook.llm.queries import token_record_digests
from rollbook.llm.token_records import (
    CorruptRecord,
    encode_record,
    read_token_records,
    decode_record,
    write_token_records,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

ROWS = [
    (7 * i % 101 - 50, generate_text(i, i) + "<|endoftext|>" * (i % 2))
    for i in range(100)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records with spaces")
    write_token_records(
        with_conflicting_columns(documents(spark, ROWS), "tie", "file"),
        str(output_dir),
        end_id=2,
    )
    return output_dir


def test_round_trip_returns_all_rows_ordered_by_id(spark, store, library_ids):
    records = read_token_records(spark, str(store)).collect()
    expected = [(row[0], library_ids(row[1]) + [2]) for row in ROWS]
    assert to_multiset(
        (record.doc_id, record.ids) for record in records
    ) == to_multiset(expected)
    doc_ids = [record.doc_id for record in records]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    start_offsets = list(accumulate((len(record.ids) for record in records), initial=0))
    assert [record.start for record in records] == start_offsets[:-1]


def test_files_are_readable_without_index(spark, store):
    def unmask_crc(checksum: int) -> int:
        rotated = (checksum - 0xA282EAD8) % 2**32
        return (rotated >> 17 | rotated << 15) % 2**32

    data = b"".join(
        path.read_bytes() for path in sorted(store.glob("v000001/records/*"))
    )
    decoded_records, offset = [], 0
    while offset < len(data):
        length, checksum = struct.unpack_from("<QI", data, offset)
        assert unmask_crc(checksum) == zlib.crc32(data[offset : offset + 8])
        *token_ids, checksum = struct.unpack_from(
            f"<{length // 2}HI", data, offset + 12
        )
        assert unmask_crc(checksum) == zlib.crc32(
            data[offset + 12 : offset + 12 + length]
        )
        decoded_records.append(token_ids)
        offset += length + 16
    assert decoded_records == [
        record.ids for record in read_token_records(spark, str(store)).collect()
    ]


def test_shuffled_read_is_permutation_determined_by_seed(spark, store):
    unshuffled, shuffled, same_seed_records, other_seed_records = (
        read_token_records(spark, str(store), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        shuffled == same_seed_records
        and shuffled != other_seed_records
        and shuffled != unshuffled
    )
    assert sorted(shuffled, key=lambda record: record.start) == unshuffled


def test_heavily_duplicated_row_is_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_records(duplicates_df, str(tmp_path), end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    file_sizes = [file.stat().st_size for file in tmp_path.glob("v000001/records/*")]
    assert max(file_sizes) <= sum(file_sizes) / 4
    records = read_token_records(spark, str(tmp_path)).collect()
    assert [record.start for record in records] == list(range(0, 1600, 2))


def test_detects_truncation_or_corruption_at_any_offset():
    # The corruption is simulated for this test.
    record = encode_record(b"\x01\x00\x02\x00")
    assert decode_record(record) == b"\x01\x00\x02\x00"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + b"\x55" + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                decode_record(corrupted)


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_token_records(documents(spark, [(1, "one record")]), str(tmp_path), end_id=2)
    (file,) = tmp_path.glob("v000001/records/*")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecord"):
        read_token_records(spark, str(tmp_path)).collect()


def test_supports_32_bit_ids_custom_tokenizer_and_empty_next_version(spark, tmp_path):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words, twice."
    write_token_records(
        documents(spark, [(1, text)]), str(tmp_path), 70_000, tokenizer_path
    )
    token_ids = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert read_token_records(spark, str(tmp_path)).collect() == [
        (1, 0, [*token_ids, 70_000])
    ]
    write_token_records(documents(spark, []), str(tmp_path), end_id=2)
    assert not read_token_records(spark, str(tmp_path)).collect()


def test_token_record_digests_on_sample_corpus(
    spark, sample, sample_documents, library_ids
):
    expected, start = [], 0
    for document in sample_documents:
        token_ids = library_ids(document.text) + [2]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((document.doc_id, start, len(token_ids), checksum))
        start += len(token_ids)
    assert to_multiset(token_record_digests(spark, sample)) == to_multiset(expected)
