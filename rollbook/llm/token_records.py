"""Token ids stored as length-delimited binary records, with a separate index for random access.

A store is one version of a versioned folder:

    records/part-NNNNNN.rec   records sorted by ascending `doc_id`, within and across files
    index/                    Parquet: doc_id, file, offset, length, tokens_before (in that file)
    files/                    Parquet: file, n_records, n_tokens, first_token
    _notes.json               bytes per token id, the end token id and the tokenizer's SHA-256

A record consists of the payload length (8 bytes), a length checksum (4 bytes), the payload and a
payload checksum (4 bytes), all little-endian. The payload holds the token ids, 2 or 4 bytes each.
"""

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import files
from rollbook.llm.encoding import Encoder, encoder_for
from rollbook.llm.frames import broadcast_if_small
from rollbook.llm.tasks import (
    slice_by_size,
    lengths_to_offsets,
    prepare_workers,
    text_slices,
)
from rollbook.llm.vocabulary import read_tokenizer
from rollbook.sources.versions import VersionedFolder

INDEX_SCHEMA = "doc_id long, file int, offset long, length long, tokens_before long"
FILES_SCHEMA = "file int, n_records long, n_tokens long, first_token long"
_SORT_COLUMNS = ("doc_id", "tie")

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
FRAME_OVERHEAD_BYTES = _LENGTH.size + 2 * _CHECKSUM.size
# Standard CRC masking constant.
_CRC_MASK_DELTA = 0xA282EAD8

READ_BYTES = 2 * 2**20


class CorruptRecord(OSError):
    """Raised when a record is truncated or does not match its checksums or the index."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def encode_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Validate a complete record and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise CorruptRecord("a record's length or checksum is wrong")
    return payload


def _file_path(store_uri: str, file_id: int) -> str:
    return f"{store_uri}/records/part-{file_id:06d}.rec"


def _encode_payloads(
    texts: pa.Array, encoder: Encoder, end_id: int, id_bytes: int
) -> Iterator[bytes]:
    end_marker = end_id.to_bytes(id_bytes, "little")
    for text_slice in text_slices(texts):
        ids, offsets = encoder.encode(text_slice)
        for doc_tokens in np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1]):
            yield doc_tokens.tobytes() + end_marker


def write_token_records(
    documents: DataFrame, out_dir: str, end_id: int, tokenizer_file: str | None = None
) -> str:
    """Write each `text` as one record of token ids ending in `end_id`; return the version's path.

    A null or empty text produces a record containing only `end_id`. Every row is written, including
    duplicates. Null ids sort first, and ties on id are broken by text hash. Empty input produces an
    empty store. Other columns are not stored. The store is committed atomically, and a retried task
    rewrites the same file.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    prepare_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4
    rows = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    # Rows that still tie are duplicates; the input partition id lets them span several files.
    partitioned = rows.withColumn("task", F.spark_partition_id()).repartitionByRange(
        *_SORT_COLUMNS, "task"
    )
    sorted_rows = partitioned.sortWithinPartitions(*_SORT_COLUMNS)

    with VersionedFolder(spark, out_dir).next_version() as version:
        store_uri = version.path.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_id = TaskContext.get().partitionId()
            token_count = 0
            with files.creating(_file_path(store_uri, file_id)) as stream:
                for batch in batches:
                    encoder, entries = encoder_for(tokenizer_broadcast.value), []
                    for payload in _encode_payloads(
                        batch["text"], encoder, end_id, id_bytes
                    ):
                        entries.append(
                            (
                                stream.tell(),
                                stream.write(encode_record(payload)),
                                token_count,
                            )
                        )
                        token_count += len(payload) // id_bytes
                    file_ids = np.full(len(entries), file_id, np.int32)
                    column_names = [
                        "doc_id",
                        "file",
                        "offset",
                        "length",
                        "tokens_before",
                    ]
                    yield pa.record_batch(
                        [batch["doc_id"], file_ids, *np.array(entries).T], column_names
                    )

        sorted_rows.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{store_uri}/index"
        )
        _file_table(
            spark.read.schema(INDEX_SCHEMA).parquet(f"{store_uri}/index"), id_bytes
        ).write.parquet(f"{store_uri}/files")
        digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        version.notes.update(id_bytes=id_bytes, end_id=end_id, tokenizer_sha256=digest)
    return str(version.path)


def _file_table(index: DataFrame, id_bytes: int) -> DataFrame:
    """Aggregate the index by file, so the running token total only scans one row per file."""
    token_count = F.sum((F.col("length") - FRAME_OVERHEAD_BYTES) / id_bytes).cast(
        "long"
    )
    file_stats = index.groupBy("file").agg(
        F.count("*").alias("n_records"), token_count.alias("n_tokens")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    return file_stats.withColumn("first_token", cumulative_tokens - F.col("n_tokens"))


def _read_payloads(store_uri: str, entries: pa.RecordBatch) -> list[bytes]:
    """Return the verified payloads for the index entries, in order, opening each file once."""
    file_ids, offsets, lengths = (
        entries[name].to_numpy() for name in ("file", "offset", "length")
    )
    payloads = [b""] * len(entries)
    for file_id in np.unique(file_ids):
        with files.open_random_access(_file_path(store_uri, file_id)) as file:
            for row in np.flatnonzero(file_ids == file_id):
                payloads[row] = decode_record(file.read_at(lengths[row], offsets[row]))
    return payloads


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the current store's records as `doc_id`, `start` (global token offset) and `ids`.

    With `shuffle_seed`, records are returned in random order; only the index is shuffled, and tasks
    seek to their records. With `packed`, `ids` is a binary column of little-endian uint32 values.
    Every checksum is verified, and a corrupt record fails the read.
    """
    prepare_workers(spark)
    version = VersionedFolder(spark, folder).current()
    if version is None:
        raise FileNotFoundError(f"no token records under {folder}")
    store_uri = version.path.uri()
    id_bytes = version.notes["id_bytes"]
    file_starts = (
        spark.read.schema(FILES_SCHEMA)
        .parquet(f"{store_uri}/files")
        .select("file", "first_token")
    )
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{store_uri}/index")
    token_offset = F.col("first_token") + F.col("tokens_before")
    index = index.join(broadcast_if_small(file_starts), "file").withColumn(
        "start", token_offset
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), READ_BYTES):
                entries = batch[row_slice]
                payloads = _read_payloads(store_uri, entries)
                values = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype(
                    "<i4"
                )
                offsets = lengths_to_offsets(
                    [len(payload) // id_bytes for payload in payloads]
                )
                if packed:
                    ids = pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(values, offsets[1:-1])
                        ]
                    )
                else:
                    ids = pa.ListArray.from_arrays(offsets, values)
                columns = {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "ids": ids,
                }
                yield pa.record_batch(columns)

    # The index is much smaller than the records, so base parallelism on the file count instead.
    partitioned = index.repartitionByRange(
        max(file_starts.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    id_type = "binary" if packed else "array<int>"
    return partitioned.mapInArrow(
        read_partition, f"doc_id long, start long, ids {id_type}"
    )
