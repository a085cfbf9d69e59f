"""Helpers for running NumPy and Arrow code on size-bounded text batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.paths import SharedPath
from rollbook.sources.scratch import create_scratch_folder

# Spark's default batches are much larger and use memory both off-heap and in every worker.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 3 * 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors, and set a small Arrow batch size if none is configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = (
        SharedPath(spark, create_scratch_folder(spark))
        / f"{package_dir.name}-{uuid4().hex}.zip"
    )
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_package.add(spark.sparkContext)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield size-bounded slices of whole texts, replacing nulls with empty strings."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        # The copy starts at byte 0 of its buffer, which Arrow's `ascii_lower` relies on.
        yield pa.concat_arrays([texts[row_slice]]).cast(pa.large_string()).fill_null("")
    # Workers are reused across tasks, so release unused Arrow memory to the OS.
    pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies `batch_fn` to `text` in an Arrow UDF, one slice at a time."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(text_slice) for text_slice in text_slices(texts)]
        )

    return map_batch(F.col("text").cast("string"))


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets of each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def tile(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into tiles of at most `width`; return their segment ids, starts and ends."""
    tile_counts = -(-np.diff(offsets) // width)
    segment_ids = np.repeat(np.arange(len(tile_counts)), tile_counts)
    starts = offsets[segment_ids] + width * (
        np.arange(len(segment_ids)) - lengths_to_offsets(tile_counts)[segment_ids]
    )
    return segment_ids, starts, np.minimum(starts + width, offsets[segment_ids + 1])


def padded_rows(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    fill_value: int,
) -> np.ndarray:
    """Return a matrix with `values[start:end]` in each row, right-padded to `width`."""
    padded = np.concatenate([values, np.full(width, fill_value, values.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = fill_value
    return rows
