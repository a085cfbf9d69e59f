"""Binary files in shared storage, as tasks write and read them."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a location in Hadoop's spelling."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a private name and rename it, so a lost task leaves no half of it."""
    storage, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    attempt = f"{folder}/_attempt-{uuid4().hex}"
    storage.create_dir(folder)
    with storage.open_output_stream(attempt, buffer_size=2**20) as stream:
        yield stream
    storage.move(attempt, path)


def open_random_access(uri: str) -> pa.NativeFile:
    storage, path = _resolve_filesystem(uri)
    return storage.open_input_file(path)
