"""Immutable, atomically published output folders.

A job writes to a private draft folder and renames it into place, so an interrupted run leaves at
most an orphaned draft. This module never deletes published data: retention of superseded
versions is up to the data owner.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook import clock
from rollbook.sources.paths import OwnedFolder, SharedPath

_METADATA_FILE = "_notes.json"


@dataclass
class Publication:
    """A folder of data files and their metadata (`notes`), published together atomically."""

    path: SharedPath
    notes: dict

    @classmethod
    def at(cls, path: SharedPath) -> "Publication":
        return cls(path, json.loads((path / _METADATA_FILE).read_text()))

    def publish_as(self, target: SharedPath) -> None:
        (self.path / _METADATA_FILE).write_text(json.dumps(self.notes))
        self.path.move_to(target)
        self.path = target


@contextmanager
def draft_folder(spark: SparkSession, root: str) -> Iterator[SharedPath]:
    """Yield a private staging folder under `root`, deleting it and its contents on exit."""
    folder = OwnedFolder(spark, f"{root}/_drafts/{uuid4().hex}")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def publishing(spark: SparkSession, root: str, name: str) -> Iterator[Publication]:
    """Yield a draft to write to, and publish it as `root/name` if the `with` block succeeds."""
    with draft_folder(spark, root) as folder:
        draft = Publication(folder / name, {})
        yield draft
        draft.publish_as(SharedPath(spark, root) / name)


@contextmanager
def replacing(spark: SparkSession, root: str, name: str) -> Iterator[Publication]:
    """Like `publishing`, but first archive any existing `root/name` in `root/_superseded`."""
    with publishing(spark, root, name) as draft:
        yield draft
        target = SharedPath(spark, root) / name
        archive = SharedPath(spark, root) / "_superseded"
        if target.exists():
            target.move_to(archive / f"{datetime.now():%Y%m%d-%H%M%S-%f}")


def pin_parameters(spark: SparkSession, root: str, **parameters) -> None:
    """Persist the parameters of a folder's first run, and reject later runs with other values."""
    for name, value in parameters.items():
        if (pinned_value := _get_or_store_value(spark, root, name, value)) != value:
            raise ValueError(
                f"{root} was begun with {name} {pinned_value}; use a new folder"
            )


def pin_as_of(spark: SparkSession, root: str, as_of: datetime | None) -> datetime:
    """Pin and return the first run's as-of time. Later runs may omit `as_of` but not change it."""
    if as_of is not None:
        pin_parameters(spark, root, as_of=as_of.isoformat())
    return datetime.fromisoformat(
        _get_or_store_value(spark, root, "as_of", clock.now().isoformat())
    )


def _get_or_store_value(spark: SparkSession, root: str, name: str, value):
    file = SharedPath(spark, root) / f"_parameters/{name}.json"
    if not file.exists():
        with draft_folder(spark, root) as draft:
            (draft / name).write_text(json.dumps(value))
            (draft / name).move_to(file)
    return json.loads(file.read_text())


def _version_name(number: int) -> str:
    return f"v{number:06d}"


class VersionedFolder:
    """A folder of versions `v000001`, `v000002` and so on, the highest of which is current."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = SharedPath(spark, root)
        self._highest_seen = max((int(name[1:]) for name in self.names()), default=0)

    def names(self) -> list[str]:
        """List the published versions, oldest first."""
        published = [name for name in self._root.names() if re.fullmatch(r"v\d+", name)]
        return sorted(published, key=lambda name: int(name[1:]))

    def path(self, version: str) -> SharedPath:
        return self._root / version

    def current(self) -> Publication | None:
        # Probe for newer versions so a long-running stream avoids a full listing on every batch.
        while self.path(_version_name(self._highest_seen + 1)).exists():
            self._highest_seen += 1
        if not self._highest_seen:
            return None
        return Publication.at(self.path(_version_name(self._highest_seen)))

    def notes(self) -> dict:
        """Return the current version's metadata, or an empty dict if there are no versions."""
        current = self.current()
        return current.notes if current else {}

    @contextmanager
    def next_version(self) -> Iterator[Publication]:
        """Yield a draft of the next version, with the current metadata and an updated `version`.

        If a concurrent writer publishes that version first, this fails rather than overwriting it.
        """
        metadata = self.notes()
        name = _version_name(self._highest_seen + 1)
        with publishing(self._spark, str(self._root), name) as draft:
            draft.notes = metadata | {"version": name}
            yield draft


def publish_table(rows: DataFrame, root: str, **metadata) -> DataFrame:
    """Write `rows` as Parquet to the next version under `root`, and read them back."""
    spark = rows.sparkSession
    with VersionedFolder(spark, root).next_version() as version:
        rows.write.parquet(str(version.path))
        version.notes.update(metadata)
    return spark.read.schema(rows.schema).parquet(str(version.path))


def publish_once(
    spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table `root/name`, building and publishing it first if it is missing."""
    path = SharedPath(spark, root) / name
    if path.exists():
        return spark.read.parquet(str(path))
    rows = build()
    with publishing(spark, root, name) as draft:
        rows.write.parquet(str(draft.path))
    return spark.read.schema(rows.schema).parquet(str(path))
