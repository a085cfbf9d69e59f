"""Lazily loaded DataFrames for the student record tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.schemas import SCHEMAS, check_schema
from rollbook.sources.scratch import materialize

# Spark reads a missing Parquet column as null. In these tables a null flag means "may be
# released", so their schemas are always validated before reading.
_TABLES_WITH_FLAGS = ("person", "person_changes")


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path for `table` under `folder`. It may be a file or a folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _select_declared_columns(table: str, rows: DataFrame) -> DataFrame:
    check_schema(table, rows.schema)
    return rows.select(*SCHEMAS[table].names)


class Records:
    """Source tables keyed by name, e.g. `records["person"]`. Each is loaded on first access."""

    def __init__(
        self, load_table: Callable[[str], DataFrame], cache: dict | None = None
    ):
        self._open_table = load_table
        self._shelf = cache
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *, check_all: bool = False
    ) -> Records:
        """Load tables from `<folder>/<table>.parquet`. `check_all` validates every schema."""

        def load_table(table: str) -> DataFrame:
            path = table_path(folder, table)
            if check_all or table in _TABLES_WITH_FLAGS:
                check_schema(table, spark.read.parquet(path).schema)
            return spark.read.schema(SCHEMAS[table]).parquet(path)

        return cls(load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> Records:
        """Load tables or views by name from the session catalog."""
        prefix = f"{database}." if database else ""
        return cls(
            lambda table: _select_declared_columns(table, spark.table(prefix + table))
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Records:
        """Wrap DataFrames from any other source, such as JDBC."""
        return cls(lambda table: _select_declared_columns(table, tables[table]))

    def replacing(self, **tables: DataFrame) -> Records:
        """Return a copy with the given tables overridden."""
        overrides = Records.from_frames(**tables)
        return Records(
            lambda table: overrides[table] if table in tables else self[table]
        )

    def reusing(self, cache: dict) -> Records:
        """Return a copy that stores intermediate results in `cache` for reuse across steps."""
        return Records(self.__getitem__, cache)

    @property
    def is_reusing(self) -> bool:
        return self._shelf is not None

    def prepared(
        self, compute_fn: Callable[..., DataFrame], *tables: str, args: tuple = ()
    ) -> DataFrame:
        """Return the cached result of `compute_fn(self, *args)`, computing it on a cache miss.

        The entry is invalidated when the list of input files for `tables` changes.
        """
        input_files = [sorted(self[table].inputFiles()) for table in tables]
        cached_files, df = self._shelf.get((compute_fn, args), (None, None))
        if cached_files != input_files:
            df = compute_fn(self, *args)
            self._shelf[compute_fn, args] = input_files, df
        return df


def cacheable(*tables: str) -> Callable:
    """Decorate a function to materialize and cache its result when `Records.reusing` is used."""

    def decorator(build_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        def build_and_materialize(records: Records, *args) -> DataFrame:
            return materialize(build_fn(records, *args))

        @wraps(build_fn)
        def wrapper(records: Records, *args) -> DataFrame:
            if not records.is_reusing:
                return build_fn(records, *args)
            return records.prepared(build_and_materialize, *tables, args=args)

        return wrapper

    return decorator


Source = str | Records


def open_records(
    spark: SparkSession, source: Source, *, check_all: bool = False
) -> Records:
    """Return `Records` for `source`, either a folder of Parquet tables or an existing instance."""
    if isinstance(source, Records):
        return source
    return Records.from_folder(spark, str(source), check_all=check_all)
