"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.operators import skew
from rollbook.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def add_file(folder: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Append a Parquet file to a table. Each row is a tuple of leading column values, or a dict."""
    schema = to_arrow_schema(SCHEMAS[table])
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables to `folder`, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def build_enrolment_tables(*person_ids: str) -> dict[str, list[tuple]]:
    """Build source tables with one active winter 2022/23 enrolment per person."""
    return {
        "student_acad_cred": [
            (str(i), person_id, "W22/23", "C") for i, person_id in enumerate(person_ids)
        ],
        "stc_statuses": [(str(i), 1, "N") for i in range(len(person_ids))],
    }


def sql_relation(folder: str, sql: str):
    """Return the DuckDB relation for a query over the tables in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sql_relation(folder, sql).fetchall()


def _normalise_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count normalised rows for comparisons that ignore order but preserve duplicates."""
    return Counter(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the column names, types and rows match the reference SQL result."""
    relation = sql_relation(folder, sql)
    assert result_df.columns == relation.columns
    for (name, actual), expected in zip(result_df.dtypes, map(str, relation.types)):
        assert expected.endswith("[]") or actual == _SPARK_TYPES[expected], name
    actual = to_multiset(result_df)
    expected = to_multiset(relation.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def brute_force_components(edges: Iterable[tuple], nodes: Iterable = ()) -> dict:
    """Map each node to its connected component by merging node sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def broadcasts_off(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that only code lookup tables are broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def paths_of_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    overrides = {"CODE_TABLE_BYTES": 0, "HOT_KEY_ROWS": 25, "PROBE_FRACTION": 1.0}
    with broadcasts_off(spark), patch.multiple(skew, **overrides):
        yield


@contextmanager
def stopping_at(
    owner, method: str, call: int, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a method and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def list_files(folder: Path) -> set[Path]:
    """List data and metadata files recursively. Spark never reuses a file name."""
    return {path for path in Path(folder).rglob("[!.]*") if path.is_file()}
