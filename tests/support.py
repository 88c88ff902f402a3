"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratinglens.session import get_session
from ratinglens.sources.schemas import TableSchema

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def create_local_session() -> SparkSession:
    """Create a local SparkSession with an unusual UTC offset to expose time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return get_session("local[*]", settings)


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with auto-broadcast disabled, so joins run as they would on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


class ScratchTable(NamedTuple):
    """A scratch table's rows and the physical plan that wrote them."""

    plan: str
    rows: DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def parametrize_query(name: str) -> pytest.MarkDecorator:
    """Parametrize a test so that its ``result`` fixture holds the output of the named built-in query."""
    return pytest.mark.parametrize("query", [name])


def make_arrow_table(schema: str | TableSchema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL string or TableSchema. Short rows are padded with nulls."""
    columns = [
        column.split()
        for column in (schema if isinstance(schema, str) else schema.schema).split(", ")
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: str | TableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from a schema and rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path: Path, schema: str | TableSchema, rows: Iterable[Sequence]) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value)
            for value in row
            if not isinstance(value, float) and not hasattr(value, "timestamp")
        ]
        timestamps = [value.timestamp() for value in row if hasattr(value, "timestamp")]
        floats = [
            (math.isnan(value), 0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]
        return exact, timestamps, floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that a result has exactly the expected rows in any order, comparing floats to nine digits."""
    actual = collect_rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def run_sql(statement: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and any Arrow tables passed by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in tables.items():
            connection.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_row(statement: str, data_dir: str, **tables: pa.Table) -> tuple:
    """Run a SQL statement that must produce exactly one row and return that row."""
    (row,) = collect_rows(run_sql(statement, data_dir, **tables))
    return row


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that a result matches the column names, types and rows returned by a SQL statement."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(statement, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} is not {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"
    assert_rows(actual, collect_rows(expected))
