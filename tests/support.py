"""Shared test helpers."""

import gzip
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tercet.sources.schemas import TABLES

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write lists of tuples as named input tables of three files each and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                create_arrow_table(rows[part::3], TABLES[name]),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


def run_sql(statement, data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(statement)


def collect_tuples(df):
    """Collect the rows of a DataFrame as plain tuples."""
    return [tuple(row) for row in df.collect()]


def _non_float_key(row):
    return repr([None if isinstance(value, float) else value for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_non_float_key)
    expected = sorted(expected, key=_non_float_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, statement, data_dir):
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for the statement."""
    expected = run_sql(statement, data_dir)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), f"{df.dtypes} != {types}"
    assert_same_rows(collect_tuples(df), expected.fetchall())


def name_of(value):
    """Return a short test ID: a query function's name, or an empty string for its SQL."""
    return getattr(value, "__name__", "")


def read_part_files(output_dir):
    """Return the text of each part file under a directory, sorted by path."""
    paths = sorted(Path(output_dir).rglob("part-*"))
    contents = [(path.suffix, path.read_bytes()) for path in paths]
    return [
        (gzip.decompress(data) if suffix == ".gz" else data).decode()
        for suffix, data in contents
    ]


def read_output_lines(output_dir, header=None):
    """Return all output lines in file order, checking and dropping each file's header if given."""
    lines = []
    for text in read_part_files(output_dir):
        file_lines = text.splitlines()
        if header is not None:
            assert file_lines.pop(0) == header
        lines += file_lines
    return lines


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
