"""Test helpers for comparing results, running reference SQL and injecting crashes."""

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillgate.sources import store

SOURCE_TABLES = (
    "clubs",
    "tenant_rules",
    "api_replies",
    "raw_visits",
    "visit_patches",
    "total_visits",
    "total_clients",
    "bills",
    "bill_lines",
    "payments",
    "products",
    "refunds",
)

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample(name: str) -> Path:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    result = connection.sql(sql)
    dtypes = [str(dtype).lower() for dtype in result.types]
    return (
        [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ],
        result.fetchall(),
    )


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                left != left and right != right
            )
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that the DataFrame matches the query's schema and rows, and return the row count."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected_rows)
    return len(expected_rows)


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark generates new file names on every write."""
    return set(directory.rglob("part-*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job process."""


_planned_crashes: dict[str, str | None] = {}


@contextmanager
def stopped_at(store: Path, table: str, lose: str | None = None) -> Iterator[None]:
    """Inject a crash just before a load writes to ``table`` and expect the enclosed job to fail.

    If ``lose`` is set, partitions matching that glob are truncated first, simulating a crash
    in the middle of a partition overwrite.
    """
    path = f"{store}/{table}.parquet"
    _planned_crashes[path] = lose
    with pytest.raises(Exception, match="stopped on purpose"):
        yield
    del _planned_crashes[path]


def with_crash_injection(overwrite_partitions: Callable) -> Callable:
    def write_or_crash(df: DataFrame, path: str, *args) -> None:
        if path not in _planned_crashes:
            return overwrite_partitions(df, path, *args)
        partition_glob = _planned_crashes[path]
        for partition in Path(path).glob(partition_glob) if partition_glob else []:
            df.drop("month", "load").limit(0).write.mode("overwrite").parquet(
                str(partition)
            )
        raise SimulatedCrash("stopped on purpose")

    return write_or_crash
