"""Test helpers for writing small input tables and comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from importlib import import_module
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tramita.jobs import JOBS
from tramita.session import build_session
from tramita.sources.schemas import SCHEMAS


def start_spark(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a time zone with a DST gap, which must not affect any result."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "6g",
            # Test tables are tiny, so favor fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def append_rows(data_dir: Path | str, table: str, rows: list[dict], without=()) -> None:
    """Append a file to an input table, dropping ``without`` columns. Omitted fields are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table.drop_columns(list(without)),
        table_dir / f"part-{uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL from its sibling ``sql`` module, or None if it has none."""
    package = JOBS[job].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job.upper(), None)


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables and return its rows."""
    return _execute_sql(data_dir, query)[1]


def _execute_sql(data_dir: str, query: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        cursor = conn.execute(query)
        columns = [column[0] for column in cursor.description]
        return columns, [dict(zip(columns, row)) for row in cursor.fetchall()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_nulls_first(tuple(row) for row in selected_df.collect())


def _sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert columns and rows match the query, including duplicates, within float tolerance."""
    columns, rows = _execute_sql(data_dir, query)
    assert result_df.columns == columns
    actual = to_sorted_tuples(result_df)
    expected = _sort_nulls_first(map(_structs_to_tuples, rows))
    if len(actual) != len(expected) or not all(map(_rows_match, actual, expected)):
        actual_counts = Counter(map(repr, actual))
        expected_counts = Counter(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows against {len(expected)}\n"
            f"only in Spark: {list(actual_counts - expected_counts)[:3]}\nonly in SQL: {list(expected_counts - actual_counts)[:3]}"
        )


def _structs_to_tuples(value):
    """Recursively convert DuckDB structs (dicts) to tuples to match Spark's representation."""
    if isinstance(value, dict):
        return tuple(map(_structs_to_tuples, value.values()))
    return list(map(_structs_to_tuples, value)) if isinstance(value, list) else value


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows scanned. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
