"""Test helpers for building small tables and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.readers import table_path
from footfall.sources.schemas import TABLE_SCHEMAS


def get_data_folder(scale: str) -> str:
    """Return the sample dataset folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    """Write rows to a single Parquet file without using Spark."""
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in a folder, in filename order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in a folder and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if os.path.exists(path := table_path(folder, name)):
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal, ignoring order and float rounding at the ninth decimal place."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query."""
    columns, rows = run_sql(folder, sql)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_operators(df: DataFrame) -> Counter[str]:
    """Count a collected query's physical operators by name, excluding those in cached subplans."""
    counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        counts[name := node.nodeName().split()[0]] += 1
        children = node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        nodes += [node.plan()] if name.endswith("QueryStage") else []
    return counts


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of an already collected query."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def collect_concurrently(
    spark: SparkSession,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    folder: str,
    jobs_per_loss: float = math.inf,
) -> dict[str, Future]:
    """Collect queries concurrently and return their futures, keyed by query name.

    Simulate the loss of all shuffle output each time ``jobs_per_loss`` Spark jobs have started.
    """
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, folder).collect(), query)
            for name, query in queries.items()
        }
        n_jobs_at_last_loss = scheduler.numTotalJobs()
        while wait(futures.values(), timeout=0.05).not_done:
            if (
                n_jobs := scheduler.numTotalJobs()
            ) >= n_jobs_at_last_loss + jobs_per_loss:
                simulate_shuffle_loss(spark)
                n_jobs_at_last_loss = n_jobs
    return futures


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Notify a local session's scheduler that the worker holding all shuffle files was lost."""
    sc = spark.sparkContext._jsc.sc()
    host = sc.env().blockManager().blockManagerId().host()
    sc.dagScheduler().workerRemoved("worker", host, "lost for a test")


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    normalized_rows = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def get_sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(normalized_rows, key=get_sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (Row, tuple, list))
        else value
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right
