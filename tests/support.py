"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.sources.tables import SCHEMAS

Rows = DataFrame | pd.DataFrame | pa.Table | list[dict]


def add_file(input_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to an input table. Omitted columns are written as null."""
    table_dir = input_dir / f"{table}.parquet"
    temp_path = input_dir / f"{table}.draft"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(sql: str, input_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def records(result: Rows) -> list[dict]:
    """Collect all rows as a list of dictionaries."""
    if isinstance(result, list):
        return result
    if isinstance(result, pd.DataFrame):
        return pa.Table.from_pandas(result, preserve_index=False).to_pylist()
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order.

    Floats are compared with a relative and absolute tolerance of 1e-8.
    """
    actual_rows = records(actual)
    expected_rows = records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        mismatches = {
            n: (got[n], wanted[n]) for n in got if not _close(got[n], wanted[n])
        }
        assert not mismatches, f"{mismatches} in {got}"


def submit_concurrently(
    tasks: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run a fixture's small jobs concurrently, since Spark planning dominates their runtime."""
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(task) for name, task in tasks.items()}
    pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def _sort_key(row: dict) -> tuple:
    exact_keys = [
        str(v)
        for v in row.values()
        if v is not None and not isinstance(v, (float, list))
    ]
    float_keys = [
        (v is None, v or 0.0) for v in row.values() if v is None or isinstance(v, float)
    ]
    return exact_keys, float_keys


def _close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            _close(got[name], wanted[name]) for name in got
        )
    return got == wanted
