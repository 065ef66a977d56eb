"""Shared helpers for null handling, binary flags and SQL formatting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of ``columns`` is null."""
    return reduce(or_, map(isnull, columns))


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of columns with any of the given SQL types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in types]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    float_cols = columns_of_type(df, "double", "float")
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
