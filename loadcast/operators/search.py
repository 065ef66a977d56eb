"""Binary search over a sorted list using native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit
from pyspark.sql.types import ArrayType, DataType

from loadcast.functions.times import JSON_TIMESTAMP_OPTIONS
from loadcast.functions.values import flag


@dataclass(frozen=True)
class SortedList:
    """Ascending values of any SQL type, stored as JSON strings to avoid Python type conversion."""

    items: Sequence[str]
    data_type: DataType

    def literal(self) -> Column:
        """Return the list as an array literal."""
        return self._array(self.items)

    def with_place(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the number of items less than or equal to ``value``.

        Each search step is a separate projection, which Spark compiles, and embeds only the items
        that the step can probe.
        """
        df = df.withColumns({"_sought": value, output_col: lit(0)})
        for bit in reversed(range(len(self.items).bit_length())):
            stride = 1 << bit
            probe = get(self._array(self.items[stride - 1 :: 2 * stride]), output_col)
            df = df.withColumn(
                output_col, col(output_col) * 2 + flag(probe <= col("_sought"))
            )
        return df.drop("_sought")

    def _array(self, items: Sequence[str]) -> Column:
        options = {**JSON_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
        return from_json(
            lit(f"[{','.join(items)}]"), ArrayType(self.data_type), options
        )
