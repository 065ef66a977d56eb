"""Aggregate expressions for prediction statistics and regression metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def all_equal(value: Column) -> Column:
    """Return whether all values in a group are equal.

    Compares min and max because a variance merged from partial aggregates may not be exactly 0.
    """
    return F.min(value) == F.max(value)


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return when((count(value) > 1) & all_equal(value), 0.0).otherwise(
        stddev_samp(value)
    )


@dataclass(frozen=True)
class RegressionMetrics:
    """Regression metrics aggregated over rows where both actual and predicted are non-null."""

    actual: str
    predicted: str

    @property
    def _error(self) -> Column:
        return col(self.predicted) - col(self.actual)

    @property
    def pair_count(self) -> Column:
        """Number of rows where both values are non-null."""
        return count(self._error).alias("pair_count")

    @property
    def bias(self) -> Column:
        """Mean signed error (predicted - actual)."""
        return avg(self._error).alias("bias")

    @property
    def mae(self) -> Column:
        """Mean absolute error."""
        return avg(F.abs(self._error)).alias("mae")

    @property
    def rmse(self) -> Column:
        """Root mean squared error."""
        return sqrt(avg(self._error * self._error)).alias("rmse")

    @property
    def r2(self) -> Column:
        """Coefficient of determination, or null for fewer than two pairs.

        If the actuals are constant, the score is 1 for perfect predictions and 0 otherwise.
        """
        actual = when(col(self.predicted).isNotNull(), col(self.actual))
        mse = avg(self._error * self._error)
        score = when(all_equal(actual), (mse == 0).cast("double")).otherwise(
            1 - try_divide(mse, var_pop(actual))
        )
        return when(count(actual) > 1, score).alias("r2")
