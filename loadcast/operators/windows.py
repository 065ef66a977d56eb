"""Row-based lags and rolling statistics.

Each feature declares its lookback, so any combination of features is computed in one shuffle and
one sort, with long series split into overlapping blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_samp, try_divide, zeroifnull

from loadcast.operators.blocks import BLOCK_COL, OVERLAP_COL, TASK_COL, BlockPartitioner
from loadcast.operators.timeline import Timeline

# Spark recomputes a sliding frame for every row, so large frames are summed from smaller chunks.
CHUNK_ROWS = 12

WindowExpression = Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class RowFeature:
    """A window expression that reads the current row and at most ``lookback`` preceding rows.

    ``helpers`` are intermediate window columns the expression needs. Features share them by name.
    """

    lookback: int
    over: WindowExpression
    helpers: Mapping[str, WindowExpression] = field(default_factory=dict)


@dataclass(frozen=True)
class RollingFrame:
    """A rolling window of ``rows`` rows over ``column``, whose aggregates ignore nulls.

    The frame ends at the current row, or at the previous row if ``current`` is false.
    """

    column: str
    rows: int
    current: bool = True

    def count(self) -> RowFeature:
        """Return the rolling count of non-null values."""
        count_col = f"_seen_{self.column}"

        def cumulative_count(window_spec: WindowSpec) -> Column:
            return F.count(self.column).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            )

        def over(window_spec: WindowSpec) -> Column:
            count_before_frame = F.lag(count_col, self._oldest + 1, 0).over(window_spec)
            return (
                F.lag(count_col, self._newest, 0).over(window_spec) - count_before_frame
            )

        return RowFeature(self._oldest, over, {count_col: cumulative_count})

    def mean(self) -> RowFeature:
        """Return the rolling mean.

        The sum uses no subtraction, so an outlier causes no rounding error after leaving the frame.
        """
        end = self._oldest + 1
        offsets = range(self._newest, end, CHUNK_ROWS)
        chunk_sizes = {offset: min(CHUNK_ROWS, end - offset) for offset in offsets}
        sum_cols = {size: f"_sum_{size}_{self.column}" for size in chunk_sizes.values()}
        count = self.count()

        def chunk_sum(size: int, window_spec: WindowSpec) -> Column:
            return zeroifnull(
                F.sum(self.column).over(window_spec.rowsBetween(1 - size, 0))
            )

        def over(window_spec: WindowSpec) -> Column:
            sums = (
                F.lag(sum_cols[size], offset, 0).over(window_spec)
                for offset, size in chunk_sizes.items()
            )
            return try_divide(sum(sums), count.over(window_spec))

        helpers = {name: partial(chunk_sum, size) for size, name in sum_cols.items()}
        return RowFeature(self._oldest, over, {**helpers, **count.helpers})

    def std(self) -> RowFeature:
        """Return the rolling sample standard deviation."""
        bounds = (-self._oldest, -self._newest)
        return RowFeature(
            self._oldest,
            lambda window_spec: stddev_samp(self.column).over(
                window_spec.rowsBetween(*bounds)
            ),
        )

    @property
    def _newest(self) -> int:
        return 0 if self.current else 1

    @property
    def _oldest(self) -> int:
        return self._newest + self.rows - 1


def lag(column: str, offset: int) -> RowFeature:
    """Return ``column`` lagged by ``offset`` rows."""
    return RowFeature(
        offset, lambda window_spec: F.lag(column, offset).over(window_spec)
    )


def lag_difference(column: str, offset: int = 1) -> RowFeature:
    """Return the current value minus the value ``offset`` rows earlier."""
    return RowFeature(
        offset,
        lambda window_spec: col(column) - F.lag(column, offset).over(window_spec),
    )


def anomaly_score(column: str, lookback: int) -> RowFeature:
    """Return the z-score against the preceding ``lookback`` rows; null if they have no variance."""
    history = RollingFrame(column, lookback, current=False)
    mean, stddev = history.mean(), history.std()

    def over(window_spec: WindowSpec) -> Column:
        return try_divide(
            col(column) - mean.over(window_spec), stddev.over(window_spec)
        )

    return RowFeature(lookback, over, mean.helpers)


def required_lookback(features: Mapping[str, RowFeature]) -> int:
    """Return the number of preceding rows needed to compute ``features``."""
    return max((feature.lookback for feature in features.values()), default=0)


def with_row_features(
    df: DataFrame,
    timeline: Timeline,
    features: Mapping[str, RowFeature],
    *,
    blocks: BlockPartitioner | None = None,
) -> DataFrame:
    """Add a column for each feature in ``features``.

    ``blocks`` may be planned on a cheaper DataFrame whose rows all appear in ``df``, such as the
    left side of a join.
    """
    blocks = blocks or BlockPartitioner.plan(df, timeline, required_lookback(features))
    window_spec = Window.partitionBy(*blocks.partition).orderBy(*timeline.order)
    helpers = {
        name: over for f in features.values() for name, over in f.helpers.items()
    }
    return (
        blocks.spread(df)
        .withColumns({name: over(window_spec) for name, over in helpers.items()})
        .withColumns(
            {name: feature.over(window_spec) for name, feature in features.items()}
        )
        .filter(~col(OVERLAP_COL))
        .drop(BLOCK_COL, OVERLAP_COL, TASK_COL, *helpers)
    )
