"""Exact and approximate quantiles per series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)
from pyspark.sql.types import StructType

from loadcast.functions.values import quoted
from loadcast.operators.lookup import join_lookup
from loadcast.operators.running import running_sum, with_running_aggregates
from loadcast.operators.timeline import Timeline
from loadcast.session import checkpointed
from loadcast.settings import IN_MEMORY_QUANTILE_ROWS

# The sketch's rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 1_000

# Bins are logarithmic and about 0.4% wide, so fewer than 400,000 cover the full double range.
BINS_PER_LOG_UNIT = 256

_ROW_COUNT = "_rows"


class Quantile(NamedTuple):
    """The value below which ``fraction`` of a column's non-null values lie."""

    column: str
    fraction: float


QuantileEstimator = Callable[
    [DataFrame, Sequence[str], Mapping[str, Quantile]], DataFrame
]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Quantile],
    size_as: str | None = None,
) -> DataFrame:
    """Return one row per key with the ``wanted`` quantiles, using linear interpolation.

    Rows are counted per series first. Series within the in-memory limit are sorted in memory;
    larger ones use a distributed histogram. A quantile is null if all its input values are null.
    Rows with a null key are dropped. ``df`` is scanned more than once. ``size_as`` names an
    optional output column for the row count of each series.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in wanted.values()))
    values = df.selectExpr(
        *keys, *(f"double({quoted(c)}) AS {quoted(c)}" for c in columns)
    )
    values = values.dropna(subset=list(keys))

    row_counts = values.groupBy(*keys).agg(count("*").alias(_ROW_COUNT))
    exceeds_limit = col(_ROW_COUNT) > IN_MEMORY_QUANTILE_ROWS.of(df.sparkSession)
    large_series = checkpointed(row_counts.filter(exceeds_limit))
    if large_series.isEmpty():
        result = _in_memory_quantiles(values, keys, columns, wanted)
    elif not keys:
        result = _histogram_quantiles(values, large_series, keys, columns, wanted)
    else:
        joined = join_lookup(values, large_series, keys)
        is_large = isnotnull(_ROW_COUNT)
        result = _in_memory_quantiles(
            joined.filter(~is_large), keys, columns, wanted
        ).unionByName(
            _histogram_quantiles(
                joined.filter(is_large), large_series, keys, columns, wanted
            )
        )
    return _rename_or_drop_row_count(result, size_as)


def clustered_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Quantile],
    size_as: str | None = None,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for a table that is clustered by ``keys``.

    A series stored as one contiguous run of rows is aggregated map-side, without a shuffle. Only
    large or fragmented series fall back to the general path. ``keys`` must not be empty.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in wanted.values()))
    values = df.selectExpr(
        *keys, *(f"double({quoted(c)}) AS {quoted(c)}" for c in columns)
    )
    values = values.dropna(subset=list(keys))
    max_rows = IN_MEMORY_QUANTILE_ROWS.of(df.sparkSession)

    quantile_specs = [
        (columns.index(column), fraction) for column, fraction in wanted.values()
    ]
    agg_schema = StructType.fromDDL(f"{_ROW_COUNT} BIGINT, _found ARRAY<DOUBLE>")
    schema = StructType([*values.select(*keys).schema, *agg_schema])
    run_stats = values.mapInArrow(
        _make_run_quantile_reducer(list(keys), quantile_specs, max_rows), schema
    )
    series_stats = checkpointed(
        run_stats.groupBy(*keys).agg(
            F.sum(_ROW_COUNT).alias(_ROW_COUNT),
            when(count("*") == 1, first("_found")).alias("_found"),
        )
    )

    quantile_cols = (
        col("_found")[index].alias(name) for index, name in enumerate(wanted)
    )
    result = series_stats.filter(isnotnull("_found")).select(
        *keys, _ROW_COUNT, *quantile_cols
    )
    pending = series_stats.filter(isnull("_found")).drop("_found")
    large_series = pending.filter(col(_ROW_COUNT) > max_rows)
    fragmented = pending.filter(col(_ROW_COUNT) <= max_rows)
    if not fragmented.isEmpty():
        subset = join_lookup(values, fragmented, keys, "left_semi")
        result = result.unionByName(_in_memory_quantiles(subset, keys, columns, wanted))
    if not large_series.isEmpty():
        subset = join_lookup(values, large_series, keys, "left_semi")
        result = result.unionByName(
            _histogram_quantiles(subset, large_series, keys, columns, wanted)
        )
    return _rename_or_drop_row_count(result, size_as)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Quantile],
    size_as: str | None = None,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass with one mergeable sketch per column."""
    fractions = sorted({quantile.fraction for quantile in wanted.values()})
    estimates = (
        percentile_approx(column, fractions, SKETCH_ACCURACY)[fractions.index(q)].alias(
            name
        )
        for name, (column, q) in wanted.items()
    )
    return _rename_or_drop_row_count(
        df.groupBy(*keys).agg(count("*").alias(_ROW_COUNT), *estimates), size_as
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column over the whole table."""
    row = exact_quantiles(
        df, (), {name: Quantile(name, 0.5) for name in columns}
    ).first()
    return row.asDict()


def _rename_or_drop_row_count(df: DataFrame, size_as: str | None) -> DataFrame:
    return df.withColumnRenamed(_ROW_COUNT, size_as) if size_as else df.drop(_ROW_COUNT)


def _interpolation_sql(lower: str, upper: str, position: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _make_run_quantile_reducer(
    keys: list[str], quantile_specs: list[tuple[int, float]], max_rows: int
) -> Callable:
    """Build a ``mapInArrow`` function that emits a row count and quantiles per run of equal keys.

    ``quantile_specs`` holds (value column index, fraction) pairs. Runs longer than ``max_rows``
    are only counted.
    """
    column_indices, fractions = map(np.array, zip(*quantile_specs))

    def split_batches_by_key(batches):
        for batch in filter(len, batches):
            key_batch, columns = batch.select(keys), batch.columns[len(keys) :]
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            valid_mask = np.stack([np.asarray(column.is_valid()) for column in columns])
            key_changed = reduce(
                pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in key_batch.columns)
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield key_batch.slice(start, 1), values[:, start:end], valid_mask[
                    :, start:end
                ].sum(axis=1)

    def compute_quantiles(
        chunks: list[np.ndarray], valid_counts: np.ndarray
    ) -> list[float | None]:
        # Nulls are converted to NaN, so they sort after the non-null values.
        sorted_values = np.sort(np.concatenate(chunks, axis=1))
        position = (valid_counts[column_indices] - 1) * fractions
        lower, upper = (
            sorted_values[column_indices, round_fn(position).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        with np.errstate(invalid="ignore", over="ignore"):
            interpolated = lower + (upper - lower) * (position - np.floor(position))
        return np.where(valid_counts[column_indices] > 0, interpolated, None).tolist()

    def reduce_batches(batches):
        for key_row, run in groupby(split_batches_by_key(batches), itemgetter(0)):
            chunks, row_count, valid_counts = [], 0, 0
            for _, values, chunk_valid_counts in run:
                row_count = row_count + values.shape[1]
                valid_counts = valid_counts + chunk_valid_counts
                chunks = [*chunks, values] if row_count <= max_rows else []
            quantiles = pa.array(
                [compute_quantiles(chunks, valid_counts) if chunks else None],
                pa.list_(pa.float64()),
            )
            yield key_row.append_column(
                _ROW_COUNT, pa.array([row_count])
            ).append_column("_found", quantiles)

    return reduce_batches


def _in_memory_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    columns: list[str],
    wanted: Mapping[str, Quantile],
) -> DataFrame:
    def build_quantile_sql(column: str, fraction: float) -> str:
        position = f"((size({column}) - 1) * {fraction}D)"
        lower, upper = (
            f"get({column}, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return _interpolation_sql(lower, upper, position)

    sorted_arrays = (
        expr(f"sort_array(collect_list({quoted(c)})) AS {quoted(c)}") for c in columns
    )
    quantile_exprs = (
        f"{build_quantile_sql(quoted(c), q)} AS {quoted(name)}"
        for name, (c, q) in wanted.items()
    )
    grouped = values.groupBy(*keys).agg(count("*").alias(_ROW_COUNT), *sorted_arrays)
    return grouped.selectExpr(*keys, _ROW_COUNT, *quantile_exprs)


def _histogram_quantiles(
    values: DataFrame,
    row_counts: DataFrame,
    keys: Sequence[str],
    columns: list[str],
    wanted: Mapping[str, Quantile],
) -> DataFrame:
    """Build a histogram, then rank only the values in bins that contain a requested quantile rank.

    Both passes aggregate map-side, so the raw rows are never shuffled.
    """
    fractions = sorted({float(quantile.fraction) for quantile in wanted.values()})
    value = col("_value")
    bin_keys = (*keys, "_column", "_bin")
    unpivot_expr = posexplode(array(*map(quoted, columns))).alias("_column", "_value")
    signed_log = signum(value) * log1p(F.abs(value))
    binned = (
        values.select(*keys, unpivot_expr)
        .filter(value.isNotNull())
        .withColumn("_bin", (signed_log * BINS_PER_LOG_UNIT).cast("int"))
    )
    candidates = join_lookup(
        binned, _find_quantile_bins(binned, keys, fractions), bin_keys, "inner"
    )
    value_counts = checkpointed(
        candidates.groupBy(candidates.columns).agg(count("*").alias("_count"))
    )
    cumulative_count = running_sum(col("_count"))
    ranked = with_running_aggregates(
        value_counts, Timeline(bin_keys, "_value"), {"_up_to": cumulative_count}
    )

    bounding_values = (
        ranked.withColumn("_below", col("_below") + col("_up_to") - col("_count"))
        .withColumn("_fraction", explode(lit(fractions)))
        .filter(_contains_quantile_rank(col("_fraction")))
    )
    quantile_sql = _interpolation_sql(
        "min(_value)", "max(_value)", "max((_total - 1) * _fraction)"
    )
    quantiles = bounding_values.groupBy(*keys, "_column", "_fraction").agg(
        expr(quantile_sql).alias("_found")
    )
    quantile_exprs = (
        expr(
            f"max(if(_column = {columns.index(column)} AND _fraction = {q}D, _found, NULL))"
        )
        for column, q in wanted.values()
    )
    by_series = quantiles.unionByName(row_counts, allowMissingColumns=True).groupBy(
        *keys
    )
    return by_series.agg(F.max(_ROW_COUNT), *quantile_exprs).toDF(
        *keys, _ROW_COUNT, *wanted
    )


def _find_quantile_bins(
    binned: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the bins containing a quantile rank, with their rank offset and the total count."""
    column_window = Window.partitionBy(*keys, "_column")
    bins = binned.groupBy(*keys, "_column", "_bin").agg(count("*").alias("_count"))
    bins_with_offsets = bins.withColumns(
        {
            "_below": F.sum("_count").over(column_window.orderBy("_bin"))
            - col("_count"),
            "_total": F.sum("_count").over(column_window),
        }
    )
    return bins_with_offsets.filter(
        reduce(or_, map(_contains_quantile_rank, fractions))
    ).drop("_count")


def _contains_quantile_rank(fraction: Column | float) -> Column:
    """Check whether ``[_below, _below + _count)`` contains a quantile's floor or ceiling rank."""
    position = (col("_total") - 1) * fraction
    rank_offset = col("_below")
    return (rank_offset <= ceil(position)) & (
        rank_offset + col("_count") > floor(position)
    )
