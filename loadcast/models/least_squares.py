"""Unregularised least squares with an intercept, fitted on a whole table or per group.

Spark aggregates the rows into means and covariances, and NumPy solves only that small system.
Unlike an iterative solver, this is exact for constant or collinear features, and one aggregation
can be reused for any number of series, folds or months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    pandas_udf,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from loadcast.models import normal_equations
from loadcast.models.moments import Moments, measure, measure_groups, pooled
from loadcast.operators.lookup import join_lookup
from loadcast.session import small_table

# Pickle the solver by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(normal_equations)

PREDICTION_COL = "predicted_demand"
TRAIN_COUNT_COL = "train_count"


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with one weight per feature and an intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def solve(cls, moments: Moments, features: Sequence[str], label: str) -> LinearFit:
        """Compute the least squares fit from precomputed ``moments``."""
        selected = moments.select([*features, label])
        solutions = normal_equations.solve(
            selected.means[None], selected.covariances[None]
        )
        *weights, intercept = solutions[0].tolist()
        return cls(dict(zip(features, weights)), intercept)

    def predict(self, get_column: Callable[[str], Column] = col) -> Column:
        """Return the prediction column, which is null if any feature is null."""
        terms = (get_column(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> LinearFit | None:
    """Fit one model on rows with no missing label or features; return ``None`` if none qualify."""
    moments = measure(df, [*features, label], weight)
    return moments and LinearFit.solve(moments, features, label)


def predict_per_key(
    df: DataFrame,
    training: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
) -> DataFrame:
    """Fit one model per key on ``training`` and score ``df``, dropping keys with no model."""
    columns = [*features, label]
    num_cols = len(columns)

    @pandas_udf("array<double>")
    def solve_coefficients(means: pd.Series, covariances: pd.Series) -> pd.Series:
        matrices = np.stack(covariances.to_numpy()).reshape(-1, num_cols, num_cols)
        return pd.Series(
            list(normal_equations.solve(np.stack(means.to_numpy()), matrices))
        )

    covariances = (covar_pop(*sorted((a, b))) for a in columns for b in columns)
    solution = solve_coefficients(array(*map(avg, columns)), array(*covariances))
    solutions = (
        training.dropna(subset=columns)
        .groupBy(*keys)
        .agg(count("*").alias(TRAIN_COUNT_COL), solution.alias("_solution"))
    )
    coef_cols = (
        col("_solution")[i].alias(n) for i, n in enumerate(_coefficient_names(features))
    )
    coefficients = solutions.select(*keys, TRAIN_COUNT_COL, *coef_cols)
    return _with_prediction(join_lookup(df, coefficients, keys, "inner"), features)


def predict_from_other_groups(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    learns_from: Callable[[Any, Any], bool],
) -> DataFrame:
    """Score each group with a model trained on the groups where ``learns_from(group, other)``.

    Intended for low-cardinality groups, such as folds or months, whose count doesn't grow with the
    number of rows. Groups with no training data are dropped.
    """
    moments = measure_groups(df, group_col, [*features, label])
    coef_rows = []
    for group in moments:
        if train_moments := pooled(
            moments[other] for other in moments if learns_from(group, other)
        ):
            fit = LinearFit.solve(train_moments, features, label)
            coef_rows.append(
                (group, train_moments.count, *fit.weights.values(), fit.intercept)
            )

    schema = StructType(
        [
            df.schema[group_col],
            StructField(TRAIN_COUNT_COL, LongType()),
            *(StructField(name, DoubleType()) for name in _coefficient_names(features)),
        ]
    )
    coefficients = broadcast(small_table(df.sparkSession, coef_rows, schema))
    return _with_prediction(df.join(coefficients, group_col), features)


def _coefficient_names(features: Sequence[str]) -> list[str]:
    return [*(f"_weight_{name}" for name in features), "_intercept"]


def _with_prediction(df: DataFrame, features: Sequence[str]) -> DataFrame:
    *weights, intercept = coef_names = _coefficient_names(features)
    terms = (col(feature) * col(weight) for feature, weight in zip(features, weights))
    return df.withColumn(PREDICTION_COL, sum(terms, col(intercept))).drop(*coef_names)
