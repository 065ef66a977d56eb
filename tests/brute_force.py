"""Reference implementations in pandas and NumPy for jobs that have no SQL definition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

FEATURES = ["lag_1", "lag_24", "hour_sin", "hour_cos"]
HALF_HOUR = pd.Timedelta(minutes=30)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").drop_duplicates()


def with_time_of_day(df: pd.DataFrame, hour: pd.Series) -> pd.DataFrame:
    return df.assign(
        hour_sin=np.sin(hour * np.pi / 12), hour_cos=np.cos(hour * np.pi / 12)
    )


def lagged_readings(data_dir: str) -> pd.DataFrame:
    df = (
        table(data_dir, "demand_readings")
        .dropna(subset="ts")
        .sort_values(["ts", "reading_id"])
    )
    demand = df.groupby("series_id").nd
    lagged = df.assign(lag_1=demand.shift(1), lag_24=demand.shift(24))
    return with_time_of_day(lagged, df.ts.dt.hour)


def training_examples(data_dir: str) -> pd.DataFrame:
    return lagged_readings(data_dir).dropna(subset=["nd", *FEATURES])


def fit_least_squares(df: pd.DataFrame, features: Sequence = FEATURES) -> Callable:
    """Fit a minimum-norm least-squares model of ``nd`` and return its prediction function."""
    feature_means = df[features].mean()
    target_mean = df.nd.mean()
    weights = np.linalg.lstsq(
        df[features] - feature_means, df.nd - target_mean, rcond=1e-11
    )[0]
    return lambda inputs: (inputs[features] - feature_means) @ weights + target_mean


def mae(errors: pd.Series) -> float:
    return errors.abs().mean()


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def series_mean_error(data_dir: str, reading_ids: pd.Series | None = None) -> float:
    """Return the MAE of a per-series mean baseline, evaluated on ``reading_ids`` if given."""
    df = (
        table(data_dir, "demand_readings")
        .dropna(subset=["ts", "nd"])
        .set_index("reading_id")
    )
    errors = df.nd - df.groupby("series_id").nd.transform("mean")
    return mae(errors if reading_ids is None else errors[reading_ids])


def cross_validate_linear(data_dir: str) -> pd.DataFrame:
    df = training_examples(data_dir)
    folds = [df.loc[index] for index in np.array_split(df.index, 5)]
    fold_maes = [
        mae(fit_least_squares(df.drop(fold.index))(fold) - fold.nd) for fold in folds
    ]
    return pd.DataFrame(
        {
            "fold": range(1, 6),
            "example_count": [len(fold) for fold in folds],
            "mae": fold_maes,
            "cv_mae": np.mean(fold_maes),
            "cv_std": np.std(fold_maes),
        }
    )


def monthly_backtest(data_dir: str) -> pd.DataFrame:
    df, results = training_examples(data_dir), []
    for month, test in df.groupby(df.ts.dt.to_period("M")):
        train = df[df.ts < month.start_time]
        if len(train) >= 100:
            errors = fit_least_squares(train)(test) - test.nd
            metrics = (mae(errors), rmse(errors), mae(test.lag_1 - test.nd))
            results.append((month.start_time.date(), len(train), len(test), *metrics))
    columns = ["test_month", "train_count", "test_count", "mae", "rmse", "naive_mae"]
    return pd.DataFrame(results, columns=columns)


def per_series_models(data_dir: str) -> pd.DataFrame:
    results = []
    for series_id, df in training_examples(data_dir).groupby("series_id"):
        train_count = len(df) * 4 // 5
        if train_count >= 48:
            errors = fit_least_squares(df.iloc[:train_count])(df) - df.nd
            metrics = (rmse(errors.iloc[:train_count]), mae(errors.iloc[train_count:]))
            results.append((series_id, train_count, len(df) - train_count, *metrics))
    columns = ["series_id", "train_count", "test_count", "train_rmse", "test_mae"]
    return pd.DataFrame(results, columns=columns)


def weather_what_if(data_dir: str) -> pd.DataFrame:
    def with_features(df, hour, temperature):
        degree_days = {
            "hdd": (18 - temperature).clip(lower=0),
            "cdd": (temperature - 22).clip(lower=0),
        }
        return with_time_of_day(df, hour).assign(**degree_days)

    readings = table(data_dir, "demand_readings").dropna(subset="nd")
    weather = table(data_dir, "weather_obs").dropna(subset="temperature_c")
    joined = readings.merge(weather, on=["city_id", "ts"])
    joined = joined.assign(is_weekend=(joined.ts.dt.weekday > 4) * 1)
    predict = fit_least_squares(
        with_features(joined, joined.ts.dt.hour, joined.temperature_c),
        ["hour_sin", "hour_cos", "is_weekend", "hdd", "cdd"],
    )
    scenarios = table(data_dir, "scenarios")
    predicted = predict(
        with_features(scenarios, scenarios.hour_of_day, scenarios.temperature)
    )
    return scenarios[["scenario_id", "scenario"]].assign(predicted_demand=predicted)


def recursive_day_ahead(data_dir: str) -> pd.DataFrame:
    lags = [1, 48, 49]
    df = table(data_dir, "demand_readings").dropna(subset=["ts", "nd"]).set_index("ts")
    resampled = {
        key: nd.resample(HALF_HOUR).mean().ffill()
        for key, nd in df.groupby("series_id").nd
    }
    lagged = (
        pd.DataFrame({"nd": y} | {k: y.shift(k) for k in lags})
        for y in resampled.values()
    )
    predict = fit_least_squares(pd.concat(lagged, ignore_index=True).dropna(), lags)
    forecasts = []
    for series_id, series in resampled.items():
        history = list(series)
        for step in range(1, 49) if len(series) >= max(lags) else ():
            history.append(predict(pd.Series({lag: history[-lag] for lag in lags})))
            forecasts.append(
                (series_id, step, series.index[-1] + step * HALF_HOUR, history[-1])
            )
    return pd.DataFrame(
        forecasts, columns=["series_id", "step", "forecast_ts", "predicted_demand"]
    )


def score_with_saved_model(data_dir: str) -> pd.DataFrame:
    df = lagged_readings(data_dir)
    imputed = df.fillna(df[FEATURES].median())
    return _score_rows(imputed, fit_least_squares(training_examples(data_dir))).assign(
        model_version=2
    )


def stream_predictions(data_dir: str, predict: Callable | None = None) -> pd.DataFrame:
    complete_df = lagged_readings(data_dir).dropna(subset=FEATURES)
    return _score_rows(
        complete_df, predict or fit_least_squares(training_examples(data_dir))
    )


def _score_rows(df: pd.DataFrame, predict: Callable) -> pd.DataFrame:
    keys_df = df[["reading_id", "series_id", "ts"]]
    return keys_df.assign(target=df.nd, predicted_demand=predict(df))
