"""Jobs built on small linear models: validation, backtests, sensitivities and forecasts."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    trunc,
    when,
)

from loadcast.functions import calendar, times
from loadcast.functions.metrics import RegressionMetrics
from loadcast.functions.weather import degree_days
from loadcast.models import least_squares
from loadcast.models.examples import (
    LAG_FEATURES,
    TARGET,
    lag_examples,
    with_scenario_features,
    with_time_of_day,
)
from loadcast.models.least_squares import PREDICTION_COL, TRAIN_COUNT_COL, LinearFit
from loadcast.models.splits import FOLDS, consecutive_fold, is_train, with_time_split
from loadcast.operators import windows
from loadcast.operators.grid import resample_half_hourly
from loadcast.operators.lookup import join_lookup
from loadcast.operators.running import with_row_numbers
from loadcast.operators.selection import last_rows
from loadcast.operators.timeline import READINGS, Timeline
from loadcast.session import checkpointed
from loadcast.sources.tables import Tables

ACCURACY = RegressionMetrics(TARGET, PREDICTION_COL)

MIN_SERIES_EXAMPLES = 48
MIN_BACKTEST_EXAMPLES = 100
MIN_HDD_SPREAD = 1e-6

WEATHER_FEATURES = ("hour_sin", "hour_cos", "is_weekend", "hdd", "cdd")

# Day-ahead model lags in half-hour slots: 30 minutes, 24 hours and 24.5 hours.
DAY_AHEAD_LAGS = {"previous": 1, "yesterday": 48, "before_yesterday": 49}


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the lag model on five consecutive folds; report the mean and stddev of MAE."""
    timeline = Timeline((), "ts", ("reading_id",))
    numbered = with_row_numbers(
        _load_lag_examples(spark, data_dir), timeline, "row_no", total="rows"
    )
    examples = numbered.filter(col("rows") >= FOLDS).select(
        consecutive_fold(col("row_no"), col("rows")).alias("fold"),
        TARGET,
        *LAG_FEATURES,
    )
    predictions = least_squares.predict_from_other_groups(
        checkpointed(examples), "fold", LAG_FEATURES, TARGET, learns_from=operator.ne
    )
    fold_metrics = predictions.groupBy("fold").agg(
        count("*").alias("example_count"), ACCURACY.mae
    )
    cv_metrics = fold_metrics.agg(
        collect_list(struct("*")).alias("folds"),
        avg("mae").alias("cv_mae"),
        stddev_pop("mae").alias("cv_std"),
    )
    return cv_metrics.select(inline("folds"), "cv_mae", "cv_std")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly expanding-window backtest and compare the model with the naive forecast."""
    month = trunc(col("ts").cast("date"), "month")
    examples = _load_lag_examples(spark, data_dir).withColumn("test_month", month)
    predictions = least_squares.predict_from_other_groups(
        examples, "test_month", LAG_FEATURES, TARGET, learns_from=operator.gt
    )
    eligible = predictions.filter(col(TRAIN_COUNT_COL) >= MIN_BACKTEST_EXAMPLES)
    return eligible.groupBy("test_month", TRAIN_COUNT_COL).agg(
        count("*").alias("test_count"),
        ACCURACY.mae,
        ACCURACY.rmse,
        RegressionMetrics(TARGET, "target_lag_1h").mae.alias("naive_mae"),
    )


def per_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag model on the first 80% of each series and evaluate it on the rest."""
    examples = checkpointed(
        with_time_split(_load_lag_examples(spark, data_dir), READINGS)
    )
    predictions = least_squares.predict_per_key(
        examples, examples.filter(is_train()), READINGS.keys, LAG_FEATURES, TARGET
    )
    by_split = predictions.filter(
        col(TRAIN_COUNT_COL) >= MIN_SERIES_EXAMPLES
    ).withColumns(
        {
            "fitted": when(is_train(), col(PREDICTION_COL)),
            "forecast": when(~is_train(), col(PREDICTION_COL)),
        }
    )
    return by_split.groupBy("series_id", TRAIN_COUNT_COL).agg(
        count("forecast").alias("test_count"),
        RegressionMetrics(TARGET, "fitted").rmse.alias("train_rmse"),
        RegressionMetrics(TARGET, "forecast").mae.alias("test_mae"),
    )


def heating_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' demand per heating degree and base load by regressing daily means."""
    tables = Tables(spark, data_dir)
    day = col("ts").cast("date").alias("day")
    daily_hdd = (
        _load_temperatures(tables)
        .groupBy("city_id", day)
        .agg(avg(degree_days(col("temperature_c"))["hdd"]).alias("hdd"))
    )
    readings = _load_city_demand(tables).withColumn("day", day)
    daily_demand = readings.groupBy("series_id", "city_id", "day").agg(
        avg("nd").alias("nd")
    )
    joined = join_lookup(
        daily_demand, daily_hdd, ["city_id", "day"], "inner", skewed_like=readings
    )
    hdd_varies = F.max("hdd") - F.min("hdd") > MIN_HDD_SPREAD
    return joined.groupBy("series_id").agg(
        count("*").alias("day_count"),
        when(hdd_varies, regr_slope("nd", "hdd")).alias("mw_per_degree"),
        when(hdd_varies, regr_intercept("nd", "hdd")).alias("base_load"),
    )


def weather_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for what-if scenarios using a model fitted on time-aligned weather."""
    tables = Tables(spark, data_dir)

    # Readings with the same city and timestamp share features, so a count-weighted fit on their
    # mean is equivalent to fitting the individual rows.
    mean_demand = (
        _load_city_demand(tables)
        .groupBy("city_id", "ts")
        .agg(avg("nd").alias(TARGET), count("*").alias("readings"))
    )
    joined = mean_demand.join(_load_temperatures(tables), ["city_id", "ts"])
    examples = with_time_of_day(joined).withColumns(
        {
            "is_weekend": calendar.weekend_flag(col("ts")),
            **degree_days(col("temperature_c")),
        }
    )
    model = least_squares.fit_least_squares(
        checkpointed(examples), WEATHER_FEATURES, TARGET, weight="readings"
    )
    prediction = model.predict() if model else lit(None).cast("double")
    scenarios = with_scenario_features(tables.stored("scenarios"))
    return scenarios.select("scenario_id", "scenario", prediction.alias(PREDICTION_COL))


def recursive_day_ahead(
    spark: SparkSession, data_dir: str, steps: int = 48
) -> DataFrame:
    """Forecast each series ``steps`` half hours ahead, feeding each prediction back as a lag."""
    readings = Tables(spark, data_dir).timed_readings("nd").dropna(subset="nd")
    max_lag = max(DAY_AHEAD_LAGS.values())

    timeline = Timeline(("series_id",), "slot_start")
    lag_features = {
        name: windows.lag("nd", offset) for name, offset in DAY_AHEAD_LAGS.items()
    }
    grid = checkpointed(
        resample_half_hourly(readings, READINGS, "nd").select(*timeline.columns, "nd")
    )
    lagged = checkpointed(windows.with_row_features(grid, timeline, lag_features))
    persistence_model = LinearFit({"previous": 1.0}, 0.0)
    model = (
        least_squares.fit_least_squares(lagged, list(DAY_AHEAD_LAGS), "nd")
        or persistence_model
    )

    def append_forecast(values: Column, _: Column) -> Column:
        forecast = model.predict(lambda name: element_at(values, -DAY_AHEAD_LAGS[name]))
        return concat(values, array(forecast))

    recent_history = (
        last_rows(grid, timeline, max_lag)
        .groupBy("series_id")
        .agg(
            F.max("slot_start").alias("last_slot"),
            sort_array(collect_list(struct("slot_start", "nd")))["nd"].alias("recent"),
        )
    )
    extended_series = aggregate(sequence(lit(1), lit(steps)), "recent", append_forecast)
    forecasts = recent_history.filter(size("recent") == max_lag).select(
        "series_id",
        "last_slot",
        posexplode(F.slice(extended_series, max_lag + 1, steps)),
    )
    step = col("pos") + 1
    ts = times.shift_timestamp(col("last_slot"), step * times.PERIOD_MINUTES, "MINUTE")
    return forecasts.select(
        "series_id",
        step.alias("step"),
        ts.alias("forecast_ts"),
        col("col").alias(PREDICTION_COL),
    )


def _load_lag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(lag_examples(Tables(spark, data_dir).timed_readings("nd")))


def _load_city_demand(tables: Tables) -> DataFrame:
    return tables.timed_readings("city_id", "nd").dropna(subset=["city_id", "nd"])


def _load_temperatures(tables: Tables) -> DataFrame:
    obs_df = tables.rows("weather_obs", "city_id", "ts", "temperature_c")
    return obs_df.dropna(subset="temperature_c")
