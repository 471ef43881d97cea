"""Jobs that split each stock's history, fit a trend and seasonality model, and evaluate the forecasts.

``ds`` is the date, ``y`` the actual close and ``yhat`` the predicted close. For a trial run, pass a single stock's
``figi``, or set ``entries`` to use the first N entries of the stock list. By default all stocks are included.

``flexibility`` controls how much the trend can change. ``yearly`` seasonality requires two years of data, and
``weekly`` seasonality, if enabled, requires two weeks. Stock splits are modeled as level shifts and do not affect
the trend.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, signum, when

from pricesieve.functions.fitting import FLEXIBILITY, ModelSettings
from pricesieve.operators.closes import build_daily_closes
from pricesieve.operators.evaluation import (
    backtest,
    cross_validate,
    compute_errors_by_horizon,
    compute_holdout_errors,
    tune_flexibility,
    tuned_models,
)
from pricesieve.operators.forecasting import (
    coefficients,
    days_ahead,
    add_predictions,
    compute_expected_growth,
    fit_models,
    get_forecast_columns,
    collect_points,
    is_fitted,
    predict,
    extract_changepoints,
)
from pricesieve.operators.history import position
from pricesieve.operators.screens import rank_all
from pricesieve.operators.splits import (
    build_prediction_dates,
    to_model_columns,
    split_history,
    with_calendar_dates,
)
from pricesieve.operators.trends import fit_least_absolute_deviations, fit_least_squares
from pricesieve.periods import Period
from pricesieve.plans.defaults import ANALYSIS_DAY, FOUR_YEARS, TEST_SHARE
from pricesieve.plans.loaders import (
    load_closes,
    load_history,
    load_market,
    load_split,
    get_trained_models,
)
from pricesieve.scratch import resolve_output_dir
from pricesieve.sinks.parquet import replace_table
from pricesieve.stores.models import ModelStore

QUARTER_ENDS = (
    date(2020, 10, 31),
    date(2021, 1, 31),
    date(2021, 4, 30),
    date(2021, 7, 31),
)
TUNING_LEVELS = (0.001, 0.01, 0.1, 0.5)


def _load_model_input(
    spark: SparkSession, data_dir: str, period: Period, *filters: object
) -> DataFrame:
    _, closes = load_closes(spark, data_dir, period, *filters)
    return to_model_columns(closes)


def split_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: date | None = date(2021, 9, 30),
    test_share: float | None = None,
    period: Period = FOUR_YEARS,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Split all stocks into train rows (on or before ``split_date``) and test rows, each numbered from 0.

    ``test_share`` applies only if ``split_date`` is None.
    """
    history = load_history(spark, data_dir, period, "stock", figi, entries)
    split_df = split_history(history, split_date, test_share)
    return split_df.select(
        "figi", "dt", "closed", "split", position("split").alias("position")
    )


def split_by_share(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Hold out the latest ``test_share`` of each stock's rows and return the split in the model input schema."""
    return load_split(spark, data_dir, period, test_share, figi, entries).select(
        "figi", "ds", "y", "split", "position"
    )


def future_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    horizon_days: int | None = None,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Build the prediction dates: each stock's training dates followed by ``horizon_days`` calendar days.

    The horizon defaults to the stock's number of test rows.
    """
    return build_prediction_dates(
        load_split(spark, data_dir, period, test_share, figi, entries), horizon_days
    )


def linear_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Fit a least-squares line to each stock's training closes as a forecast baseline."""
    return fit_least_squares(
        load_split(spark, data_dir, period, test_share, figi, entries)
    )


def robust_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Fit a least absolute deviations line per instrument, which is robust to price outliers.

    Includes both funds and stocks unless ``kind`` is set. ``entries`` requires ``kind`` to identify the list to limit.
    """
    if entries is not None and kind is None:
        raise ValueError("entries needs the kind of list to take them from")
    return fit_least_absolute_deviations(
        _load_model_input(spark, data_dir, period, kind, figi, entries)
    )


def forecast_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit a model to each stock's training closes and save the models to ``<output>/models``.

    A stock with fewer than two training closes gets the status ``too_short`` and does not fail the job.
    """
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    models = get_trained_models(
        spark, output, period, test_share, settings, figi, entries
    ).fit(split_df)
    return models.select(
        "figi",
        when(is_fitted(), "ok").otherwise("too_short").alias("status"),
        "n_train",
        "first_ds",
        "last_ds",
        "has_yearly",
        "train_rmse",
        coefficients().alias("coefficients"),
    )


def forecast_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    horizon_days: int | None = None,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the ``future_frame`` dates from the saved models, with trend, seasonality and an 80% prediction interval.

    Models are fitted only if they are missing from ``<output>/models``. Models fitted with different settings
    are rejected, since they may have been trained on the test rows.
    """
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    models = get_trained_models(
        spark, output, period, test_share, settings, figi, entries
    ).read_or_fit(split_df)
    predictions = predict(build_prediction_dates(split_df, horizon_days), models)
    return predictions.select(
        "figi", "ds", "is_future", *get_forecast_columns(settings)
    )


def forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = 30,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit each stock on all its closes and write forecasts for the days after its last row to ``<output>/forecasts``.

    Each row has the forecast, its trend and seasonal components, and an 80% prediction interval that widens with
    ``days_ahead``. The interval is calibrated on the errors the stock's model would have made from earlier dates.
    """
    settings = ModelSettings(flexibility, yearly, weekly)
    future = days_ahead(
        _load_model_input(spark, data_dir, period, "stock", figi, entries),
        horizon_days,
        settings,
    )
    forecast = future.select(
        "figi", "ds", "days_ahead", *get_forecast_columns(settings)
    )
    return replace_table(forecast, f"{resolve_output_dir(spark, output)}/forecasts")


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Align actual closes with the ``forecast_predict`` values by row position, for plotting.

    In the test set, forecasts advance by calendar day and closes by trading day, so both dates are returned.
    """
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    models = get_trained_models(
        spark, output, period, test_share, settings, figi, entries
    ).read_or_fit(split_df)
    aligned_df = predict(
        with_calendar_dates(split_df), models, "forecast_ds"
    ).withColumnRenamed("ds", "actual_ds")
    return aligned_df.select(
        "figi", "position", "split", "actual_ds", "y", "forecast_ds", "yhat"
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each stock's predicted and actual closes by date to ``<output>/backtest``."""
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    results = backtest(split_df, ModelSettings(flexibility, yearly, weekly)).select(
        "figi", "ds", "split", "y", "yhat"
    )
    return replace_table(results, f"{resolve_output_dir(spark, output)}/backtest")


def forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Compute each stock's holdout errors and flag whether the forecast beats the naive last-close baseline."""
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    return compute_holdout_errors(
        backtest(split_df, ModelSettings(flexibility, yearly, weekly))
    )


def forecast_horizon_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Compute the forecast error and prediction interval coverage for each week of the horizon."""
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    return compute_errors_by_horizon(
        backtest(split_df, settings, with_band=True, test_only=True)
    )


def forecast_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = QUARTER_ENDS,
    horizon_days: int = 90,
    min_train: int = 60,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Refit at each cutoff and score the following days, so the evaluation does not depend on a single split."""
    input_df = _load_model_input(spark, data_dir, period, "stock", figi, entries)
    return cross_validate(
        input_df,
        cutoffs,
        horizon_days,
        min_train,
        ModelSettings(flexibility, yearly, weekly),
    )


def forecast_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[float] = TUNING_LEVELS,
    valid_share: float = 0.2,
    min_train: int = 60,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Tune each stock's trend flexibility, validating on its latest training closes. Test rows are not used."""
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    return tune_flexibility(
        split_df,
        levels,
        valid_share,
        min_train,
        ModelSettings(yearly=yearly, weekly=weekly),
    )


def forecast_tuned(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[float] = TUNING_LEVELS,
    valid_share: float = 0.2,
    min_train: int = 60,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare each stock's backtest at its tuned flexibility ``level`` with that of the default model.

    The models are refitted on all training closes and saved with their settings to ``<output>/tuned_models``.
    A stock with too little history to tune has a null level and keeps the default flexibility.
    """
    split = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(yearly=yearly, weekly=weekly)
    models = tuned_models(
        split,
        tune_flexibility(split, levels, valid_share, min_train, settings),
        levels,
        settings,
    )
    saved_models = replace_table(
        models, f"{resolve_output_dir(spark, output)}/tuned_models"
    )
    baseline_df = backtest(split, settings).select(
        "figi", "ds", "split", "y", col("yhat").alias("default_yhat")
    )
    return predict(baseline_df, saved_models).select(
        "figi", "ds", "split", "y", "level", "yhat", "default_yhat"
    )


def forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = ANALYSIS_DAY,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Refit only the stocks whose closes changed, update ``<output>/current_models`` and predict the next day.

    If no models exist yet, they are first fitted on the candles loaded before ``new_since``.
    """
    catalog, candles = load_market(spark, data_dir, "stock")
    store = ModelStore(spark, resolve_output_dir(spark, output))
    settings = ModelSettings(flexibility, yearly, weekly)
    if not store.table.is_built():
        initial_candles = candles.where(Period(end=new_since).holds("loaded_at"))
        store.refresh(
            to_model_columns(build_daily_closes(catalog, initial_candles, period)),
            settings,
        )
    actions = store.refresh(
        to_model_columns(build_daily_closes(catalog, candles, period)), settings
    )
    return add_predictions(
        store.table.read().join(actions, "figi"), date_add("last_ds", 1)
    ).select(
        "figi",
        "action",
        col("n_train").alias("n_points"),
        "last_ds",
        "train_rmse",
        col("yhat").alias("next_yhat"),
    )


def forecast_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    target: date = date(2021, 12, 1),
    traded_since: date = date(2021, 10, 25),
    min_closes: int = 60,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Rank actively traded stocks within each currency by their forecast growth up to ``target``."""
    catalog, closes = load_closes(spark, data_dir, period, "stock", figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    growth_df = compute_expected_growth(
        to_model_columns(closes), target, traded_since, min_closes, settings
    )
    ranked_df = rank_all(
        growth_df.join(catalog.select("figi", "currency"), "figi"),
        ["currency"],
        "expected_incr",
    )
    return ranked_df.select(
        "figi", "currency", "last_ds", "last_closed", "yhat", "expected_incr", "rank"
    )


def trend_changepoints(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Return each stock's trend changepoints, with the daily slope before and after each one.

    The model is fitted on all closes in the period. ``reverses`` is true where the slope changes sign.
    """
    series = collect_points(
        _load_model_input(spark, data_dir, period, "stock", figi, entries)
    )
    changepoints = extract_changepoints(
        fit_models(series, ModelSettings(flexibility, yearly, weekly))
    )
    return changepoints.withColumn(
        "reverses", signum("slope_before") * signum("slope_after") < 0
    )
