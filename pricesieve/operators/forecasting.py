"""Fit one trend and seasonality model per series in parallel, and predict with Spark expressions.

Each model is stored as one row: its training point count and date range, its ``ModelSettings``, the fields of
``fitting.Model`` and, if a prediction interval is requested, the fields of ``bands.Band``.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expm1,
    greatest,
    hypot,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    unix_date,
    when,
    zip_with,
)

from pricesieve.functions.bands import Band, calibrate_bands
from pricesieve.functions.fitting import (
    WEEKLY,
    YEARLY,
    Model,
    ModelSettings,
    Season,
    fit_trend_and_season,
)
from pricesieve.functions.literals import sequence_up_to

# Fitting a linear trend requires at least two points.
MIN_POINTS = 2

_CURVE_SCHEMA = (
    "intercept double, slope double, bend_days array<int>, bend_sizes array<double>, split_days array<int>, "
    "season array<double>, week_season array<double>, train_rmse double"
)
_BAND_SCHEMA = "relative boolean, band double, start_band double, daily_band double"
MODEL_SCHEMA = (
    "figi string, n_train bigint, first_ds date, last_ds date, has_yearly boolean, "
    f"settings struct<flexibility: double, yearly: boolean, weekly: boolean>, {_CURVE_SCHEMA}, {_BAND_SCHEMA}"
)

# In log space. Keeps the prediction interval finite at any horizon.
_MAX_BAND_WIDTH = 50.0
# Large enough that many series in a batch have the same length and can be fitted together.
_SERIES_PER_SOLVE = 4096


def collect_points(
    rows: DataFrame, condition: Column | None = None, **extra_aggregates: Column
) -> DataFrame:
    """Return ``figi, points``: the non-null closes matching ``condition``, sorted by date, or an empty array if none.

    There is at most one point per date, so the date range bounds the array size. Filtering inside the
    aggregate keeps every instrument, and lets Spark reuse the shuffle for other consumers of ``rows``.
    ``extra_aggregates`` are named aggregates computed over all of an instrument's rows.
    """
    is_included = col("y").isNotNull() & (lit(True) if condition is None else condition)
    point = when(is_included, struct(unix_date("ds").alias("day"), "y"))
    aggregates = {"points": sort_array(collect_list(point)), **extra_aggregates}
    return rows.groupBy("figi").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def fit_models(
    series: DataFrame,
    settings: ModelSettings,
    flexibility: Column | None = None,
    *,
    with_band: bool = False,
) -> DataFrame:
    """Replace each row's ``points`` with a fitted model, whose parameters are null if there are too few points.

    A non-null ``flexibility`` overrides ``settings.flexibility`` for that row. ``with_band`` costs several extra fits.
    """
    fields = [*Model._fields, *(Band._fields if with_band else ())]

    @pandas_udf(f"{_CURVE_SCHEMA}, {_BAND_SCHEMA}" if with_band else _CURVE_SCHEMA)
    def fit_udf(
        days: pd.Series, closes: pd.Series, flexibilities: pd.Series
    ) -> pd.DataFrame:
        results = dict.fromkeys(days.index, (None,) * len(fields))
        for batch in map(
            list, batched(days.index[days.map(len) >= MIN_POINTS], _SERIES_PER_SOLVE)
        ):
            batch_settings = [
                settings._replace(flexibility=value) for value in flexibilities[batch]
            ]
            models = fit_trend_and_season(days[batch], closes[batch], batch_settings)
            bands = (
                calibrate_bands(days[batch], closes[batch], models, batch_settings)
                if with_band
                else [()] * len(batch)
            )
            results.update(
                (index, model + band)
                for index, model, band in zip(batch, models, bands)
            )
        return pd.DataFrame(list(results.values()), columns=fields)

    effective_flexibility = coalesce(lit(flexibility), lit(settings.flexibility)).cast(
        "double"
    )
    effective_settings = settings._replace(flexibility=effective_flexibility)._asdict()
    fitted = series.withColumns(
        {
            "n_train": size("points").cast("bigint"),
            "first_ds": date_from_unix_date(array_min("points.day")),
            "last_ds": date_from_unix_date(array_max("points.day")),
            "settings": struct(
                *(lit(value).alias(name) for name, value in effective_settings.items())
            ),
            # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and run it twice.
            "model": fit_udf.asNondeterministic()(
                "points.day", "points.y", effective_flexibility
            ),
        }
    )
    has_yearly = coalesce(array_size("model.season") > 0, lit(False))
    return fitted.select("*", has_yearly.alias("has_yearly"), "model.*").drop(
        "points", "model"
    )


def is_fitted() -> Column:
    """Return whether a model row had enough points to be fitted."""
    return col("n_train") >= MIN_POINTS


def _trend(ds: Column) -> Column:
    elapsed_days = datediff(ds, "first_ds")
    changepoint_terms = zip_with(
        "bend_days",
        "bend_sizes",
        lambda day, delta: greatest(elapsed_days - day, lit(0)) * delta,
    )
    return aggregate(
        changepoint_terms,
        col("intercept") + col("slope") * elapsed_days,
        lambda acc, term: acc + term,
    )


def _seasonal(ds: Column, season: Season, weights: Column) -> Column:
    angle = pmod(unix_date(ds), lit(season.days)) * (2 * math.pi / season.days)
    fourier_sum = sum(
        weights[index] * sin(angle * (index + 1))
        + weights[season.harmonics + index] * cos(angle * (index + 1))
        for index in range(season.harmonics)
    )
    return when(array_size(weights) > 0, fourier_sum).otherwise(0.0)


def _prediction_interval(ds: Column) -> dict[str, Column]:
    horizon_days = datediff(ds, "last_ds")
    yhat = col("yhat")
    width = when(
        horizon_days > 0, hypot("start_band", col("daily_band") * sqrt(horizon_days))
    ).otherwise(col("band"))

    def compute_bound(sign: int) -> Column:
        relative_offset = F.abs(yhat) * expm1(sign * least(width, lit(_MAX_BAND_WIDTH)))
        return yhat + when(col("relative"), relative_offset).otherwise(sign * width)

    return {"yhat_lower": compute_bound(-1), "yhat_upper": compute_bound(1)}


def add_predictions(rows: DataFrame, ds: Column | str = "ds") -> DataFrame:
    """Add ``trend, yearly, weekly`` and their sum ``yhat``, evaluated at ``ds``, to rows that hold a fitted model.

    Also add ``yhat_lower, yhat_upper`` if the models include a prediction interval.
    """
    ds = col(ds) if isinstance(ds, str) else ds
    components = {
        "trend": _trend(ds),
        "yearly": _seasonal(ds, YEARLY, col("season")),
        "weekly": _seasonal(ds, WEEKLY, col("week_season")),
    }
    predictions = rows.withColumns(components).withColumn(
        "yhat", col("trend") + col("yearly") + col("weekly")
    )
    return (
        predictions.withColumns(_prediction_interval(ds))
        if "band" in rows.columns
        else predictions
    )


def get_forecast_columns(settings: ModelSettings) -> list[str]:
    """Return the model output columns of a published forecast. ``weekly`` is included only if enabled."""
    return [
        "yhat",
        "trend",
        "yearly",
        *(["weekly"] if settings.weekly else []),
        "yhat_lower",
        "yhat_upper",
    ]


def predict(rows: DataFrame, models: DataFrame, ds: str = "ds") -> DataFrame:
    """Evaluate each row's model on its date. Rows without a fitted model are dropped."""
    return add_predictions(rows.join(models.where(is_fitted()), "figi"), ds)


def days_ahead(
    rows: DataFrame, horizon_days: int, settings: ModelSettings
) -> DataFrame:
    """Fit a model to each full series and forecast the ``horizon_days`` after its last row, whose close may be null."""
    series = collect_points(rows, last_row=F.max("ds")).where(
        size("points") >= MIN_POINTS
    )
    future_rows = fit_models(series, settings, with_band=True).withColumn(
        "days_ahead", explode(sequence_up_to(horizon_days))
    )
    return add_predictions(
        future_rows.withColumn(
            "ds", date_add("last_row", col("days_ahead").cast("int"))
        )
    )


def coefficients() -> Column:
    """Flatten a model to one array: intercept, slope, band, then length-prefixed changepoint and seasonality arrays."""
    scalars = array(
        "intercept", "slope", *(col(name).cast("double") for name in Band._fields)
    )
    arrays = (
        col(name).cast("array<double>")
        for name in ("bend_days", "bend_sizes", "season", "week_season")
    )
    length_prefixed = (
        array_prepend(values, size(values).cast("double")) for values in arrays
    )
    return when(is_fitted(), concat(scalars, *length_prefixed))


def compute_expected_growth(
    rows: DataFrame,
    target_date: date,
    traded_since: date,
    min_closes: int,
    settings: ModelSettings,
) -> DataFrame:
    """Fit a model to each full series and return its forecast for ``target_date`` and the ratio to the last close.

    A series is fitted only if it has at least ``min_closes`` closes, and the last one is positive and dated
    on or after ``traded_since``.
    """
    last_point = try_element_at("points", lit(-1))
    is_active = (last_point["y"] > 0) & (
        last_point["day"] >= unix_date(lit(traded_since))
    )
    series = collect_points(rows).where(
        is_active & (size("points") >= max(min_closes, MIN_POINTS))
    )
    forecasts = add_predictions(
        fit_models(series.withColumn("last_closed", last_point["y"]), settings),
        lit(target_date),
    )
    growth = col("yhat") / col("last_closed")
    return forecasts.select(
        "figi", "last_ds", "last_closed", "yhat", growth.alias("expected_incr")
    )


def extract_changepoints(models: DataFrame) -> DataFrame:
    """Return each changepoint's date, trend value, and slope before and after, excluding those that model a stock split."""
    changepoints = models.where(is_fitted()).select(
        "*", posexplode("bend_days").alias("index", "day")
    )
    changepoints = changepoints.where(
        ~arrays_overlap("split_days", array("day", col("day") + 1))
    )
    ds = date_add("first_ds", "day")
    slope_before = aggregate(
        F.slice("bend_sizes", 1, col("index")),
        col("slope"),
        lambda acc, delta: acc + delta,
    )
    return changepoints.withColumn("slope_before", slope_before).select(
        "figi",
        ds.alias("ds"),
        _trend(ds).alias("trend"),
        "slope_before",
        (col("slope_before") + col("bend_sizes")[col("index")]).alias("slope_after"),
    )
