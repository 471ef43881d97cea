"""Fit a linear trend to each series, as ``intercept + slope * days since its first point``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    date_from_unix_date,
    min_by,
    pandas_udf,
    regr_slope,
    size,
    unix_date,
    when,
)

from pricesieve.functions.fitting import least_absolute_line
from pricesieve.functions.prices import root_mean_square
from pricesieve.operators.forecasting import MIN_POINTS, collect_points

# Results below this fraction of the largest close are floating-point noise and are reported as 0.
_RELATIVE_TOLERANCE = 1e-7


def fit_least_squares(split_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each instrument's train closes and report its train and test RMSE."""
    is_train = (col("split") == "train") & col("y").isNotNull()
    train_y = when(is_train, col("y"))
    day = unix_date("ds")
    series_window = Window.partitionBy("figi")
    fitted = split_df.withColumns(
        {
            "slope": regr_slope(train_y, day).over(series_window),
            "mean_y": avg(train_y).over(series_window),
            "mean_day": avg(when(is_train, day)).over(series_window),
        }
    )
    prediction = col("mean_y") + col("slope") * (day - col("mean_day"))
    trends = fitted.groupBy("figi").agg(
        count(train_y).alias("n_train"),
        F.min(when(is_train, col("ds"))).alias("first_ds"),
        min_by(prediction, when(is_train, day)).alias("intercept"),
        F.max("slope").alias("slope"),
        root_mean_square(train_y - prediction).alias("train_rmse"),
        root_mean_square(when(col("split") == "test", col("y")) - prediction).alias(
            "test_rmse"
        ),
        F.max(F.abs(train_y)).alias("largest"),
    )

    def zero_if_negligible(name: str) -> Column:
        return (
            when(F.abs(name) < _RELATIVE_TOLERANCE * col("largest"), 0.0)
            .otherwise(col(name))
            .alias(name)
        )

    result_columns = map(
        zero_if_negligible, ("intercept", "slope", "train_rmse", "test_rmse")
    )
    return trends.where(col("n_train") >= MIN_POINTS).select(
        "figi", "n_train", "first_ds", *result_columns
    )


def fit_least_absolute_deviations(history: DataFrame) -> DataFrame:
    """Fit the line that minimizes mean absolute error to each instrument's closes."""

    @pandas_udf("intercept double, slope double, mean_abs_error double")
    def fit_lines(days: pd.Series, closes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(least_absolute_line, days, closes),
            columns=["intercept", "slope", "mean_abs_error"],
        )

    series = collect_points(history).where(size("points") >= MIN_POINTS)
    return series.withColumn("line", fit_lines("points.day", "points.y")).select(
        "figi",
        size("points").cast("bigint").alias("n_points"),
        date_from_unix_date(array_min("points.day")).alias("first_dt"),
        "line.*",
    )
