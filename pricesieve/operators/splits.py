"""Train/test splits and prediction dates for each time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from pricesieve.operators.history import position, full_series_window


def split_history(
    history: DataFrame, split_date: date | None = None, test_share: float | None = None
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and each row's zero-based ``position`` in its series.

    The test rows are those after ``split_date`` if it is given. Otherwise they are the latest
    ``test_share`` of each instrument's rows, rounded down.
    """
    numbered = history.withColumn("position", position())
    if split_date is not None:
        is_train = col("dt") <= lit(split_date)
    elif test_share is not None and 0 <= test_share <= 1:
        row_count = count("*").over(full_series_window())
        is_train = col("position") < row_count - floor(row_count * float(test_share))
    else:
        raise ValueError("give a split date, or a test share from 0 to 1")
    return numbered.withColumn("split", when(is_train, "train").otherwise("test"))


def to_model_columns(history: DataFrame) -> DataFrame:
    """Rename columns to the forecaster's input schema: ``ds`` for the date and ``y`` for the close."""
    return history.withColumnsRenamed({"dt": "ds", "closed": "y"})


def with_calendar_dates(split_df: DataFrame) -> DataFrame:
    """Add ``forecast_ds``: ``ds`` for train rows, and the last train date plus n days for the n-th test row."""
    is_train = col("split") == "train"
    last_train = F.max(when(is_train, struct("ds", "position"))).over(
        Window.partitionBy("figi")
    )
    days_ahead = (col("position") - col("last_train.position")).cast("int")
    forecast_ds = when(is_train, col("ds")).otherwise(
        date_add("last_train.ds", days_ahead)
    )
    return (
        split_df.withColumn("last_train", last_train)
        .withColumn("forecast_ds", forecast_ds)
        .drop("last_train")
    )


def build_prediction_dates(
    split_df: DataFrame, horizon_days: int | None = None
) -> DataFrame:
    """Return ``figi, ds, is_future, position`` for the train dates and the next ``horizon_days`` calendar days.

    The horizon defaults to one day per test row.
    """
    is_train = col("split") == "train"
    series_window = Window.partitionBy("figi")
    horizon = (
        count_if(~is_train).over(series_window)
        if horizon_days is None
        else lit(max(horizon_days, 0))
    )
    is_last_train = col("position") == count_if(is_train).over(series_window) - 1
    train_df = split_df.withColumn(
        "horizon", when(is_last_train, horizon).otherwise(0).cast("int")
    ).where(is_train)
    days_ahead = col("ahead")
    return train_df.withColumn("ahead", explode(sequence(lit(0), "horizon"))).select(
        "figi",
        date_add("ds", days_ahead).alias("ds"),
        (days_ahead > 0).alias("is_future"),
        (col("position") + days_ahead).alias("position"),
    )
