"""Evaluate forecasts on held-out closes.

Each series is collected into a single row once. Every trial is sliced from that row and carries its own
held-out points, so additional cutoffs or settings add model fits but no shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_from_unix_date,
    datediff,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    size,
    struct,
    unix_date,
    when,
)

from pricesieve.functions.fitting import ModelSettings
from pricesieve.functions.prices import root_mean_square
from pricesieve.operators.forecasting import (
    MIN_POINTS,
    add_predictions,
    fit_models,
    collect_points,
    predict,
)


def _predict_holdout(models: DataFrame) -> DataFrame:
    """Return one row per model and ``held_out`` point, with the actual ``y`` and the predicted ``yhat``."""
    return add_predictions(
        models.select("*", inline("held_out")).drop("held_out"),
        date_from_unix_date("day"),
    )


def backtest(
    split: DataFrame,
    settings: ModelSettings,
    *,
    with_band: bool = False,
    test_only: bool = False,
) -> DataFrame:
    """Fit a model to each instrument's training rows and add its predictions to every row of the train/test split.

    With ``test_only``, return only the test rows. They are collected with their series, so the split is computed once.
    """
    is_train = col("split") == "train"
    row_struct = struct(*split.drop("figi").columns)
    extra_aggregates = (
        {"tested": collect_list(when(~is_train, row_struct))} if test_only else {}
    )
    series = collect_points(split, is_train, **extra_aggregates).where(
        size("points") >= MIN_POINTS
    )
    models = fit_models(
        series.withColumn("last_y", element_at("points.y", -1)),
        settings,
        with_band=with_band,
    )
    return (
        add_predictions(models.select("*", inline("tested")).drop("tested"))
        if test_only
        else predict(split, models)
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per instrument on positive test closes, with the last training close as a naive baseline."""
    abs_error = F.abs(col("yhat") - col("y"))
    test_rows = predictions.where((col("split") == "test") & (col("y") > 0))
    metrics = test_rows.groupBy("figi").agg(
        count("*").alias("n_test"),
        avg(abs_error).alias("mae"),
        # RMSE >= MAE in exact arithmetic; clamp so that floating-point rounding cannot violate this.
        greatest(root_mean_square(abs_error), avg(abs_error)).alias("rmse"),
        avg(abs_error / col("y")).alias("mape"),
        avg(F.abs(col("last_y") - col("y"))).alias("naive_mae"),
    )
    return metrics.withColumn("beats_naive", col("mae") < col("naive_mae"))


def compute_errors_by_horizon(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per forecast horizon in weeks, over the positive test closes of all instruments.

    Relative errors are aggregated as approximate medians, since a single bad price would dominate a mean.
    """

    def median_relative_error(prediction_column: str) -> Column:
        return percentile_approx(F.abs(col(prediction_column) / col("y") - 1), 0.5)

    is_within_band = col("y").between(col("yhat_lower"), col("yhat_upper"))
    test_rows = predictions.where((col("split") == "test") & (col("y") > 0))
    return test_rows.groupBy(
        ceil(datediff("ds", "last_ds") / 7).alias("weeks_ahead")
    ).agg(
        count("*").alias("n_closes"),
        median_relative_error("yhat").alias("median_error"),
        median_relative_error("last_y").alias("naive_median_error"),
        avg(is_within_band.cast("int")).alias("band_coverage"),
    )


def cross_validate(
    rows: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int,
    min_train: int,
    settings: ModelSettings,
) -> DataFrame:
    """Compute MAPE per instrument and cutoff on the positive closes in the ``horizon_days`` after the cutoff."""

    def is_test_point(point: Column) -> Column:
        return (point["day"] - unix_date("cutoff")).between(1, horizon_days) & (
            point["y"] > 0
        )

    folds = (
        collect_points(rows)
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .withColumn("held_out", F.filter("points", is_test_point))
        .withColumn(
            "points",
            F.filter("points", lambda point: point["day"] <= unix_date("cutoff")),
        )
        .where((size("points") >= max(min_train, MIN_POINTS)) & (size("held_out") > 0))
        .withColumn("last_y", element_at("points.y", -1))
    )
    return (
        _predict_holdout(fit_models(folds, settings))
        .groupBy("figi", "cutoff", "n_train")
        .agg(
            count("*").alias("n_test"),
            avg(F.abs(col("yhat") - col("y")) / col("y")).alias("mape"),
            avg(F.abs(col("last_y") - col("y")) / col("y")).alias("naive_mape"),
        )
    )


def tune_flexibility(
    split: DataFrame,
    levels: Sequence[float],
    validation_fraction: float,
    min_train: int,
    settings: ModelSettings,
) -> DataFrame:
    """Compute fit and validation RMSE per instrument and 1-based ``level``, validating on the latest training closes.

    ``chosen`` flags the level with the lowest validation RMSE. Ties go to the least flexible level.
    """
    n_valid = floor(size("points") * validation_fraction).cast("int")
    trials = (
        collect_points(split, col("split") == "train")
        .withColumns({"n_valid": n_valid, "n_fit": size("points") - n_valid})
        .where((size("points") >= min_train) & (col("n_fit") >= MIN_POINTS))
        .select(
            "figi",
            F.slice("points", 1, col("n_fit")).alias("points"),
            F.slice("points", col("n_fit") + 1, col("n_valid")).alias("held_out"),
            posexplode(_sorted_flexibility_levels(levels)).alias(
                "index", "flexibility"
            ),
        )
    )
    scores = (
        _predict_holdout(fit_models(trials, settings, col("flexibility")))
        .groupBy("figi", (col("index") + 1).cast("bigint").alias("level"))
        .agg(
            F.max("n_train").alias("n_fit"),
            count("*").alias("n_valid"),
            F.max("train_rmse").alias("fit_rmse"),
            root_mean_square(col("yhat") - col("y")).alias("valid_rmse"),
        )
    )
    rank_window = Window.partitionBy("figi").orderBy("valid_rmse", "level")
    return scores.withColumn("chosen", row_number().over(rank_window) == 1)


def tuned_models(
    split: DataFrame,
    trials: DataFrame,
    levels: Sequence[float],
    settings: ModelSettings,
) -> DataFrame:
    """Fit models to all training closes at the ``level`` chosen in ``trials``, falling back to the default flexibility."""
    series = collect_points(split, col("split") == "train").where(
        size("points") >= MIN_POINTS
    )
    series_with_level = series.join(
        trials.where("chosen").select("figi", "level"), "figi", "left"
    )
    return fit_models(
        series_with_level,
        settings,
        get(_sorted_flexibility_levels(levels), (col("level") - 1).cast("int")),
    )


def _sorted_flexibility_levels(levels: Sequence[float]) -> Column:
    return lit(sorted(map(float, levels))).cast("array<double>")
