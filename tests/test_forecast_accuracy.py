"""Check that the model outperforms a linear baseline on held-out closes of the sample stocks."""

import numpy as np
import pandas as pd
import pytest

from pricesieve.functions.fitting import MAX_ERROR_OVER_LINE
from pricesieve.functions.jumps import sound_closes
from pricesieve.plans import forecasts, forecasts_sql, streams_sql
from tests.comparing import as_pandas, assert_results_equal, run_sql


def to_day_numbers(dates):
    return np.array(list(dates), dtype="datetime64[D]").astype(int) - 18_000


def predict_linear_baseline(train, rows):
    return np.polyval(
        np.polyfit(to_day_numbers(train.ds), train.y, 1), to_day_numbers(rows.ds)
    )


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def assert_no_worse_than_linear_baseline(model_rmse, train):
    max_ratio = 1 if sound_closes(train.y.to_numpy()).all() else MAX_ERROR_OVER_LINE
    assert (
        model_rmse
        <= max_ratio * rmse(predict_linear_baseline(train, train) - train.y)
        + 1e-9 * train.y.abs().max()
    )


@pytest.fixture(scope="module")
def stocks(spark, sample_dir):
    """Return each stock's non-null closes by date, with predictions from the model and a train-set linear fit."""
    backtest = (
        as_pandas(forecasts.forecast_backtest(spark, sample_dir))
        .dropna()
        .sort_values("ds")
    )
    return {
        figi: rows.assign(
            line=predict_linear_baseline(rows[rows.split == "train"], rows)
        )
        for figi, rows in backtest.groupby("figi")
    }


def test_held_out_error_is_below_linear_baseline(stocks):
    held_out = pd.concat(stocks).query("split == 'test' and y > 0")
    assert (held_out.yhat / held_out.y - 1).abs().median() < (
        held_out.line / held_out.y - 1
    ).abs().median()


def test_saved_models_report_train_rmse(spark, sample_dir, stocks):
    rmse_ratios = []
    for model in (
        forecasts.forecast_fit(spark, sample_dir).where("status = 'ok'").collect()
    ):
        train = stocks[model.figi].query("split == 'train'")
        assert (model.n_train, model.first_ds, model.last_ds) == (
            len(train),
            train.ds.min(),
            train.ds.max(),
        )
        assert model.train_rmse == pytest.approx(
            rmse(train.yhat - train.y), rel=1e-6, abs=1e-9
        )
        assert_no_worse_than_linear_baseline(model.train_rmse, train)
        if model.has_yearly and train.y.nunique() > 1:
            rmse_ratios.append(model.train_rmse / rmse(train.line - train.y))
    assert np.median(rmse_ratios) < 0.7


def test_band_covers_80_percent_of_train_closes(spark, sample_dir, stocks):
    predicted = as_pandas(forecasts.forecast_predict(spark, sample_dir))
    assert np.isfinite(predicted.select_dtypes(float)).all(axis=None)
    non_constant = pd.concat(
        rows for rows in stocks.values() if len(rows) > 40 and rows.y.nunique() > 1
    )
    with_bands = non_constant.query("split == 'train'").merge(
        predicted, on=["figi", "ds"]
    )
    assert with_bands.yhat_x.equals(with_bands.yhat_y)
    assert with_bands.y.between(
        with_bands.yhat_lower, with_bands.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.02)


def test_forecast_vs_actual_joins_on_position(spark, awkward_dir, tmp_path):
    chart_df = forecasts.forecast_vs_actual(spark, awkward_dir, output=str(tmp_path))
    predicted_df = forecasts.forecast_predict(spark, awkward_dir, output=str(tmp_path))
    dates_df = forecasts.future_frame(spark, awkward_dir)
    forecast_df = predicted_df.join(dates_df, ["figi", "ds"]).withColumnRenamed(
        "ds", "forecast_ds"
    )
    actual_df = forecasts.split_by_share(spark, awkward_dir).withColumnRenamed(
        "ds", "actual_ds"
    )
    assert_results_equal(
        chart_df,
        actual_df.join(forecast_df, ["figi", "position"]).select(chart_df.columns),
    )


def test_error_metrics_match_backtest(spark, sample_dir, stocks):
    metrics = {
        row.figi: row for row in forecasts.forecast_errors(spark, sample_dir).collect()
    }
    for figi, rows in stocks.items():
        test = rows.query("split == 'test' and y > 0")
        assert (figi in metrics) == (len(test) > 0)
        if figi in metrics:
            errors = (test.yhat - test.y).abs()
            naive_errors = (rows.y[rows.split == "train"].iloc[-1] - test.y).abs()
            expected = (
                len(test),
                errors.mean(),
                rmse(errors),
                (errors / test.y).mean(),
                naive_errors.mean(),
            )
            assert metrics[figi][1:-1] == pytest.approx(expected)
            assert metrics[figi].beats_naive == (
                metrics[figi].mae < metrics[figi].naive_mae
            )


def test_horizon_errors_match_backtest_and_band_coverage_is_calibrated(
    spark, sample_dir, stocks
):
    def with_weeks_ahead(rows):
        days = to_day_numbers(rows.ds)
        return rows.assign(
            weeks=np.ceil((days - days[rows.split == "train"].max()) / 7)
        )

    held_out = pd.concat(map(with_weeks_ahead, stocks.values())).query(
        "split == 'test' and y > 0"
    )
    errors = (held_out.yhat / held_out.y - 1).abs().groupby(held_out.weeks)
    weekly = as_pandas(
        forecasts.forecast_horizon_errors(spark, sample_dir)
    ).sort_values("weeks_ahead")
    assert weekly.n_closes.tolist() == errors.size().tolist()
    assert weekly.median_error.tolist() == pytest.approx(
        errors.quantile(0.5, interpolation="lower").tolist()
    )
    assert np.average(weekly.band_coverage, weights=weekly.n_closes) == pytest.approx(
        0.8, abs=0.07
    )


def test_cross_validation_beats_linear_baseline(spark, sample_dir, stocks):
    folds = {
        (row.figi, row.cutoff): row
        for row in forecasts.forecast_cross_validation(spark, sample_dir).collect()
    }
    baseline_mapes = []
    for figi, rows in stocks.items():
        for cutoff in forecasts.QUARTER_ENDS:
            days_after_cutoff = to_day_numbers(rows.ds) - to_day_numbers([cutoff])
            train = rows[days_after_cutoff <= 0]
            test = rows[
                (days_after_cutoff > 0) & (days_after_cutoff <= 90) & (rows.y > 0)
            ]
            if len(train) >= 60 and len(test):
                fold = folds[figi, cutoff]
                naive_mape = (train.y.iloc[-1] / test.y - 1).abs().mean()
                assert (fold.n_train, fold.n_test, fold.naive_mape) == pytest.approx(
                    (len(train), len(test), naive_mape)
                )
                baseline_mapes.append(
                    (predict_linear_baseline(train, test) / test.y - 1).abs().mean()
                )
    assert len(baseline_mapes) == len(folds)
    assert np.median([fold.mape for fold in folds.values()]) < np.median(baseline_mapes)


def test_tuning_tries_increasing_flexibility_and_selects_lowest_validation_rmse(
    spark, sample_dir, stocks
):
    trials = as_pandas(forecasts.forecast_tuning(spark, sample_dir)).sort_values(
        "level"
    )
    assert (np.diff(trials.groupby("level").fit_rmse.sum()) < 0).all()
    assert set(trials.figi) == {
        figi for figi, rows in stocks.items() if (rows.split == "train").sum() >= 60
    }
    for figi, stock_trials in trials.groupby("figi"):
        train = stocks[figi].query("split == 'train'")
        n_valid = len(train) // 5
        assert stock_trials.level.tolist() == [1, 2, 3, 4]
        assert set(zip(stock_trials.n_fit, stock_trials.n_valid)) == {
            (len(train) - n_valid, n_valid)
        }
        assert stock_trials.index[stock_trials.chosen].tolist() == [
            stock_trials.valid_rmse.idxmin()
        ]
        assert_no_worse_than_linear_baseline(
            stock_trials.fit_rmse.max(), train[:-n_valid]
        )


def test_backtest_includes_all_rows_of_stocks_with_enough_train_data(
    spark, awkward_dir
):
    min_train_filter = (
        "QUALIFY count(y) FILTER (split = 'train') OVER (PARTITION BY figi) >= 2"
    )
    expected = run_sql(
        awkward_dir,
        f"SELECT figi, ds, split, y FROM ({forecasts_sql.SPLIT_BY_SHARE}) {min_train_filter}",
    )
    assert_results_equal(
        forecasts.forecast_backtest(spark, awkward_dir).drop("yhat"), expected
    )


def test_next_month_forecast_has_positive_prices_and_calibrated_band(spark, sample_dir):
    forecast = as_pandas(forecasts.forecast_ahead(spark, sample_dir))
    closes = as_pandas(
        run_sql(
            sample_dir,
            f"SELECT figi, dt AS ds, closed FROM ({streams_sql.STREAM_CLOSE_STORE})",
        )
    )
    with_actuals = forecast.merge(closes.query("closed > 0"))
    assert (forecast.yhat_lower > 0).all()
    assert with_actuals.closed.between(
        with_actuals.yhat_lower, with_actuals.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.05)


def test_tuned_models_use_selected_level_and_beat_linear_baseline(
    spark, sample_dir, stocks, tmp_path
):
    tuned_df = forecasts.forecast_tuned(spark, sample_dir, output=str(tmp_path))
    rows = as_pandas(tuned_df).merge(
        pd.concat(stocks.values()),
        on=["figi", "ds", "split", "y"],
        suffixes=("", "_plain"),
    )
    assert len(rows) == sum(map(len, stocks.values())) and rows.default_yhat.equals(
        rows.yhat_plain
    )
    assert (
        rows[rows.level.isna()].eval("yhat == default_yhat").all()
        and rows.eval("yhat != default_yhat").any()
    )
    best_trials = as_pandas(
        forecasts.forecast_tuning(spark, sample_dir).where("chosen")
    )
    assert set(zip(best_trials.figi, best_trials.level)) == set(
        rows[["figi", "level"]].dropna().itertuples(index=False)
    )

    most_flexible = as_pandas(
        forecasts.forecast_backtest(spark, sample_dir, flexibility=0.5)
    )
    joined = rows.query("level == 4").merge(most_flexible, on=["figi", "ds"])
    assert len(joined) and joined.yhat_x.equals(joined.yhat_y)
    saved_settings = (
        spark.read.parquet(f"{tmp_path}/tuned_models")
        .select("level", "settings.*")
        .distinct()
        .collect()
    )
    assert {row.level: row.flexibility for row in saved_settings} == {
        None: 0.05,
        1: 0.001,
        2: 0.01,
        3: 0.1,
        4: 0.5,
    }
    for _, train in rows.query("split == 'train'").sort_values("ds").groupby("figi"):
        assert_no_worse_than_linear_baseline(rmse(train.yhat - train.y), train)
    held_out = rows.query("split == 'test' and y > 0")
    assert (held_out.yhat / held_out.y - 1).abs().median() < (
        held_out.line / held_out.y - 1
    ).abs().median()
