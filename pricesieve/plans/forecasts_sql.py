"""DuckDB reference queries for the forecasting jobs that do not require a fitted model."""

from pricesieve.plans.defaults import FOUR_YEARS
from pricesieve.plans.loaders_sql import split

_SPLIT_CTE = split(FOUR_YEARS)

SPLIT_BY_DATE = f"""
WITH {_SPLIT_CTE}
SELECT figi, dt, closed, if(dt <= DATE '2021-09-30', 'train', 'test') AS split,
    row_number() OVER (PARTITION BY figi, split ORDER BY dt) - 1 AS position
FROM history"""

SPLIT_BY_SHARE = f"WITH {_SPLIT_CTE} SELECT * FROM split_rows"

FUTURE_FRAME = f"""
WITH {_SPLIT_CTE},
ends AS (
    SELECT figi, max(ds) FILTER (split = 'train') AS last_ds, count(*) FILTER (split = 'test') AS n_test
    FROM split_rows
    GROUP BY figi)
SELECT *, row_number() OVER (PARTITION BY figi ORDER BY ds) - 1 AS position
FROM (
    SELECT figi, ds, false AS is_future FROM split_rows WHERE split = 'train'
    UNION ALL
    SELECT figi, last_ds + unnest(range(1, n_test + 1))::INTEGER, true FROM ends)"""

_DENOISED_COLUMNS = ", ".join(
    f"if(abs({name}) < 1e-7 * largest, 0, {name}) AS {name}"
    for name in ("intercept", "slope", "train_rmse", "test_rmse")
)

LINEAR_TREND = f"""
WITH {_SPLIT_CTE},
points AS (SELECT *, ds - min(ds) OVER (PARTITION BY figi) AS t FROM split_rows WHERE y IS NOT NULL),
lines AS (
    SELECT figi, count(*) AS n_train, min(ds) AS first_ds,
        regr_intercept(y, t) AS intercept, regr_slope(y, t) AS slope, max(abs(y)) AS largest
    FROM points
    WHERE split = 'train'
    GROUP BY figi
    HAVING n_train >= 2),
scored AS (
    SELECT lines.*,
        sqrt(avg((y - intercept - slope * t) ** 2) FILTER (split = 'train')) AS train_rmse,
        sqrt(avg((y - intercept - slope * t) ** 2) FILTER (split = 'test')) AS test_rmse
    FROM lines JOIN points USING (figi)
    GROUP BY ALL)
SELECT figi, n_train, first_ds, {_DENOISED_COLUMNS} FROM scored"""
