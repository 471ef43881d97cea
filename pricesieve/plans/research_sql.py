"""DuckDB reference query for the research run summary, excluding ``mae``, which requires a fitted model."""

from pricesieve.plans.defaults import FOUR_YEARS
from pricesieve.plans.forecasts_sql import SPLIT_BY_SHARE
from pricesieve.plans.loaders_sql import period_stats
from pricesieve.plans.screens_sql import RESEARCH_SCREENS

SUMMARY_WITHOUT_MODEL_ERROR = f"""
WITH placed AS (
    SELECT figi, list(screen ORDER BY list_position(['calm', 'volatile', 'growth'], screen)) AS screens
    FROM ({RESEARCH_SCREENS})
    GROUP BY figi),
errors AS (
    SELECT figi, count(*) AS n_test, avg(abs(y - last_y)) AS naive_mae
    FROM (SELECT *, arg_max(y, ds) FILTER (split = 'train') OVER (PARTITION BY figi) AS last_y FROM ({SPLIT_BY_SHARE}))
    WHERE split = 'test' AND y > 0
    GROUP BY figi),
{period_stats(FOUR_YEARS)},
spans AS (SELECT figi, min(dt) AS first_dt, max(dt) AS last_dt, count(closed) AS n_closed FROM history GROUP BY figi)
SELECT figi, name, currency, kind, first_dt, last_dt, n_closed, std_incr_rate, total_incr, count,
    coalesce(screens, []) AS screens, coalesce(n_test, 0) AS n_test, naive_mae
FROM stats JOIN spans USING (figi) LEFT JOIN placed USING (figi) LEFT JOIN errors USING (figi)"""
