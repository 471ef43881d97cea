"""DuckDB SQL equivalents of the statistics jobs."""

from pricesieve.periods import ALL_TIME
from pricesieve.plans.defaults import FOUR_YEARS, SIXTY_DAYS
from pricesieve.plans.loaders_sql import (
    CATALOG_CTE,
    FEED_CTE,
    NOT_A_NUMBER,
    SAVED_POINTS_CTE,
    VOLATILITY,
    adjusted_history_ctes,
    history,
    period_stats,
    rank,
    rates,
    statistics,
    stats_per_period_query,
)

PERIOD_STATS = f"WITH {period_stats(SIXTY_DAYS)} SELECT * FROM stats"

ENRICHED_HISTORY = f"""
WITH {history(FOUR_YEARS)},
grown AS (
    SELECT figi, dt, closed, incr_rate,
        nullif(product(incr_rate) OVER (PARTITION BY figi ORDER BY dt), {NOT_A_NUMBER}) AS cum_incr
    FROM ({rates("history")}))
SELECT *, first_value(cum_incr) OVER (PARTITION BY figi ORDER BY dt DESC) AS total_incr FROM grown"""

NESTED_STATS = f"""
WITH {SAVED_POINTS_CTE},
rated AS ({rates("saved_points", order="asset_pos, pos")})
SELECT figi, name, currency, {VOLATILITY} AS std_incr_rate,
    (SELECT nullif(product(incr_rate), {NOT_A_NUMBER}) FROM rated WHERE figi = r.figi) AS total_incr,
    count(dt) AS count
FROM rated r
GROUP BY figi, name, currency"""

MONTHLY_STATS = f"""
WITH {history(ALL_TIME)}
{statistics("(SELECT *, strftime(dt, '%Y-%m') AS month FROM history)", "figi, month, currency, kind")}"""

MONTHLY_STATS_REFRESH = f"""
WITH {FEED_CTE}, monthly AS ({MONTHLY_STATS})
SELECT *,
    EXISTS (
        SELECT 1 FROM feed
        WHERE figi = m.figi AND strftime(dt, '%Y-%m') = m.month AND loaded_at >= TIMESTAMP '2021-11-01') AS refreshed
FROM monthly m"""

MULTI_LOOKBACK_STATS = f"""
WITH {CATALOG_CTE}, {FEED_CTE},
lookbacks AS (
    SELECT days::BIGINT AS days, TIMESTAMP '2021-11-01 05:00:00' AS period_end,
        period_end - to_days(days) AS period_start
    FROM unnest([5, 35, 60, 365, 1460]) AS t(days))
SELECT days, figi, kind, currency, std_incr_rate, total_incr, count,
    {rank("total_incr", "DESC", "days, kind, currency")} AS growth_rank
FROM ({stats_per_period_query("lookbacks", "days")})"""

ROLLING_STATS = f"""
WITH {history(ALL_TIME)},
stretches AS (
    SELECT h.figi, e.dt AS last_dt, h.dt, h.closed
    FROM history e JOIN history h ON h.figi = e.figi AND h.dt BETWEEN e.dt - 59 AND e.dt)
SELECT figi, last_dt AS dt, std_incr_rate, total_incr, count FROM ({statistics("stretches", "figi, last_dt")})"""

MAX_DRAWDOWN = f"""
WITH {adjusted_history_ctes(FOUR_YEARS)},
levels AS (
    SELECT figi, dt, adj_closed AS closed, round(ln(adj_closed), 9) AS level,
        max(round(ln(adj_closed), 9)) OVER (PARTITION BY figi ORDER BY dt) AS high
    FROM adjusted),
falls AS (
    SELECT p.figi, p.dt AS peak_dt, p.closed AS peak_closed, t.dt AS trough_dt, t.closed AS trough_closed
    FROM levels t JOIN levels p ON p.figi = t.figi AND p.level = t.high AND p.dt < t.dt AND p.level > t.level
    QUALIFY row_number() OVER (PARTITION BY p.figi ORDER BY round(t.level - p.level, 9), t.dt, p.dt DESC) = 1)
SELECT *, coalesce(1 - trough_closed / peak_closed, 0) AS drawdown
FROM (SELECT DISTINCT figi FROM history) LEFT JOIN falls USING (figi)"""

MARKET_MOVES = f"""
WITH {history(ALL_TIME)}
SELECT kind, currency, dt, incr_rate AS move FROM ({rates("history")}) WHERE closed > 0 AND previous > 0"""

MARKET_INDEX = f"""
SELECT kind, currency, dt, count(*) AS n_instruments, geomean(move) AS mean_rate,
    100 * product(geomean(move)) OVER (PARTITION BY kind, currency ORDER BY dt) AS index_level
FROM ({MARKET_MOVES})
GROUP BY kind, currency, dt"""
