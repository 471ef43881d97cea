"""DuckDB reference queries for the data quality jobs."""

from pricesieve.periods import ALL_TIME
from pricesieve.plans.defaults import FOUR_YEARS, SIXTY_DAYS
from pricesieve.plans.loaders_sql import (
    RESPONSES_CTE,
    CATALOG_CTE,
    FEED_CTE,
    NOT_A_NUMBER,
    PAGE_ENTRIES_CTE,
    adjusted_history_ctes,
    history,
    rates,
    to_utc,
    latest_deliveries_query,
)

CATALOG_VALIDATION = """
SELECT catalog_pos, figi, name, lower(currency) AS currency, kind,
    CASE WHEN figi IS NULL THEN 'missing_figi'
         WHEN name IS NULL THEN 'missing_name'
         WHEN currency IS NULL THEN 'missing_currency'
         WHEN EXISTS (
            SELECT 1 FROM instruments
            WHERE figi = i.figi AND catalog_pos < i.catalog_pos AND name IS NOT NULL AND currency IS NOT NULL)
         THEN 'duplicate'
         ELSE 'ok' END AS verdict
FROM instruments i"""

CANDLE_VALIDATION = f"""
WITH {CATALOG_CTE},
graded AS (
    SELECT figi, {to_utc("loaded_at")}::DATE AS load_date,
        CASE WHEN row_number() OVER (PARTITION BY figi, time, c, resolution, loaded_at) > 1 THEN 'repeat'
             WHEN resolution <> 'day' THEN 'other_resolution'
             WHEN figi NOT IN (SELECT figi FROM catalog) THEN 'unknown_instrument'
             WHEN c IS NULL OR NOT isfinite(c) THEN 'missing_close'
             WHEN c <= 0 THEN 'not_positive'
             WHEN {to_utc("loaded_at")} > {to_utc("time")} + INTERVAL 24 HOUR THEN 'late'
             ELSE 'ok' END AS verdict
    FROM candles)
SELECT load_date, verdict, count(*) AS n_rows, count(DISTINCT figi) AS n_figis FROM graded GROUP BY ALL"""

CLOSE_CORRECTIONS = f"""
WITH {FEED_CTE}
SELECT figi, time, count(DISTINCT [closed]) AS n_values,
    first(closed ORDER BY loaded_at, closed NULLS FIRST) AS first_closed, min(loaded_at) AS first_loaded_at,
    last(closed ORDER BY loaded_at, closed NULLS FIRST) AS final_closed, max(loaded_at) AS final_loaded_at
FROM feed
GROUP BY figi, time
HAVING n_values >= 2"""

HISTORY_GAPS = f"""
WITH {history(ALL_TIME)},
steps AS (
    SELECT figi, currency, lag(dt) OVER (PARTITION BY figi ORDER BY dt) AS last_dt, dt AS next_dt, incr_rate
    FROM ({rates("history")}))
SELECT figi, last_dt, next_dt, count(*) AS n_missing, incr_rate
FROM steps JOIN (SELECT DISTINCT currency, dt FROM history) USING (currency)
WHERE dt > last_dt AND dt < next_dt
GROUP BY ALL"""

PRICE_JUMPS = f"""
WITH {history(ALL_TIME)}
SELECT figi, dt, lag(closed) OVER w AS previous_closed, closed, closed / previous_closed AS ratio,
    round(lead(closed) OVER w / previous_closed, 9) BETWEEN 0.9 AND 1.1 AS reverted
FROM history
WHERE closed > 0
WINDOW w AS (PARTITION BY figi ORDER BY dt)
QUALIFY round(ratio, 9) >= 1.5 OR round(ratio, 9) <= 0.6"""

ADJUSTED_HISTORY = f"WITH {adjusted_history_ctes(FOUR_YEARS)} SELECT * FROM adjusted"

JUMP_ADJUSTED_STATS = f"""
WITH {adjusted_history_ctes(SIXTY_DAYS)}
SELECT figi, stddev_samp(adj_rate) AS std_incr_rate, product(adj_rate) AS total_incr, count(*) AS count,
    count(*) FILTER (status IN ('bad_print', 'split')) AS n_jumps,
    nullif(product(incr_rate), {NOT_A_NUMBER}) AS raw_incr, kind, currency
FROM ({rates("history")}) JOIN adjusted USING (figi, dt)
GROUP BY figi, kind, currency"""

RUN_AUDIT = f"""
WITH {PAGE_ENTRIES_CTE}, {RESPONSES_CTE},
listed AS (
    SELECT DISTINCT run_id, figi, true AS is_listed FROM entries JOIN job_runs USING (run_id) WHERE kind = report),
asked AS (SELECT run_id, figi, bool_or(reason IS NULL) AS good FROM outcomes GROUP BY run_id, figi)
SELECT run_id, report, finished_at IS NOT NULL AS finished, count(is_listed) AS n_listed,
    count(is_listed) FILTER (good) AS n_answered, count(is_listed) FILTER (NOT good) AS n_failed,
    count(is_listed) FILTER (good IS NULL) AS n_absent, count(good) FILTER (is_listed IS NULL) AS n_unlisted,
    n_answered / nullif(n_listed, 0) AS coverage
FROM job_runs LEFT JOIN (SELECT * FROM listed FULL JOIN asked USING (run_id, figi)) USING (run_id)
GROUP BY run_id, report, finished"""

SOURCE_RECONCILIATION = f"""
WITH {FEED_CTE}, {RESPONSES_CTE},
compared AS (
    SELECT figi, dt,
        CASE WHEN f.time IS NULL THEN 'not_in_feed'
             WHEN a.time IS NOT NULL THEN CASE WHEN f.closed IS DISTINCT FROM a.closed THEN 'differs' END
             WHEN EXISTS (
                SELECT 1 FROM outcomes o
                WHERE o.figi = f.figi AND reason IS NULL AND f.time >= chunk_from AND f.time < chunk_to)
             THEN 'not_in_responses' END AS issue,
        f.closed AS feed_closed, a.closed AS response_closed
    FROM ({latest_deliveries_query("feed")}) f FULL JOIN ({latest_deliveries_query("answered")}) a USING (figi, dt))
SELECT * FROM compared WHERE issue IS NOT NULL"""

HEAVY_INSTRUMENTS = """
SELECT figi, count(*) AS est_rows, (SELECT count(*) FROM candles) AS total_rows
FROM candles
GROUP BY figi
HAVING 100 * count(*) >= (SELECT count(*) FROM candles)"""

EXACT_ACTIVE_INSTRUMENTS = f"""
WITH {FEED_CTE}
SELECT d.dt, d.n_rows,
    count(DISTINCT figi) FILTER (t.dt = d.dt) AS active_1d,
    count(DISTINCT figi) FILTER (t.dt > d.dt - 5) AS active_5d,
    count(DISTINCT figi) AS active_60d
FROM (SELECT dt, count(*) AS n_rows FROM feed GROUP BY dt) d
JOIN (SELECT DISTINCT dt, figi FROM feed) t ON t.dt > d.dt - 60 AND t.dt <= d.dt
GROUP BY d.dt, d.n_rows"""
