"""DuckDB reference queries for the history jobs."""

from pricesieve.plans.defaults import FOUR_YEARS
from pricesieve.plans.loaders_sql import (
    RESPONSES_CTE,
    FEED_CTE,
    SAVED_POINTS_CTE,
    finite_or_null,
    history,
)

_HISTORY = history(FOUR_YEARS)

PRICE_HISTORY = (
    f"WITH {_HISTORY} SELECT figi, dt, name, currency, kind, closed FROM history"
)

HISTORY_CSV_EXPORT = (
    f"WITH {_HISTORY} SELECT name, figi, currency, closed, dt FROM history"
)

INSTRUMENT_SERIES = f"""
WITH {_HISTORY}
SELECT figi, name, currency, dt, closed, row_number() OVER (ORDER BY dt) - 1 AS position
FROM history
WHERE figi = 'ZZT000000000'"""

LIMIT_UNIVERSE = f"""
WITH head AS (SELECT * FROM instruments WHERE kind = 'stock' ORDER BY catalog_pos LIMIT 80),
{history(FOUR_YEARS, source="head")}
SELECT catalog_pos, figi, name, currency, dt, closed FROM history"""

SORT_HISTORY = f"""
WITH {_HISTORY}
SELECT row_number() OVER (ORDER BY dt, figi) - 1 AS position, dt, figi, closed FROM history"""

TAIL_ROWS = f"""
WITH {_HISTORY}
SELECT figi, dt, closed, row_number() OVER (PARTITION BY figi ORDER BY dt DESC) AS from_end
FROM history
QUALIFY from_end <= 5"""

HISTORY_COVERAGE = f"""
WITH {_HISTORY}
SELECT name, figi, count(currency) AS n_currency, count(closed) AS n_closed, count(dt) AS n_dt,
    row_number() OVER (ORDER BY count(dt), figi) - 1 AS position
FROM history
WHERE kind = 'stock'
GROUP BY name, figi"""

CATALOG_COUNTS = f"""
WITH {_HISTORY}
SELECT kind, count(*) AS n_entries, count(DISTINCT figi) AS n_figis,
    (SELECT count(*) FROM catalog WHERE kind = i.kind) AS n_instruments,
    (SELECT count(DISTINCT figi) FROM history WHERE kind = i.kind) AS n_with_history,
    (SELECT count(*) FROM history WHERE kind = i.kind) AS n_history_rows
FROM instruments i
GROUP BY kind"""

NEST_SERIES = f"""
WITH {_HISTORY}
SELECT name, figi, currency,
    coalesce(list(struct_pack(dttm := dt, value := closed) ORDER BY dt) FILTER (dt IS NOT NULL), []) AS closed
FROM catalog LEFT JOIN closes USING (figi)
GROUP BY name, figi, currency"""

EXPLODE_SERIES = f"WITH {SAVED_POINTS_CTE} SELECT * FROM saved_points"

APPEND_CHUNKS = f"""
WITH {FEED_CTE}, {RESPONSES_CTE}
SELECT 'feed' AS source, figi, dt, closed FROM feed
UNION ALL
SELECT 'response', figi, dt, closed FROM answered
UNION ALL
SELECT 'asset', figi, point.dttm, {finite_or_null("point.value")}
FROM (SELECT figi, unnest(closed) AS point FROM assets)
WHERE figi IS NOT NULL AND point.dttm IS NOT NULL"""
