"""DuckDB SQL equivalents of the intermediate stages."""

from pricesieve.periods import ALL_TIME
from pricesieve.plans.defaults import FOUR_YEARS, ONE_YEAR
from pricesieve.plans.loaders_sql import (
    FEED_CTE,
    history,
    period_stats,
    split,
    to_utc,
    in_period,
)
from pricesieve.plans.reports_sql import RECURRING_REPORTS
from pricesieve.plans.statistics_sql import ENRICHED_HISTORY

_HISTORY = history(FOUR_YEARS)

SCAN_INSTRUMENTS = "SELECT catalog_pos, figi, name, currency, kind FROM instruments WHERE kind IN ('etf', 'stock')"

PROJECT_INSTRUMENTS = "SELECT figi, name, lower(currency) AS currency FROM instruments"

DROP_INCOMPLETE = """
SELECT catalog_pos, figi, name, lower(currency) AS currency, kind
FROM instruments
WHERE figi IS NOT NULL AND name IS NOT NULL AND currency IS NOT NULL"""

SCAN_CANDLES = f"""
SELECT figi, {to_utc("time")} AS time, c, resolution, {to_utc("loaded_at")} AS loaded_at
FROM candles
WHERE resolution = 'day' AND {in_period(FOUR_YEARS, to_utc("time"))}"""

PROJECT_CLOSES = f"WITH {FEED_CTE} SELECT * FROM feed"

MIN_HISTORY = f"WITH {_HISTORY} SELECT figi, dt, closed FROM closes QUALIFY count(*) OVER (PARTITION BY figi) >= 2"

ATTACH_CANDLES = f"WITH {_HISTORY} SELECT closes.*, name, currency FROM closes JOIN catalog USING (figi)"

FILTER_CURRENCY = f"WITH {_HISTORY} SELECT figi, currency, dt, closed FROM history WHERE currency IN ('rub', 'usd')"

FILTER_RECENT = f"WITH {history(ONE_YEAR)} SELECT figi, dt, closed FROM history WHERE dt >= DATE '2021-09-27'"

DISTINCT_INSTRUMENTS = f"WITH {_HISTORY} SELECT DISTINCT figi FROM history"

ROW_COUNT = (
    f"WITH {_HISTORY} SELECT figi, count(*) AS n_rows FROM history GROUP BY figi"
)

ROW_POSITION = f"""
WITH {_HISTORY}
SELECT figi, dt, row_number() OVER (PARTITION BY figi ORDER BY dt) - 1 AS position FROM history"""

MONTH_LABEL = (
    f"WITH {_HISTORY} SELECT figi, dt, strftime(dt, '%Y-%m') AS month FROM history"
)

LOOKBACK_BOUNDS = f"""
WITH {FEED_CTE}
SELECT figi, days, date_to - to_days(days) AS date_from, date_to
FROM (SELECT figi, max(loaded_at) AS date_to, unnest([5, 60, 1460]::BIGINT[]) AS days FROM feed GROUP BY figi)"""

GROWTH_RATIO = f"SELECT figi, dt, closed, incr_rate FROM ({ENRICHED_HISTORY})"

CUMULATIVE_GROWTH = f"SELECT figi, dt, cum_incr FROM ({ENRICHED_HISTORY})"

TOTAL_GROWTH = f"WITH {period_stats(FOUR_YEARS)} SELECT figi, total_incr FROM stats"

INSTRUMENT_STATS = f"WITH {period_stats(ALL_TIME)} SELECT * EXCLUDE (kind) FROM stats"

REPORT_CAPTIONS = f"""
SELECT report, period_to, currency, screen,
    if(report = 'etf', 'ETF statistics', 'Fastest growing stocks')
        || ' for ' || period_from || ' - ' || period_to AS heading,
    caption, count(*) AS n_places
FROM ({RECURRING_REPORTS})
GROUP BY ALL"""

MODEL_FRAME = f"WITH {split(FOUR_YEARS)} SELECT figi, ds, y FROM split_rows"

TRAIN_COMPLEMENT = (
    f"WITH {split(FOUR_YEARS)} SELECT figi, ds, y FROM split_rows WHERE split = 'train'"
)
