"""DuckDB SQL equivalents of the streaming jobs' output tables after all input has been processed."""

from pricesieve.periods import ALL_TIME
from pricesieve.plans.loaders_sql import (
    RESPONSES_CTE,
    LATEST_LOAD_TIME,
    FEED_CTE,
    period_stats,
    to_utc,
    latest_deliveries_query,
)
from pricesieve.plans.reports_sql import FIRST_KNOWN_REPORTS

STREAMING_REPORTS = FIRST_KNOWN_REPORTS

STREAM_CLOSE_STORE = f"WITH {FEED_CTE} {latest_deliveries_query('feed')}"

STREAM_RUNNING_STATS = f"""
WITH {period_stats(ALL_TIME)}
SELECT figi, currency, kind, std_incr_rate, total_incr, count, dt AS last_dt, closed AS last_closed
FROM stats JOIN closes USING (figi)
QUALIFY dt = max(dt) OVER (PARTITION BY figi)"""

STREAM_FEED_SILENCES = f"""
WITH {FEED_CTE}
SELECT figi, loaded_at AS silent_from, lead(loaded_at) OVER (PARTITION BY figi ORDER BY loaded_at) AS resumed_at
FROM (SELECT DISTINCT figi, loaded_at FROM feed)
QUALIFY coalesce(resumed_at, {LATEST_LOAD_TIME}) > silent_from + INTERVAL 120 HOUR"""

STREAM_INGEST_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT figi, dt, time, closed, requested_at, response_id
FROM answered
QUALIFY row_number() OVER (
    PARTITION BY figi, dt ORDER BY time DESC, requested_at DESC, closed DESC NULLS LAST, response_id) = 1"""

STREAM_REQUEST_RATES = f"""
SELECT date_trunc('minute', {to_utc("requested_at")}) AS minute_start, count(*) AS n_requests,
    count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'too_many_requests') AS n_throttled,
    n_requests - n_ok - n_throttled AS n_errors
FROM (SELECT DISTINCT response_id, requested_at, status FROM responses)
GROUP BY minute_start"""
