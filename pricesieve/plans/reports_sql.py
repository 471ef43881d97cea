"""DuckDB reference queries for the report jobs."""

from pricesieve.plans.loaders_sql import (
    RESPONSES_CTE,
    CATALOG_CTE,
    LATEST_LOAD_TIME,
    FEED_CTE,
    PAGE_ENTRIES_CTE,
    screen,
    statistics,
    stats_per_period_query,
    standard_screens_query,
    to_utc,
    latest_deliveries_query,
)

_PERIOD_START = (
    "period_end - to_days(CASE report WHEN 'etf' THEN 60 WHEN 'stock' THEN 5 END)"
)


def _report_rows_query(edition_keys: str, leading: str = "") -> str:
    """Build a query for the rows of both reports from ``stats``, with editions identified by ``edition_keys``."""
    partition_by = f"{edition_keys}, currency"
    return f"""
    SELECT {leading} report, ({_PERIOD_START})::DATE AS period_from, period_end::DATE AS period_to, currency, screen, rank,
        upper(currency) || CASE screen
            WHEN 'calm' THEN ' Min std 20, max incr' WHEN 'volatile' THEN ' Max std 20, max incr' ELSE ' Max incr'
        END AS caption,
        figi, name, std_incr_rate, total_incr, count
    FROM (
        {standard_screens_query("stats WHERE report = 'etf'", partition_by, 20, 5)}
        UNION ALL {screen("stats WHERE report = 'stock'", partition_by, "growth", 10)})
    WHERE currency IN ('rub', 'usd')"""


def _editions_query(schedule_query: str, condition: str = "true") -> str:
    """Build a query for one edition per ``report, period_end`` row, using the candles that match ``condition``."""
    return f"""
WITH {CATALOG_CTE}, {FEED_CTE},
editions AS (SELECT report, period_end, {_PERIOD_START} AS period_start FROM ({schedule_query})),
stats AS ({stats_per_period_query("editions", "report, period_end", f"kind = report AND {condition}")})
{_report_rows_query("period_end")}"""


def _due_times_query(first_day: str, last_day: str) -> str:
    days = f"(SELECT unnest(generate_series({first_day}::DATE, {last_day}::DATE, INTERVAL 1 DAY)) AS midnight)"
    return f"""
    SELECT 'etf' AS report, midnight + INTERVAL 300 MINUTE AS period_end FROM {days} WHERE isodow(midnight) = 1
    UNION ALL
    SELECT 'stock', midnight + INTERVAL 330 MINUTE FROM {days}"""


SCHEDULE = f"""SELECT * FROM ({_due_times_query(f"(SELECT {to_utc('min(time)')} FROM candles)", LATEST_LOAD_TIME)}) WHERE period_end <= {LATEST_LOAD_TIME}"""

ETF_REPORT = _editions_query(
    "SELECT 'etf' AS report, TIMESTAMP '2021-11-01 05:00:00' AS period_end"
)

STOCK_REPORT = _editions_query(
    "SELECT 'stock' AS report, TIMESTAMP '2021-11-01 05:30:00' AS period_end"
)

PUBLISH_DUE_REPORTS = (
    f"SELECT *, 1::BIGINT AS revision FROM (({ETF_REPORT}) UNION ALL ({STOCK_REPORT}))"
)

RECURRING_REPORTS = _editions_query(SCHEDULE)

FIRST_KNOWN_REPORTS = _editions_query(SCHEDULE, "loaded_at < period_end")

REPORT_REPUBLISH = f"""
SELECT *, 1::BIGINT AS revision FROM ({FIRST_KNOWN_REPORTS}) WHERE period_to < DATE '2021-10-25'
UNION ALL
SELECT *, 2 FROM ({RECURRING_REPORTS}) WHERE period_to >= DATE '2021-10-25'"""

REPORT_CATCH_UP = f"""
WITH runs AS (SELECT report, {to_utc("started_at")} AS started_at, finished_at FROM job_runs),
owed AS (
    SELECT d.report, period_end, if(count(started_at) > 0, 'crashed', 'missed') AS cause
    FROM ({_due_times_query("(SELECT min(started_at) FROM runs)", "(SELECT max(started_at) FROM runs)")}) d
    LEFT JOIN runs ON runs.report = d.report AND started_at::DATE = period_end::DATE AND started_at >= period_end
    GROUP BY d.report, period_end
    HAVING count(finished_at) = 0)
SELECT r.*, cause
FROM ({_editions_query("SELECT * FROM owed")}) r JOIN owed ON owed.report = r.report AND period_end::DATE = period_to"""

REPORTS_FROM_RESPONSES = f"""
WITH {RESPONSES_CTE}, {PAGE_ENTRIES_CTE},
runs AS (SELECT run_id, report, {to_utc("started_at")} AS period_end FROM job_runs WHERE finished_at IS NOT NULL),
listed AS (
    SELECT run_id, report, period_end, figi, name, currency
    FROM runs JOIN entries USING (run_id)
    WHERE kind = report
    QUALIFY row_number() OVER (PARTITION BY run_id, figi ORDER BY page_id, pos) = 1),
received AS (SELECT * FROM listed JOIN answered USING (run_id, figi) WHERE time >= {_PERIOD_START} AND time < period_end),
closes AS ({latest_deliveries_query("received", "run_id, figi")}),
stats AS ({statistics("closes", "run_id, report, period_end, figi, name, currency")})
{_report_rows_query("run_id", leading="run_id,")}"""

REPORT_EXCLUSIONS = f"""
WITH {CATALOG_CTE}, {FEED_CTE},
picks AS (SELECT figi, count(*) AS n_screens FROM ({PUBLISH_DUE_REPORTS}) GROUP BY figi),
periods(kind, period_start, period_end) AS (
    VALUES ('etf', TIMESTAMP '2021-09-02 05:00:00', TIMESTAMP '2021-11-01 05:00:00'),
        ('stock', TIMESTAMP '2021-10-27 05:30:00', TIMESTAMP '2021-11-01 05:30:00')),
traded AS (
    SELECT figi, count(DISTINCT dt) AS n_closes
    FROM catalog JOIN periods USING (kind) JOIN feed USING (figi)
    WHERE time >= period_start AND time < period_end
    GROUP BY figi)
SELECT catalog_pos, figi, kind,
    CASE WHEN figi IS NULL OR name IS NULL OR currency IS NULL THEN 'incomplete'
         WHEN catalog_pos > first_pos THEN 'duplicate'
         WHEN kind NOT IN ('etf', 'stock') OR lower(currency) NOT IN ('rub', 'usd') THEN 'out_of_scope'
         WHEN n_closes IS NULL THEN 'no_closes'
         WHEN n_closes = 1 THEN 'one_close'
         WHEN picks.n_screens > 0 THEN 'picked'
         ELSE 'not_picked' END AS outcome,
    if(outcome = 'picked', picks.n_screens, 0) AS n_screens
FROM instruments
LEFT JOIN (SELECT figi, catalog_pos AS first_pos FROM catalog) USING (figi)
LEFT JOIN traded USING (figi)
LEFT JOIN picks USING (figi)"""
