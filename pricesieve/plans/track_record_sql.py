"""DuckDB SQL equivalents of the jobs that evaluate past editions."""

from pricesieve.plans.loaders_sql import (
    CATALOG_CTE,
    LATEST_LOAD_TIME,
    FEED_CTE,
    screen,
    stats_per_period_query,
)
from pricesieve.plans.reports_sql import (
    FIRST_KNOWN_REPORTS,
    RECURRING_REPORTS,
    SCHEDULE,
)

_PICKS_CTE = (
    f"picks AS (SELECT *, if(report = 'etf', 7, 1) AS step FROM ({RECURRING_REPORTS}))"
)

_FORWARD_GROWTH_CTE = f"""{CATALOG_CTE}, {FEED_CTE},
weeks AS (
    SELECT report, due AS period_start, due + INTERVAL 7 DAY AS period_end
    FROM ({SCHEDULE}) AS s(report, due)
    WHERE due + INTERVAL 7 DAY <= {LATEST_LOAD_TIME}),
ahead AS (
    SELECT report, period_start::DATE AS period_to, currency, figi, total_incr AS forward
    FROM ({stats_per_period_query("weeks", "report, period_start", "kind = report")})
    WHERE isfinite(total_incr))"""

REPORT_REVISIONS = f"""
WITH published AS ({FIRST_KNOWN_REPORTS}), corrected AS ({RECURRING_REPORTS})
SELECT report, period_to, currency, screen, figi, a.rank AS first_rank, b.rank AS final_rank
FROM published a FULL JOIN corrected b USING (report, period_to, currency, screen, figi)
WHERE a.rank IS DISTINCT FROM b.rank"""

SCREEN_TURNOVER = f"""
WITH {_PICKS_CTE},
pairs AS (
    SELECT report, period_to, currency, screen, figi, a.rank IS NOT NULL AS is_in, b.rank IS NOT NULL AS was_in
    FROM picks a
    FULL JOIN (SELECT * REPLACE (period_to + step AS period_to) FROM picks) b
    USING (report, period_to, currency, screen, figi))
SELECT report, period_to, currency, screen,
    coalesce(list(figi ORDER BY figi) FILTER (NOT was_in), []) AS entered,
    coalesce(list(figi ORDER BY figi) FILTER (NOT is_in), []) AS exited,
    count(*) FILTER (is_in AND was_in) AS n_kept
FROM pairs
GROUP BY report, period_to, currency, screen
HAVING bool_or(is_in)"""

SCREEN_STREAKS = f"""
WITH {_PICKS_CTE},
openings AS (
    SELECT *, lag(period_to) OVER w IS DISTINCT FROM period_to - step AS opens
    FROM picks
    WINDOW w AS (PARTITION BY report, currency, screen, figi ORDER BY period_to)),
labelled AS (
    SELECT *, max(period_to) FILTER (opens) OVER w AS first_edition
    FROM openings
    WINDOW w AS (PARTITION BY report, currency, screen, figi ORDER BY period_to))
SELECT report, currency, screen, figi, first_edition,
    max(period_to) AS last_edition, count(*) AS n_editions, min(rank) AS best_rank
FROM labelled
GROUP BY ALL"""

SCREEN_FORWARD_GROWTH = f"""
WITH {_FORWARD_GROWTH_CTE}, {_PICKS_CTE},
markets AS (SELECT report, period_to, currency, median(forward) AS market_incr FROM ahead GROUP BY ALL)
SELECT report, period_to, currency, screen,
    count(*) AS n_picks, count(forward) AS n_scored, avg(forward) AS picks_incr, market_incr
FROM picks
JOIN (SELECT report, period_start::DATE AS period_to FROM weeks) USING (report, period_to)
LEFT JOIN ahead USING (report, period_to, currency, figi)
LEFT JOIN markets USING (report, period_to, currency)
GROUP BY ALL"""

_TRIAL_KEYS = "period_to, days, top_std, top_incr, currency"

SCREEN_PARAMETER_SWEEP = f"""
WITH {_FORWARD_GROWTH_CTE},
lookbacks AS (
    SELECT days, due::DATE AS period_to, due - to_days(days) AS period_start, due AS period_end
    FROM (SELECT period_start AS due, unnest([35, 60]::BIGINT[]) AS days FROM weeks WHERE report = 'etf')),
stats AS ({stats_per_period_query("lookbacks", "days, period_to", "kind = 'etf' AND currency IN ('rub', 'usd')")}),
trials AS (
    SELECT *, unnest([5, 10]::BIGINT[]) AS top_incr FROM (SELECT *, unnest([20, 100]::BIGINT[]) AS top_std FROM stats)),
picks AS (
    {screen("trials", _TRIAL_KEYS, "calm", "top_incr", "top_std")}
    UNION ALL {screen("trials", _TRIAL_KEYS, "volatile", "top_incr", "top_std")})
SELECT days, top_std, top_incr, currency, screen, count(DISTINCT period_to) AS n_editions, count(*) AS n_picks,
    count(forward) AS n_scored, avg(forward) AS mean_incr, median(forward) AS median_incr
FROM picks LEFT JOIN ahead USING (period_to, currency, figi)
GROUP BY ALL"""
