"""DuckDB SQL equivalents of the screening jobs."""

from pricesieve.plans.defaults import ONE_YEAR, SIXTY_DAYS
from pricesieve.plans.loaders_sql import (
    CATALOG_CTE,
    FEED_CTE,
    history,
    period_stats,
    rank,
    statistics,
    stats_per_period_query,
    standard_screens_query,
    to_utc,
)
from pricesieve.plans.statistics_sql import MONTHLY_STATS

_STATS_CTE = period_stats(SIXTY_DAYS)
_STAT_COLUMNS = "std_incr_rate, total_incr, count"


def _rank_extremes_query(
    source: str, metric: str, partition_by: str, top_n: int, **directions: str
) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{side}' AS side, {rank(metric, direction, partition_by)} AS rank FROM {source} QUALIFY rank <= {top_n}"
        for side, direction in directions.items()
    )


TOP_VOLATILITY = f"""
WITH {_STATS_CTE}
SELECT kind, currency, side, rank, figi, name, {_STAT_COLUMNS}
FROM ({_rank_extremes_query("stats", "std_incr_rate", "kind, currency", 20, calm="ASC", volatile="DESC")})"""

TOP_GROWTH = f"""
WITH {_STATS_CTE}
SELECT kind, currency, side, rank, figi, name, {_STAT_COLUMNS}
FROM ({_rank_extremes_query("stats", "total_incr", "kind, currency", 10, best="DESC", worst="ASC")})"""

TWO_STAGE_SCREEN = f"""
WITH shortlists AS (SELECT * EXCLUDE (side, rank), side AS std_side, rank AS std_rank FROM ({TOP_VOLATILITY}))
SELECT kind, currency, std_side, side AS incr_side, rank, std_rank, figi, {_STAT_COLUMNS}
FROM ({_rank_extremes_query("shortlists", "total_incr", "kind, currency, std_side", 5, best="DESC", worst="ASC")})"""

RESEARCH_SCREENS = f"""
WITH {history(ONE_YEAR, "kind = 'etf' AND currency IN ('rub', 'usd')")},
stats AS ({statistics("history WHERE dt >= DATE '2021-09-27'", "figi, name, currency", min_closes=1)})
SELECT currency, screen, rank, figi, name, {_STAT_COLUMNS} FROM ({standard_screens_query("stats", "currency", 100, 10)})"""

REQUESTED_SCREENS = f"""
WITH {CATALOG_CTE}, {FEED_CTE},
periods AS (
    SELECT request_id, kind AS wanted_kind, lower(currency) AS wanted_currency,
        {to_utc("date_from")} AS period_start, {to_utc("date_to")} AS period_end
    FROM screen_requests),
stats AS ({stats_per_period_query("periods", "request_id", "kind = wanted_kind AND currency = wanted_currency")}),
shortlists AS (
    SELECT stats.*, top_incr, ascending_incr
    FROM stats JOIN screen_requests USING (request_id)
    QUALIFY top_std IS NULL OR {rank("if(ascending_std, 1, -1) * std_incr_rate", "ASC", "request_id")} <= top_std)
SELECT request_id, {rank("if(ascending_incr, 1, -1) * total_incr", "ASC", "request_id")} AS rank, figi, name, {_STAT_COLUMNS}
FROM shortlists
QUALIFY rank <= top_incr"""

MONTHLY_LEADERS = f"""
WITH ranked AS (SELECT *, {rank("total_incr", "DESC", "month, kind, currency")} AS rank FROM ({MONTHLY_STATS}))
SELECT r.month, r.kind, r.currency, r.rank, r.figi, r.total_incr, p.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.figi = r.figi AND p.month = strftime((r.month || '-01')::DATE - 1, '%Y-%m')
WHERE r.rank <= 10"""

_DOMINATED_CTES = ",".join(f"""
left_{layer + 1} AS (
    SELECT * FROM left_{layer} b
    WHERE EXISTS (
        SELECT 1 FROM left_{layer} a
        WHERE a.kind = b.kind AND a.currency = b.currency AND a.risk <= b.risk AND a.growth >= b.growth
            AND (a.risk < b.risk OR a.growth > b.growth)))""" for layer in range(1, 6))

FRONTIER_LAYERS = f"""
WITH {_STATS_CTE},
left_1 AS (
    SELECT *, round(std_incr_rate, 9) AS risk, round(total_incr, 9) AS growth
    FROM stats
    WHERE isfinite(std_incr_rate) AND isfinite(total_incr)),
{_DOMINATED_CTES}
SELECT figi, kind, currency, count(*) AS layer, std_incr_rate, total_incr
FROM ({" UNION ALL ".join(f"SELECT figi FROM left_{layer}" for layer in range(1, 7))}) JOIN left_1 USING (figi)
GROUP BY ALL
HAVING layer <= 5"""
