"""DuckDB reference queries for the peer group jobs, using brute-force pairwise comparison."""

from pricesieve.plans.defaults import SIXTY_DAYS
from pricesieve.plans.loaders_sql import period_stats, rates

_PAIRS_CTE = f"""{period_stats(SIXTY_DAYS, "kind = 'etf'")},
candidates AS (SELECT * FROM stats WHERE count >= 20 AND std_incr_rate > 1e-9),
profiles AS (
    SELECT figi, d.currency, dt, coalesce(incr_rate, 1) AS rate
    FROM (SELECT figi, currency, DATE '2021-09-02' + unnest(range(61))::INTEGER AS dt FROM candidates) d
    LEFT JOIN ({rates("history")}) USING (figi, dt)),
pairs AS (
    SELECT currency, a.figi AS figi_a, b.figi AS figi_b, corr(a.rate, b.rate) AS correlation
    FROM profiles a JOIN profiles b USING (currency, dt)
    GROUP BY ALL)"""

ALL_LOOKALIKE_FUNDS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE figi_a < figi_b AND correlation >= 0.95"

FUND_FAMILIES = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS MATERIALIZED (SELECT figi_a, figi_b FROM pairs WHERE correlation >= 0.99),
reached(figi, relative) AS (
    SELECT figi, figi FROM candidates
    UNION
    SELECT figi, figi_b FROM reached JOIN links ON figi_a = relative)
SELECT figi, currency, family, family_size,
    row_number() OVER (PARTITION BY family ORDER BY round(total_incr, 9) DESC, figi) = 1 AS is_best
FROM candidates
JOIN (SELECT figi, min(relative) AS family, count(*) AS family_size FROM reached GROUP BY figi) USING (figi)"""

PERCENTILE_RANKS = f"""
WITH {period_stats(SIXTY_DAYS)}
SELECT figi, kind,
    (rank() OVER (PARTITION BY kind ORDER BY round(std_incr_rate, 9)) - 1) / count(*) OVER (PARTITION BY kind) AS risk,
    (rank() OVER (PARTITION BY kind ORDER BY round(total_incr, 9)) - 1) / count(*) OVER (PARTITION BY kind) AS growth
FROM stats
WHERE isfinite(std_incr_rate) AND isfinite(total_incr)"""
