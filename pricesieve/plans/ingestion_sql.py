"""DuckDB reference queries for the ingestion jobs."""

from pricesieve.plans.loaders_sql import (
    RESPONSES_CTE,
    FEED_CTE,
    PAGE_ENTRIES_CTE,
    to_utc,
    latest_deliveries_query,
)

YEAR_CHUNKS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY chunk_from) - 1 AS chunk_no,
    chunk_from, least(chunk_from + INTERVAL 365 DAY, period_end) AS chunk_to
FROM (
    SELECT request_id, {to_utc("date_to")} AS period_end,
        unnest(range({to_utc("date_from")}, {to_utc("date_to")}, INTERVAL 365 DAY)) AS chunk_from
    FROM screen_requests
    WHERE date_from < date_to)"""

INSTRUMENT_CHUNKS = """
WITH requests AS (
    SELECT *, TIMESTAMP '2017-11-02' + to_days(365 * chunk_no) AS chunk_from, chunk_from + INTERVAL 365 DAY AS chunk_to,
        row_number() OVER (PARTITION BY kind ORDER BY catalog_pos, chunk_no) AS request_no
    FROM (SELECT kind, catalog_pos, figi, unnest(range(4)) AS chunk_no FROM instruments WHERE figi IS NOT NULL))
SELECT *, (request_no + 89) // 90 AS batch_no FROM requests"""

REFETCH_PLAN = f"""
WITH {RESPONSES_CTE},
pieces AS (
    SELECT figi, bound AS piece_from, lead(bound) OVER (PARTITION BY figi ORDER BY bound) AS piece_to
    FROM (SELECT DISTINCT figi, unnest([chunk_from, chunk_to]) AS bound FROM outcomes)),
missing AS (
    SELECT figi, piece_from, piece_to,
        lag(piece_to) OVER (PARTITION BY figi ORDER BY piece_from) IS DISTINCT FROM piece_from AS opens
    FROM pieces JOIN outcomes USING (figi)
    WHERE chunk_from <= piece_from AND piece_to <= chunk_to
    GROUP BY figi, piece_from, piece_to
    HAVING bool_and(reason IS NOT NULL))
SELECT figi, gap_from, max(piece_to) AS gap_to,
    ceil((epoch_us(gap_to) - epoch_us(gap_from)) / (365 * 86400e6))::BIGINT AS n_requests
FROM (SELECT *, max(piece_from) FILTER (opens) OVER (PARTITION BY figi ORDER BY piece_from) AS gap_from FROM missing)
GROUP BY figi, gap_from"""

INGEST_CATALOG = f"WITH {PAGE_ENTRIES_CTE} SELECT * FROM entries"

INGEST_RESPONSES = f"WITH {RESPONSES_CTE} SELECT response_id, pos, run_id, figi, requested_at, time, dt, c FROM answered"

INGEST_FAILURES = f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (body) FROM outcomes WHERE reason IS NOT NULL"

CATALOG_UPSERT = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT figi, name, currency, kind, min(fetched_at) OVER (PARTITION BY figi) AS first_seen, fetched_at AS last_seen,
    fetched_at = (SELECT {to_utc("max(fetched_at)")} FROM catalog_pages WHERE kind = e.kind) AS listed
FROM entries e
QUALIFY row_number() OVER (PARTITION BY figi ORDER BY fetched_at DESC, page_id, pos) = 1"""

CATALOG_CHANGES = f"""
WITH {PAGE_ENTRIES_CTE},
sightings AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY figi, fetched_at ORDER BY page_id, pos) = 1),
changes AS (
    SELECT * FROM sightings
    QUALIFY lag([name, currency, kind]) OVER (PARTITION BY figi ORDER BY fetched_at)
        IS DISTINCT FROM [name, currency, kind]),
versions AS (
    SELECT figi, row_number() OVER w AS version, name, currency, kind,
        fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
    FROM changes
    WINDOW w AS (PARTITION BY figi ORDER BY fetched_at))
SELECT v.*, count(*) AS n_sightings
FROM versions v
JOIN sightings s ON s.figi = v.figi AND fetched_at >= valid_from AND (fetched_at < valid_to) IS NOT FALSE
GROUP BY ALL"""

CLOSE_STORE_UPSERT = f"""
WITH {FEED_CTE}
SELECT b.*,
    CASE WHEN a.figi IS NULL THEN 'inserted'
         WHEN b.loaded_at >= TIMESTAMP '2021-10-01' THEN 'updated'
         ELSE 'kept' END AS action
FROM ({latest_deliveries_query("feed")}) b
LEFT JOIN ({latest_deliveries_query("feed WHERE loaded_at < TIMESTAMP '2021-10-01'")}) a ON a.figi = b.figi AND a.dt = b.dt"""

STORE_FEED = f"""
SELECT figi, count(*) AS n_rows, count(*) FILTER (resolution = 'day') AS n_deliveries,
    min({to_utc("time")})::DATE AS first_dt, max({to_utc("time")})::DATE AS last_dt, n_deliveries > 2000000 AS floods
FROM candles
GROUP BY figi"""
