"""Shared CTEs and query builders for the DuckDB reference queries of the jobs.

The queries implement each rule as directly as possible, using joins and windows that would not
scale, so that they stay independent of the Spark optimizations. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from pricesieve.periods import Period


def to_utc(column: str) -> str:
    """Build an expression that converts a column to a UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def in_period(period: Period, column: str = "time") -> str:
    """Build a predicate that checks whether a timestamp column falls within the period."""
    bounds = [(">=", period.start), ("<", period.end)]
    predicates = [
        f"{column} {op} TIMESTAMP '{bound:%Y-%m-%d %H:%M:%S}'"
        for op, bound in bounds
        if bound
    ]
    return " AND ".join(predicates) or "true"


def rank(statistic: str, direction: str, partition_by: str) -> str:
    """Build an expression that ranks rows per partition by the rounded statistic, nulls last, then by figi."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({statistic}, 9) {direction} NULLS LAST, figi)"


def catalog(source: str = "instruments") -> str:
    """Build the ``catalog`` CTE, which keeps the first complete entry for each figi."""
    return f"""
catalog AS (
    SELECT catalog_pos, figi, name, lower(currency) AS currency, kind
    FROM {source}
    WHERE figi IS NOT NULL AND name IS NOT NULL AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY figi ORDER BY catalog_pos) = 1)"""


CATALOG_CTE = catalog()

FEED_CTE = f"""
feed AS (
    SELECT figi, {to_utc("time")}::DATE AS dt, {to_utc("time")} AS time, {to_utc("loaded_at")} AS loaded_at,
        {finite_or_null("c")} AS closed
    FROM candles
    WHERE resolution = 'day')"""

LATEST_LOAD_TIME = f"(SELECT {to_utc('max(loaded_at)')} FROM candles)"


def latest_deliveries_query(source: str, series_keys: str = "figi") -> str:
    """Build a query that deduplicates deliveries, keeping the latest per series and date."""
    return f"""
    SELECT * FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY {series_keys}, dt ORDER BY time DESC, loaded_at DESC, closed DESC NULLS LAST) = 1"""


def history(
    period: Period, condition: str = "true", source: str = "instruments"
) -> str:
    """Build the ``catalog``, ``feed``, ``closes`` and ``history`` CTEs, filtered by period and condition."""
    return f"""{catalog(source)}, {FEED_CTE},
closes AS ({latest_deliveries_query(f"feed WHERE {in_period(period)}")}),
history AS (
    SELECT * FROM closes JOIN catalog USING (figi)
    WHERE {condition}
    QUALIFY count(*) OVER (PARTITION BY figi) >= 2)"""


def adjusted_history_ctes(period: Period) -> str:
    """Extend the ``history`` CTEs with ``adjusted``, which holds the split-adjusted closes."""
    return f"""{history(period)},
positive AS (
    SELECT figi, dt, closed, round(closed / lag(closed) OVER w, 9) AS ratio,
        (ratio >= 1.5 OR ratio <= 0.6) AND round(lead(closed) OVER w / lag(closed) OVER w, 9) BETWEEN 0.9 AND 1.1 AS bad
    FROM history
    WHERE closed > 0
    WINDOW w AS (PARTITION BY figi ORDER BY dt)),
sound AS (
    SELECT figi, dt, closed, closed / lag(closed) OVER (PARTITION BY figi ORDER BY dt) AS move,
        round(move, 9) >= 1.5 OR round(move, 9) <= 0.6 AS split
    FROM positive
    WHERE bad IS NOT TRUE),
adjusted AS (
    SELECT h.figi, h.dt, h.closed,
        CASE WHEN p.closed IS NULL THEN 'unusable' WHEN bad THEN 'bad_print' WHEN s.split THEN 'split' ELSE 'ok' END
            AS status,
        CASE WHEN NOT s.split THEN s.move ELSE 1 END AS adj_rate,
        s.closed * (SELECT coalesce(product(l.move), 1) FROM sound l WHERE l.figi = h.figi AND l.dt > h.dt AND l.split)
            AS adj_closed
    FROM history h LEFT JOIN positive p USING (figi, dt) LEFT JOIN sound s USING (figi, dt))"""


def rates(source: str, series_keys: str = "figi", order: str = "dt") -> str:
    """Build a query that adds the ``previous`` close and the close-to-close ratio ``incr_rate``."""
    return f"""
    SELECT *,
        CASE WHEN closed IS NULL OR previous IS NULL OR (closed = 0 AND previous = 0) THEN 1
             WHEN previous = 0 THEN sign(closed) * 'infinity'::DOUBLE
             ELSE closed / previous END AS incr_rate
    FROM (SELECT *, lag(closed) OVER (PARTITION BY {series_keys} ORDER BY {order}) AS previous FROM {source})"""


VOLATILITY = f"CASE WHEN bool_and(isfinite(incr_rate)) THEN stddev_samp({finite_or_null('incr_rate')}) END"
NOT_A_NUMBER = "'nan'::DOUBLE"


def statistics(source: str, series_keys: str, min_closes: int = 2) -> str:
    """Build a query that aggregates volatility, total growth and row count per series of closes."""
    return f"""
    SELECT {series_keys}, {VOLATILITY} AS std_incr_rate,
        nullif(product(incr_rate), {NOT_A_NUMBER}) AS total_incr, count(*) AS count
    FROM ({rates(source, series_keys)})
    GROUP BY {series_keys}
    HAVING count(*) >= {min_closes}"""


def period_stats(period: Period, condition: str = "true") -> str:
    """Extend the ``history`` CTEs with ``stats``, which holds the statistics of each instrument."""
    return f"{history(period, condition)},\nstats AS ({statistics('history', 'figi, name, currency, kind')})"


def stats_per_period_query(
    periods: str, period_keys: str, condition: str = "true"
) -> str:
    """Build a query for the statistics per row of ``periods``, which must have ``period_start`` and ``period_end``."""
    joined = f"""(
        SELECT * FROM feed JOIN catalog USING (figi) JOIN {periods} ON time >= period_start AND time < period_end
        WHERE {condition})"""
    return statistics(
        f"({latest_deliveries_query(joined, f'{period_keys}, figi')})",
        f"{period_keys}, figi, name, currency, kind",
    )


def screen(
    source: str,
    partition_by: str,
    name: str,
    top_incr: int | str,
    top_std: int | str | None = None,
) -> str:
    """Build a query that applies the ``calm``, ``volatile`` or ``growth`` screen to each partition."""
    if top_std:
        std_rank = rank(
            "std_incr_rate", "ASC" if name == "calm" else "DESC", partition_by
        )
        source = f"(SELECT * FROM {source} QUALIFY {std_rank} <= {top_std})"
    return f"""
    SELECT *, '{name}' AS screen, {rank("total_incr", "DESC", partition_by)} AS rank FROM {source} QUALIFY rank <= {top_incr}"""


def standard_screens_query(
    source: str, partition_by: str, top_std: int, top_incr: int
) -> str:
    """Build a query that applies all three screens to each partition and unions the results."""
    shortlist_sizes = {"calm": top_std, "volatile": top_std, "growth": None}
    return " UNION ALL ".join(
        screen(source, partition_by, name, top_incr, size)
        for name, size in shortlist_sizes.items()
    )


def _is_payload_array(field: str) -> str:
    return f"CASE WHEN json_valid(body) THEN json_type(body, '$.payload.{field}') = 'ARRAY' END"


RESPONSES_CTE = rf"""
outcomes AS (
    SELECT DISTINCT response_id, run_id, figi, {to_utc("chunk_from")} AS chunk_from, {to_utc("chunk_to")} AS chunk_to,
        {to_utc("requested_at")} AS requested_at, body,
        CASE WHEN status <> 'ok' THEN status WHEN ({_is_payload_array("candles")}) IS NOT TRUE THEN 'bad_body' END AS reason
    FROM responses),
candle_lists AS (
    SELECT * EXCLUDE (body), CASE WHEN reason IS NULL THEN json_extract(body, '$.payload.candles[*]') END AS list
    FROM outcomes),
candle_texts AS (
    SELECT *, element ->> 'time' AS time_text, element ->> 'c' AS c_text
    FROM (SELECT * EXCLUDE (list), unnest(list) AS element, unnest(range(len(list))) AS pos FROM candle_lists)),
answered AS (
    SELECT *, time::DATE AS dt, requested_at AS loaded_at, {finite_or_null("c")} AS closed
    FROM (
        SELECT response_id, pos, run_id, figi, requested_at, {to_utc("try_cast(time_text AS TIMESTAMPTZ)")} AS time,
            CASE WHEN regexp_full_match(c_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 THEN try_cast(c_text AS DOUBLE) END AS c
        FROM candle_texts
        WHERE regexp_full_match(time_text, '\d+-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'))
    WHERE time IS NOT NULL)"""

PAGE_ENTRIES_CTE = f"""
entry_lists AS (
    SELECT DISTINCT page_id, run_id, kind, {to_utc("fetched_at")} AS fetched_at,
        CASE WHEN {_is_payload_array("instruments")} THEN json_extract(body, '$.payload.instruments[*]') END AS list
    FROM catalog_pages),
entries AS (
    SELECT page_id, pos, run_id, kind, fetched_at,
        element ->> 'figi' AS figi, element ->> 'name' AS name, lower(element ->> 'currency') AS currency
    FROM (SELECT * EXCLUDE (list), unnest(list) AS element, unnest(range(len(list))) AS pos FROM entry_lists)
    WHERE figi IS NOT NULL AND name IS NOT NULL AND currency IS NOT NULL)"""

SAVED_POINTS_CTE = f"""
saved_points AS (
    SELECT asset_pos, pos, name, figi, lower(currency) AS currency, point.dttm AS dt, {finite_or_null("point.value")} AS closed
    FROM (
        SELECT * EXCLUDE (closed), unnest(closed) AS point, unnest(range(len(closed))) AS pos
        FROM assets
        WHERE name IS NOT NULL AND figi IS NOT NULL AND currency IS NOT NULL AND len(closed) >= 2))"""


def split(period: Period) -> str:
    """Extend the ``history`` CTEs for stocks with ``split_rows``, holding out the last 20% of each series."""
    return f"""{history(period, "kind = 'stock'")},
split_rows AS (
    SELECT figi, dt AS ds, closed AS y, CASE WHEN position < n - n // 5 THEN 'train' ELSE 'test' END AS split, position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY figi ORDER BY dt) - 1 AS position,
            count(*) OVER (PARTITION BY figi) AS n
        FROM history))"""
