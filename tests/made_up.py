"""Small input tables for tests. All identifiers, names, prices and malformed bodies are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricesieve.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def at(time):
    """Parse an ISO 8601 string representing a UTC timestamp. Return datetimes unchanged."""
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name; timestamps are UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path as a string. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def make_catalog_rows(*figis, kind="stock", currency="usd", first_pos=0):
    """Return a fully populated catalog row for each FIGI."""
    return [
        (pos, figi, f"Name of {figi}", currency, kind)
        for pos, figi in enumerate(figis, first_pos)
    ]


def make_candle(figi, time, close, loaded_at=None, resolution="day"):
    return (
        figi,
        at(time),
        close,
        resolution,
        at(loaded_at) if loaded_at else at(time) + 12 * HOUR,
    )


def make_daily_candles(figi, closes, start="2021-10-18T07:00"):
    """Return one candle per close, on consecutive days."""
    return [
        make_candle(figi, at(start) + index * DAY, close)
        for index, close in enumerate(closes)
    ]


def body(field_name, elements):
    return json.dumps({"payload": {field_name: elements}})


def response(
    response_id,
    body_text,
    figi="A",
    status="ok",
    period=("2021-10-01", "2021-11-01"),
    run_id=None,
):
    return (
        response_id,
        run_id,
        figi,
        at(period[0]),
        at(period[1]),
        at("2021-11-01T05:00"),
        status,
        body_text,
    )


EDGE_CASE_NAMES = [
    "",
    " ",
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "Фонд",
    "é😀",
    "#",
    "null",
    '""',
]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_FIGIS = [
    "ZZT000000000",
    "",
    " A",
    "a",
    "A",
    *(f"F{number:02d}" for number in range(75)),
    "Ａ",
    "😀",
]

# Times of day at, just before and between the report period boundaries.
_TIMES_OF_DAY = [
    0 * HOUR,
    5 * HOUR - TICK,
    5 * HOUR,
    5.25 * HOUR,
    5.5 * HOUR,
    7 * HOUR,
    12 * HOUR,
    DAY - TICK,
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, with a much higher rate of edge cases than a real feed."""
    rng = random.Random(seed)
    candles = [
        row
        for figi in [*_FIGIS, "unlisted"]
        for row in _generate_candle_series(rng, figi)
    ]
    rng.shuffle(candles)
    runs = _generate_runs(rng)
    return {
        "instruments": _generate_catalog(rng),
        "candles": candles,
        "responses": _generate_responses(rng, runs, candles),
        "catalog_pages": _generate_catalog_pages(rng, runs),
        "assets": _generate_assets(rng),
        "job_runs": runs,
        "screen_requests": _generate_requests(rng),
    }


def _choose_with_outliers(rng, default, *outliers, chance=0.1):
    return rng.choice(outliers) if rng.random() < chance else default


def _generate_instrument_fields(rng, figi):
    currency = rng.choice(["usd", "usd", "USD", "Usd", "rub", "RUB", "eur"])
    return [
        _choose_with_outliers(rng, value, None, chance=0.05)
        for value in (figi, rng.choice(EDGE_CASE_NAMES), currency)
    ]


def _generate_catalog(rng):
    figis = [*_FIGIS, *rng.sample(_FIGIS, 15), "never traded"]
    rng.shuffle(figis)
    kinds = ["etf", "stock"] * 8 + ["bond"]
    return make_catalog_rows(_FIGIS[0], first_pos=-9) + [
        (3 * pos, *_generate_instrument_fields(rng, figi), rng.choice(kinds))
        for pos, figi in enumerate(figis)
    ]


def _generate_candle_series(rng, figi):
    first_day = at("2021-11-12") - rng.choice([1, 14, 30, 90, 90, 90]) * DAY
    if figi == _FIGIS[0]:
        first_day = at("2021-08-14")
    default_time = rng.choice(_TIMES_OF_DAY)
    price = rng.uniform(1, 100)
    volatility = rng.choice([0, 0.01, 0.02, 0.3])
    invalid_rate = rng.choice([0, 0, 0.02, 0.2])
    halt_start = first_day + rng.randrange(200) * DAY
    for index in range((at("2021-11-12") - first_day).days):
        day = first_day + index * DAY
        price *= rng.lognormvariate(0, volatility)
        for _ in range(
            0
            if halt_start <= day < halt_start + 7 * DAY
            else rng.choice([0, 1, 1, 1, 2, 4])
        ):
            time = day + _choose_with_outliers(
                rng, default_time, *_TIMES_OF_DAY, chance=0.4
            )
            close = _choose_with_outliers(
                rng,
                price * rng.lognormvariate(0, volatility),
                None,
                NAN,
                INF,
                -INF,
                0.0,
                -price,
                chance=invalid_rate,
            )
            loaded_at = (
                day
                + rng.choice([-1, 0, 1, 1, 1, 1, 2, 6, 20]) * DAY
                + rng.choice(_TIMES_OF_DAY)
            )
            row = make_candle(
                figi,
                time,
                close,
                min(loaded_at, at("2021-11-15T05:00")),
                _choose_with_outliers(rng, "day", "hour", "Day"),
            )
            yield from [row] * _choose_with_outliers(rng, 1, 2)


def _generate_runs(rng):
    starts = [
        (report, at("2021-10-11") + day * DAY + rng.choice(_TIMES_OF_DAY))
        for day in range(23)
        for report in ("etf", "stock", _choose_with_outliers(rng, "stock", "bond"))
        if rng.random() < 0.6
    ]
    return [
        (
            run_id,
            report,
            start,
            _choose_with_outliers(rng, start + HOUR, None, chance=0.4),
        )
        for run_id, (report, start) in enumerate(starts)
    ]


def _maybe_corrupt_body(rng, text):
    return _choose_with_outliers(
        rng,
        text,
        None,
        "",
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        "<html></html>",
        '{"payload":{}}',
    )


def _generate_responses(rng, runs, candles):
    def make_element(time, close):
        iso_time = (
            time.replace(tzinfo=UTC)
            .astimezone(timezone(rng.choice([0, 3, -5]) * HOUR))
            .isoformat()
        )
        finite_close = close if close is not None and abs(close) < INF else None
        fields = {
            "time": _choose_with_outliers(
                rng, iso_time, "soon", None, time.isoformat()
            ),
            "c": _choose_with_outliers(rng, finite_close, str(finite_close), "n/a", 7),
        }
        return _choose_with_outliers(rng, fields, None, 5, "text", [], chance=0.03)

    rows = []
    for run_id, _, started_at, _ in [*runs[-8:], (None, None, at("2021-10-01"), None)]:
        for figi in rng.choices(_FIGIS, k=50):
            end = started_at - rng.choice([0, 0, 0, 5]) * DAY
            start = end - rng.choice([5, 5, 60, 400, 0, -1]) * DAY
            elements = [
                make_element(time, close)
                for candle_figi, time, close, *_ in candles
                if candle_figi == figi and start <= time <= end
            ]
            status = _choose_with_outliers(
                rng, "ok", "OK", "too_many_requests", "unexpected_error", chance=0.2
            )
            requested_at = started_at + timedelta(seconds=rng.choice([0, 30, 60]))
            row = (
                len(rows),
                run_id,
                figi,
                start,
                end,
                requested_at,
                status,
                _maybe_corrupt_body(rng, body("candles", elements)),
            )
            rows += [row] * _choose_with_outliers(rng, 1, 3)
    return rows


def _generate_catalog_pages(rng, runs):
    default_fields = {figi: _generate_instrument_fields(rng, figi) for figi in _FIGIS}
    rows = []
    for run_id, report, started_at, _ in runs[::3] + runs[-8:]:
        for _ in range(3):
            instruments = [
                _choose_with_outliers(
                    rng, default_fields[figi], _generate_instrument_fields(rng, figi)
                )
                for figi in rng.sample(_FIGIS, 30)
            ]
            objects = [
                dict(zip(("figi", "name", "currency"), entry)) for entry in instruments
            ]
            entries = [
                _choose_with_outliers(rng, entry, None, 1, chance=0.02)
                for entry in objects
            ]
            row = (
                len(rows),
                run_id,
                _choose_with_outliers(rng, report, "etf"),
                started_at,
                _maybe_corrupt_body(rng, body("instruments", entries)),
            )
            rows += [row] * _choose_with_outliers(rng, 1, 2)
    return rows


def _generate_assets(rng):
    def make_point():
        day = _choose_with_outliers(
            rng, (at("2021-10-01") + rng.randrange(9) * DAY).date(), None
        )
        return _choose_with_outliers(
            rng,
            {
                "dttm": day,
                "value": _choose_with_outliers(
                    rng, rng.uniform(5, 6), None, NAN, 0.0, INF
                ),
            },
            None,
        )

    def make_asset(pos, figi):
        _, name, currency = _generate_instrument_fields(rng, figi)
        points = _choose_with_outliers(
            rng, [make_point() for _ in range(rng.randrange(8))], None
        )
        return (
            2 * pos,
            _choose_with_outliers(rng, "usual", name, chance=0.4),
            _choose_with_outliers(rng, figi, None),
            currency,
            points,
        )

    return [
        make_asset(pos, figi) for pos, figi in enumerate(rng.choices(_FIGIS[:25], k=90))
    ]


def _generate_requests(rng):
    def make_request(request_id):
        end = at("2021-10-20") + rng.randrange(4) * DAY + rng.choice(_TIMES_OF_DAY)
        start = (
            end
            - _choose_with_outliers(rng, rng.randrange(2, 60), 0, -3) * DAY
            - rng.choice(_TIMES_OF_DAY)
        )
        sizes = [
            _choose_with_outliers(rng, rng.randrange(1, 12), 0, -1, 5000)
            for _ in range(2)
        ]
        market = rng.choice(["etf", "stock"]), rng.choice(["usd", "USD", "rub", "zzz"])
        fields = (
            *market,
            start,
            end,
            sizes[0],
            rng.random() < 0.5,
            sizes[1],
            rng.random() < 0.5,
        )
        return request_id, *(
            _choose_with_outliers(rng, field, None, chance=0.06) for field in fields
        )

    return [make_request(request_id) for request_id in range(60)]
