"""Declared schemas of the input tables. ``figi`` identifies an instrument in all of them."""

SCHEMAS = {
    # The broker's catalog of funds and stocks, one row per entry.
    "instruments": "catalog_pos bigint, figi string, name string, currency string, kind string",
    # The price feed, one row per delivery of a candle; ``c`` is the close price.
    "candles": "figi string, time timestamp, c double, resolution string, loaded_at timestamp",
    # Raw responses to candle requests, each for one instrument and time range.
    "responses": (
        "response_id bigint, run_id bigint, figi string, chunk_from timestamp, chunk_to timestamp, "
        "requested_at timestamp, status string, body string"
    ),
    # Raw responses to instrument catalog requests.
    "catalog_pages": "page_id bigint, run_id bigint, kind string, fetched_at timestamp, body string",
    # Saved asset lists, with each entry's close prices nested in load order.
    "assets": (
        "asset_pos bigint, name string, figi string, currency string, "
        "closed array<struct<dttm: date, value: double>>"
    ),
    # One row per report job run; ``finished_at`` is null if it crashed.
    "job_runs": "run_id bigint, report string, started_at timestamp, finished_at timestamp",
    # Screens requested by analysts.
    "screen_requests": (
        "request_id bigint, kind string, currency string, date_from timestamp, date_to timestamp, "
        "top_std int, ascending_std boolean, top_incr int, ascending_incr boolean"
    ),
}
