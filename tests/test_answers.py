"""Tests for parsing JSON responses. All bodies, including the malformed ones, are synthetic."""

import pytest

from pricesieve.plans import ingestion
from pricesieve.sources.answers import (
    answered_candles,
    failed_responses,
    extract_catalog_entries,
    extract_catalog_rejects,
    get_response_outcomes,
    extract_invalid_candles,
    parse_catalog_pages,
    parse_responses,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import at, body, make_df, response, write_tables

CANDLE_TIME = "2021-10-25T07:00:00Z"
VALID_BODY = body("candles", [{"time": CANDLE_TIME, "c": 1.5}])


def parse_candle_elements(spark, elements):
    return parse_responses(
        make_df(spark, [response(0, body("candles", elements))] * 2, "responses")
    )


def test_body_must_be_single_valid_json_object_with_candles_array(spark):
    invalid_bodies = [
        None,
        "<html></html>",
        *(VALID_BODY[:length] for length in range(len(VALID_BODY))),
        *(
            VALID_BODY + suffix
            for suffix in ("x", "}", "]", ",", VALID_BODY, f",{VALID_BODY}")
        ),
        *(
            VALID_BODY + suffix
            for suffix in (
                '],"x":[',
                '],"closed":true} junk',
                ',{"mark":""}]',
                f'],"bodies":[{VALID_BODY}',
            )
        ),
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.5", "NaN"),
        VALID_BODY.replace("1.5", "01.5"),
        VALID_BODY.replace("1.5}", "1.5},"),
        VALID_BODY.replace("payload", "Payload"),
        VALID_BODY[:-1] + ', "more": [1,,2]}',
        *(body("candles", value) for value in (None, {}, "", "[]", 3)),
    ]
    valid_bodies = [
        VALID_BODY,
        f"\n {VALID_BODY.replace(' ', '\r\n\t')} \n",
        body("candles", []),
        VALID_BODY[:-1] + ', "closed": false}',
    ]
    responses_df = make_df(
        spark,
        [
            response(index, text)
            for index, text in enumerate(invalid_bodies + valid_bodies)
        ],
        "responses",
    )
    expected = [(index, "bad_body") for index in range(len(invalid_bodies))]
    assert (
        collect_sorted_rows(
            failed_responses(get_response_outcomes(responses_df)),
            "response_id",
            "reason",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            failed_responses(parse_responses(responses_df)), "response_id", "reason"
        )
        == expected
    )
    assert answered_candles(parse_responses(responses_df)).count() == 3


def test_failed_status_rejects_response_with_valid_body(spark):
    parsed_df = parse_responses(
        make_df(spark, [response(1, VALID_BODY, status="OK")], "responses")
    )
    assert collect_sorted_rows(failed_responses(parsed_df), "reason") == [("OK",)]
    assert answered_candles(parsed_df).isEmpty()


def test_invalid_elements_do_not_affect_valid_ones(spark):
    valid_candle = {"time": CANDLE_TIME, "c": 2, "volume": [1]}
    parsed_df = parse_candle_elements(
        spark,
        [
            5,
            valid_candle,
            None,
            f'{{"time": "{CANDLE_TIME}"}}',
            [valid_candle],
            {"c": 1},
            valid_candle,
        ],
    )
    assert collect_sorted_rows(answered_candles(parsed_df), "pos", "c") == [
        (1, 2.0),
        (6, 2.0),
    ]
    assert collect_sorted_rows(extract_invalid_candles(parsed_df), "pos") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_ignores_duplicate_unknown_key_alongside_invalid_element(spark):
    text = f'{{"payload": {{"candles": [5, {{"v": 1, "v": 2, "time": "{CANDLE_TIME}", "c": 1.5}}]}}}}'
    parsed_df = parse_responses(make_df(spark, [response(1, text)], "responses"))
    assert collect_sorted_rows(answered_candles(parsed_df), "pos", "c") == [(1, 1.5)]


@pytest.mark.parametrize(
    "neighbours", [[], [5]], ids=["among objects", "beside a number"]
)
def test_close_must_be_json_number_or_strict_numeric_string(spark, neighbours):
    cases = [
        (1.25, 1.25),
        (-3, -3.0),
        (1e-30, 1e-30),
        ("2.5", 2.5),
        ("-1E+2", -100.0),
        (0.1 + 0.2, 0.1 + 0.2),
    ]
    invalid_values = [
        None,
        True,
        [1],
        {},
        "",
        "n/a",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "01",
        "1d",
        "0x1",
        "NaN",
        "Infinity",
        "1,5",
    ]
    cases += [(value, None) for value in invalid_values]
    parsed_df = parse_candle_elements(
        spark, [{"time": CANDLE_TIME, "c": raw} for raw, _ in cases] + neighbours
    )
    assert collect_sorted_rows(answered_candles(parsed_df), "pos", "c") == [
        (pos, expected) for pos, (_, expected) in enumerate(cases)
    ]


def test_timestamp_requires_timezone_and_yields_utc_date(spark):
    valid = {
        "2021-10-25T23:00:00-05:00": "2021-10-26T04:00",
        "2021-10-25T01:00:00.25+0300": "2021-10-24T22:00:00.25",
        "2021-10-25T07:00Z": "2021-10-25T07:00",
        "20211025T070000Z": "2021-10-25T07:00",
        "20211025T0730-0100": "2021-10-25T08:30",
        "2021-10-25T07Z": "2021-10-25T07:00",
        "2021-10-25T07:00:00,5+03": "2021-10-25T04:00:00.5",
    }
    invalid = [
        "2021-10-25T07:00:00",
        "2021-10-25",
        "2021-02-30T07:00:00Z",
        f" {CANDLE_TIME}",
        f"{CANDLE_TIME}\n",
        "now",
        1635145200,
    ]
    candles_df = answered_candles(
        parse_candle_elements(spark, [{"time": time} for time in [*valid, *invalid]])
    )
    assert collect_sorted_rows(candles_df, "pos", "time", "dt") == [
        (pos, at(time), at(time).date()) for pos, time in enumerate(valid.values())
    ]


def test_catalog_parsing_preserves_positions_and_records_reject_reasons(spark):
    entries = [
        {"figi": "A", "name": None, "currency": "USD"},
        None,
        {"figi": 7, "name": "Фонд", "currency": "RUB", "lot": 1},
    ]
    bodies = [
        body("instruments", entries),
        body("instruments", entries)[:-2],
        body("instruments", []),
    ]
    pages = [
        (page_id, 1, "etf", at("2021-10-04"), text)
        for page_id, text in enumerate(bodies)
    ]
    parsed_df = parse_catalog_pages(make_df(spark, pages * 2, "catalog_pages"))
    assert collect_sorted_rows(
        extract_catalog_entries(parsed_df), "pos", "figi", "name", "currency"
    ) == [(2, "7", "Фонд", "rub")]
    expected_rejects = [
        (0, 0, "missing_name"),
        (0, 1, "missing_figi"),
        (1, None, "bad_body"),
    ]
    assert (
        collect_sorted_rows(
            extract_catalog_rejects(parsed_df), "page_id", "pos", "reason"
        )
        == expected_rejects
    )


def test_incremental_load_adds_only_new_responses(spark, tmp_path):
    first_batch = [
        response(1, body("candles", [{"time": CANDLE_TIME}, {"time": "soon"}])),
        response(2, None),
    ]
    output = str(tmp_path / "out")
    for batch_id, rows in enumerate(
        [first_batch, [*first_batch, response(3, VALID_BODY), response(4, "")]]
    ):
        data_dir = write_tables(tmp_path / str(batch_id), responses=rows)
        candles_df = ingestion.ingest_responses(spark, data_dir, output=output)
        failures_df = ingestion.ingest_failures(spark, data_dir, output=output)
    assert collect_sorted_rows(candles_df, "response_id") == [(1,), (3,)]
    assert collect_sorted_rows(failures_df, "response_id") == [(2,), (4,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/answered_candles_quarantine"), "element"
    ) == [('{"time":"soon"}',)]
