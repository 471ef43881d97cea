"""Format a report edition as notification messages."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_number,
    format_string,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from pricesieve.functions.literals import struct_array_literal
from pricesieve.operators.reports import (
    EDITION_KEYS,
    Report,
    caption,
    edition_literals,
    heading,
    with_period_dates,
)


def _iter_message_layout(report: Report) -> Iterator[dict[str, str]]:
    """Yield an edition's message descriptors in order, with currency sections only if there are multiple screens."""
    yield {"message_type": "heading"}
    for currency in report.currencies:
        if len(report.screens) > 1:
            yield {"message_type": "section", "currency": currency}
        for screen in report.screens:
            yield {
                "message_type": "table",
                "currency": currency,
                "screen": screen.screen,
            }


def _format_table_row() -> Column:
    return format_string(
        "%d. %s %s: growth %s, volatility %s, %d closes",
        "rank",
        "figi",
        trim(regexp_replace("name", r"\s+", " ")),
        coalesce(format_number("total_incr", 4), lit("undefined")),
        coalesce(format_number("std_incr_rate", 4), lit("undefined")),
        "count",
    )


def build_messages(edition_rows: DataFrame, report: Report, end: datetime) -> DataFrame:
    """Convert the rows of one edition into heading and captioned table messages, numbered by ``seq``."""
    layout = struct_array_literal(
        (
            {"seq": seq, **message}
            for seq, message in enumerate(_iter_message_layout(report), start=1)
        ),
        "seq bigint, message_type string, currency string, screen string",
    )
    # The screen limits bound an edition's size, so it fits in one row. An empty edition still produces that row.
    ranked_entry = struct(
        "rank", "currency", "screen", "figi", _format_table_row().alias("line")
    )
    edition = edition_rows.agg(
        sort_array(collect_list(ranked_entry)).alias("places")
    ).withColumns(edition_literals(report, end))
    is_table = col("message_type") == "table"
    table_entries = F.filter(
        "places",
        lambda row: (row["currency"] == col("currency"))
        & (row["screen"] == col("screen")),
    )
    message = (
        when(is_table, concat_ws("\n", caption([report]), table_entries["line"]))
        .when(
            col("message_type") == "section",
            concat(lit("Instruments priced in "), "currency"),
        )
        .otherwise(heading([report]))
    )
    messages_df = with_period_dates(edition).select("*", inline(layout))
    return messages_df.select(
        *EDITION_KEYS,
        "seq",
        "message_type",
        "currency",
        "screen",
        when(is_table, caption([report])).alias("caption"),
        when(is_table, table_entries["figi"]).alias("figis"),
        message.alias("message"),
    )
