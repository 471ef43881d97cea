"""Jobs that publish the weekly ETF report and the daily stock report to ``<output>/reports``."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricesieve.operators.closes import prepare_deliveries, get_latest_load_time
from pricesieve.operators.editions import (
    edition_rows,
    compute_final_stats,
    compute_first_known_stats,
    get_covered_period,
    filter_on_time_deliveries,
    find_unfinished_editions,
)
from pricesieve.operators.exclusions import explain_exclusions
from pricesieve.operators.messages import build_messages
from pricesieve.operators.reports import (
    EDITION_KEYS,
    ETF_REPORT,
    REPORT_COLUMNS,
    REPORTS,
    STOCK_REPORT,
    Report,
    build_run_editions,
    build_edition,
)
from pricesieve.periods import as_utc, from_micros, midnight
from pricesieve.plans.defaults import ETF_DUE, STOCK_DUE
from pricesieve.plans.loaders import load_market
from pricesieve.scratch import checkpoint, resolve_output_dir
from pricesieve.sinks.parquet import read_table, replace_partitions, replace_table
from pricesieve.sources.answers import (
    extract_response_candles,
    failed_responses,
    extract_catalog_entries,
    extract_catalog_rejects,
    parse_catalog_pages,
    parse_responses,
)
from pricesieve.sources.tables import Inputs
from pricesieve.stores.answers import get_failed_response_table
from pricesieve.stores.backfill import Backfill
from pricesieve.stores.reports import Outbox, ReportTable, get_catch_up_table


def _publish(
    spark: SparkSession,
    data_dir: str,
    report: Report,
    end: datetime,
    output: str | None,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    edition = build_edition(inputs.instruments, inputs.candles, report, end)
    return ReportTable(spark, resolve_output_dir(spark, output)).publish_edition(
        edition, report.kind, as_utc(end).date()
    )


def etf_report(
    spark: SparkSession,
    data_dir: str,
    *,
    end: datetime = ETF_DUE,
    output: str | None = None,
) -> DataFrame:
    """Publish the ETF edition for the 60 days before ``end``.

    For RUB and USD separately, it lists the top five funds by growth among the 20 least volatile, the
    20 most volatile and all funds. A rerun overwrites only this edition.
    """
    return _publish(spark, data_dir, ETF_REPORT, end, output)


def stock_report(
    spark: SparkSession,
    data_dir: str,
    *,
    end: datetime = STOCK_DUE,
    output: str | None = None,
) -> DataFrame:
    """Publish the stock edition for the five days before ``end``.

    For RUB and USD separately, it lists the top ten stocks by growth. A rerun overwrites only this edition.
    """
    return _publish(spark, data_dir, STOCK_REPORT, end, output)


def publish_due_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STOCK_DUE,
    output: str | None = None,
) -> DataFrame:
    """Publish each report's latest edition due by ``as_of`` unless already published, and return the report table.

    This is the scheduler entry point. It is idempotent, so it can run at any frequency.
    """
    output = resolve_output_dir(spark, output)
    table = ReportTable(spark, output)
    for report in REPORTS:
        end = report.last_due(as_of)
        if not table.holds(report.kind, end.date()):
            _publish(spark, data_dir, report, end, output)
    return table.read()


def recurring_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill every edition of both reports up to the feed's latest load time, using all candles.

    Reruns are incremental: they compute only editions that are newly due, missing, or affected by a change in the
    candles or the catalog. Changed editions are rewritten, and those left without candidates are cleared.
    """
    return Backfill(spark, resolve_output_dir(spark, output), REPORTS).run(
        *load_market(spark, data_dir)
    )


def report_catch_up(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the editions that ``job_runs`` shows as missed or crashed, and return them with that ``cause``.

    Editions already in the table are left unchanged. Processed editions are recorded in ``<output>/caught_up``
    after the write completes, so that the next catch-up skips them.
    """
    output = resolve_output_dir(spark, output)
    catalog, candles = load_market(spark, data_dir)
    catch_up_table = get_catch_up_table(spark, output)
    unfinished = find_unfinished_editions(
        Inputs(spark, data_dir).read("job_runs"), REPORTS
    )
    pending = checkpoint(
        unfinished.join(catch_up_table.read(), list(EDITION_KEYS), "left_anti")
    )

    min_end, max_end = (
        from_micros(end or 0) for end in pending.agg(F.min("end"), F.max("end")).first()
    )
    stats = compute_final_stats(
        catalog,
        candles,
        REPORTS,
        get_covered_period(REPORTS, max_end, min_end),
        only=pending,
    )
    editions = edition_rows(catalog, stats, REPORTS).join(pending, list(EDITION_KEYS))
    published = ReportTable(spark, output).publish_missing(editions)
    catch_up_table.insert(pending)
    return published.select(*REPORT_COLUMNS, "cause")


def report_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2021, 10, 25),
    revision: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Republish editions from ``since`` onward to include late-arriving candles, and return the full report table.

    The first run also backfills missing editions, using only the data available when each was due.
    Editions before ``since`` stay as originally published, even if late candles would change them.
    """
    catalog, candles = load_market(spark, data_dir)
    table = ReportTable(spark, resolve_output_dir(spark, output))
    latest_load_time = get_latest_load_time(candles)
    if not table.is_backfilled():
        on_time_deliveries = filter_on_time_deliveries(
            catalog, prepare_deliveries(candles), REPORTS
        )
        table.backfill(
            edition_rows(
                catalog,
                compute_first_known_stats(
                    catalog, on_time_deliveries, REPORTS, latest_load_time
                ),
                REPORTS,
            )
        )

    corrected_stats = compute_final_stats(
        catalog,
        candles,
        REPORTS,
        get_covered_period(REPORTS, latest_load_time, midnight(since)),
    )
    table.republish(
        edition_rows(catalog, corrected_stats, REPORTS),
        col("period_to") >= lit(since),
        revision,
    )
    return table.read()


def reports_from_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild each finished run's report using only the API responses that the run received.

    A failed request leaves a gap in that run's series. Reports are written to ``<output>/run_reports``, partitioned by
    run, and rejected records to ``<output>/failed_responses`` and ``<output>/catalog_entries_quarantine``.
    """
    output = resolve_output_dir(spark, output)
    inputs = Inputs(spark, data_dir)
    responses = checkpoint(parse_responses(inputs.read("responses")))
    pages = checkpoint(parse_catalog_pages(inputs.read("catalog_pages")))
    get_failed_response_table(spark, output).insert(failed_responses(responses))
    replace_table(
        extract_catalog_rejects(pages), f"{output}/catalog_entries_quarantine"
    )

    editions = build_run_editions(
        inputs.read("job_runs"),
        extract_catalog_entries(pages),
        extract_response_candles(responses),
        REPORTS,
    )
    replace_partitions(
        editions.repartition("run_id"), f"{output}/run_reports", ["run_id"]
    )
    return read_table(spark, f"{output}/run_reports", editions.schema)


def report_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STOCK_DUE,
    output: str | None = None,
) -> DataFrame:
    """Queue notification messages in ``<output>/outbox`` for the latest editions due by ``as_of``.

    Messages that are already queued are neither duplicated nor updated.
    """
    inputs = Inputs(spark, data_dir)

    def build_latest_messages(report: Report) -> DataFrame:
        end = report.last_due(as_of)
        return build_messages(
            build_edition(inputs.instruments, inputs.candles, report, end), report, end
        )

    outbox = Outbox(spark, resolve_output_dir(spark, output))
    return outbox.queue(
        reduce(DataFrame.unionByName, map(build_latest_messages, REPORTS))
    ).drop("period_to")


def report_exclusions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STOCK_DUE
) -> DataFrame:
    """Explain why each catalog entry is included in or excluded from the latest editions due by ``as_of``."""
    inputs = Inputs(spark, data_dir)
    return explain_exclusions(inputs.instruments, inputs.candles, REPORTS, as_of)
