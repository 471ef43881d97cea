"""Test that table loads are idempotent, touch only the affected partitions and recover from interruptions."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pricesieve import files
from pricesieve.cli import JOBS
from pricesieve.compaction import compact_tables
from pricesieve.operators.catalog import clean_catalog
from pricesieve.plans import ingestion, ingestion_sql, statistics
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.csv import HISTORY_SCHEMA, read_history_csv, write_history_csv
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.parquet import replace_table, archive_partitions
from pricesieve.sinks.partitioning import partition_by_month
from pricesieve.sources.answers import answered_candles, parse_responses
from pricesieve.sources.tables import Inputs
from pricesieve.stores.arrivals import unfinished_responses
from pricesieve.stores.catalog import CatalogStore
from pricesieve.stores.closes import CloseStore, MonthlyStatsStore
from tests.comparing import (
    assert_results_equal,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
)
from tests.landing import LandingZone
from tests.made_up import (
    INF,
    at,
    body,
    make_candle,
    make_daily_candles,
    make_df,
    make_catalog_rows,
    response,
    write_tables,
)
from tests.plans import collect_operator_metrics

SCHEMA = "dt date, value int"
JANUARY = date(2021, 1, 1)
LATE_JANUARY = date(2021, 1, 20)
FEBRUARY = date(2021, 2, 1)
ROWS = [(JANUARY, 1), (LATE_JANUARY, 2), (FEBRUARY, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = DerivedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["dt"], partition_by_month("dt")
    )
    assert table.read().isEmpty()
    table.upsert(make_df(spark, ROWS, SCHEMA))
    return table


def list_month_files(table, month):
    return [
        path
        for path in list_parquet_files(table.path)
        if path.parent.name.endswith(month)
    ]


def count_written_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in list_parquet_files(directory)
    )


def stop(*_):
    raise InterruptedError


def test_upsert_writes_only_affected_partitions(spark, table):
    february_files = list_month_files(table, "2021-02")
    table.upsert(make_df(spark, [(JANUARY, 9)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (JANUARY, 9),
        (LATE_JANUARY, 2),
        (FEBRUARY, 3),
    ]
    assert_results_equal(spark.read.parquet(table.path).drop("month"), table.read())
    assert list_month_files(table, "2021-02") == february_files != []


def test_delete_can_empty_a_partition(spark, table):
    table.upsert(
        make_df(spark, [], SCHEMA),
        delete=make_df(spark, [(JANUARY,), (FEBRUARY,)], "dt date"),
    )
    assert collect_sorted_rows(table.read()) == [(LATE_JANUARY, 2)]


def test_lookup_reads_only_requested_partitions(spark, tmp_path):
    store = CloseStore(spark, str(tmp_path))
    store.absorb(
        make_df(
            spark,
            make_daily_candles("A", [1.0, 2.0], "2021-01-31")
            + make_daily_candles("B", [3.0], "2021-01-31"),
            "candles",
        ),
        0,
    )
    result_df = store.table.read(
        ["2021-01"], among=make_df(spark, [("A",)], "figi string")
    )
    assert collect_sorted_rows(result_df, "figi", "closed") == [("A", 1.0)]
    assert {Path(path).parents[1].name for path in result_df.inputFiles()} == {
        "month=2021-01"
    }


def test_failed_write_leaves_table_unchanged_and_read_has_no_side_effects(spark, table):
    failing_df = (
        make_df(spark, [(JANUARY, 0)], SCHEMA)
        .repartition(2)
        .withColumn("value", 9 % col("value"))
    )
    with pytest.raises(PySparkException, match="BY_ZERO"):
        table.overwrite(failing_df)
    files_before_read = list_parquet_files(table.path)
    assert collect_sorted_rows(table.read()) == ROWS
    assert list_parquet_files(table.path) == files_before_read

    table.upsert(make_df(spark, [(LATE_JANUARY, 8)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (JANUARY, 1),
        (LATE_JANUARY, 8),
        (FEBRUARY, 3),
    ]


def test_late_candles_do_not_rewrite_large_partition(spark, tmp_path):
    store = CloseStore(spark, str(tmp_path))
    june_candles = [
        row
        for n in range(2000)
        for row in make_daily_candles(
            f"F{n}", [n + day / 7 for day in range(20)], "2021-06-01"
        )
    ]
    store.absorb(make_df(spark, june_candles, "candles"), load=0)
    for load_id in range(1, 6):
        store.absorb(
            make_df(
                spark,
                [make_candle(f"F{load_id}", "2021-06-02", -1.0, "2021-11-01")],
                "candles",
            ),
            load_id,
        )
    assert count_written_rows(tmp_path) - len(june_candles) == 5
    closes_df = store.table.read()
    assert (closes_df.count(), closes_df.where("closed = -1").count()) == (
        len(june_candles),
        5,
    )


def test_compaction_merges_fragmented_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch, plan_of
):
    store = CloseStore(spark, str(tmp_path))
    store.absorb(
        make_df(
            spark, make_daily_candles("A", [1.0, 2.0, 3.0], "2021-05-31"), "candles"
        ),
        load=0,
    )
    for load_id in (1, 2):
        store.absorb(
            make_df(
                spark,
                [make_candle("A", "2021-06-01", 5.0 * load_id, "2021-11-01")],
                "candles",
            ),
            load_id,
        )
    expected = store.effect_of(2).toArrow()
    may_files = list_parquet_files(tmp_path / "closes" / "month=2021-05")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", stop)
        compact_tables(spark, str(tmp_path), min_loads=3)
    assert_results_equal(store.effect_of(2), expected)

    assert compact_tables(spark, str(tmp_path), min_loads=3) == {
        store.table.path: ["2021-06"]
    }
    assert_results_equal(store.effect_of(2), expected)
    assert len(list_parquet_files(store.table.path)) == 2 and may_files[0].exists()
    assert collect_sorted_rows(spark.read.parquet(store.table.path), "closed") == [
        (1.0,),
        (3.0,),
        (10.0,),
    ]
    assert "Exchange" not in plan_of(store.table.read())


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("catalog_upsert", "catalog"),
        ("forecast_refresh", "current_models"),
        ("stream_running_stats", "running_stats"),
        ("stream_ingest_responses", "answered_closes"),
    ],
)
def test_stored_table_is_readable_as_plain_parquet(
    spark, awkward_dir, tmp_path, name, folder
):
    figis = set(
        collect_sorted_rows(
            JOBS[name](spark, awkward_dir, output=str(tmp_path)), "figi"
        )
    )
    assert (
        set(collect_sorted_rows(spark.read.parquet(str(tmp_path / folder)), "figi"))
        == figis
    )
    assert set(collect_sorted_rows(pq.read_table(tmp_path / folder), "figi")) == figis


def test_retry_completes_interrupted_insert_and_ignores_uncommitted_files(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(
        spark, str(tmp_path), SCHEMA, ["dt"], partition_by_month("dt")
    )
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "move",
            lambda spark, src, dst: (stop if "2021-02" in dst else original_move)(
                spark, src, dst
            ),
        )
        table.insert(make_df(spark, ROWS, SCHEMA))
    make_df(spark, ROWS[2:], SCHEMA).write.parquet(
        f"{table.path}/_temporary/0/task_0/month=2021-02"
    )
    table.insert(make_df(spark, ROWS, SCHEMA))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path), "dt", "value")
        == ROWS
    )


def test_failed_overwrite_preserves_previous_table(spark, tmp_path):
    valid_df = make_df(
        spark, [("Name", "A", "usd", 1.0, JANUARY)], HISTORY_SCHEMA
    ).repartition(2)
    failing_df = valid_df.withColumn("closed", col("closed") / (col("closed") - 1))
    for file_format, write in {
        "parquet": replace_table,
        "csv": write_history_csv,
    }.items():
        write(valid_df, str(tmp_path / file_format))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            write(failing_df, str(tmp_path / file_format))
    assert_results_equal(spark.read.parquet(str(tmp_path / "parquet")), valid_df)
    assert_results_equal(read_history_csv(spark, str(tmp_path / "csv")), valid_df)


def test_replace_table_restores_backup_after_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_move = files.move
    replace_table(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "move",
            lambda spark, src, dst: (stop if dst == path else original_move)(
                spark, src, dst
            ),
        )
        replace_table(spark.range(2), path)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(1).select((1 / col("id")).alias("id")), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,)]


@pytest.mark.parametrize(
    "job", [ingestion.close_store_upsert, statistics.monthly_stats_refresh]
)
def test_future_dated_row_does_not_cause_later_files_to_be_skipped(
    spark, tmp_path, job
):
    landing = LandingZone(tmp_path / "a folder", "candles", make_catalog_rows(*"ABC"))
    for figi, loaded_at in {
        "A": "2099-01-01",
        "B": "2021-09-03",
        "C": "2021-10-20",
    }.items():
        landing.land(
            [make_candle(figi, f"2021-09-0{day}", 1.0, loaded_at) for day in (1, 2)]
        )
        if figi != "B":
            stored_df = job(
                spark,
                landing.data_dir,
                new_since=at("2021-10-15"),
                output=landing.output,
            )
    assert {figi for (figi,) in collect_sorted_rows(stored_df, "figi")} == set("ABC")
    files_before_rerun = list_parquet_files(landing.output)
    job(spark, landing.data_dir, new_since=at("2021-10-15"), output=landing.output)
    assert list_parquet_files(landing.output) == files_before_rerun


def test_processed_responses_are_not_shuffled_or_parsed_again(
    spark, tmp_path, many_partitions, fixed_plans
):
    payload = body("candles", [{"time": "2021-10-25T07:00:00Z", "c": 1}])
    store_path = str(tmp_path / "store")
    initial_df, extended_df = (
        make_df(spark, [response(n, payload) for n in range(count)], "responses")
        for count in (500, 503)
    )
    with pytest.raises(InterruptedError), unfinished_responses(initial_df, store_path):
        stop()
    with unfinished_responses(initial_df, store_path) as pending_df:
        assert pending_df.count() == 500
    with unfinished_responses(extended_df, store_path) as pending_df:
        assert (
            max(
                collect_operator_metrics(
                    parse_responses(pending_df), "Exchange", "shuffleRecordsWritten"
                )
            )
            == 3
        )
        assert collect_sorted_rows(pending_df, "response_id") == [
            (500,),
            (501,),
            (502,),
        ]


def test_response_body_is_parsed_once_regardless_of_content(
    spark, awkward_dir, plan_of
):
    assert (
        plan_of(parse_responses(Inputs(spark, awkward_dir).read("responses"))).count(
            "parseJson"
        )
        == 1
    )
    # Synthetic response body with a number that overflows a double.
    payload = body(
        "candles", [5, {"time": "2021-10-25T07:00:00Z", "c": 1e300}]
    ).replace("300", "999")
    parsed_df = parse_responses(make_df(spark, [response(1, payload)], "responses"))
    assert collect_sorted_rows(answered_candles(parsed_df), "pos", "c") == [(1, INF)]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.close_store_upsert,
        ingestion.catalog_upsert,
        statistics.monthly_stats_refresh,
    ],
)
def test_rows_loaded_between_last_run_and_new_since_are_not_lost(spark, tmp_path, job):
    loaded_at_by_figi = {
        "A": at("2021-10-01"),
        "B": at("2021-10-01"),
        "C": at("2021-10-10"),
        "D": at("2021-10-20"),
    }

    def run_job(figis, new_since):
        candles, pages = [], []
        for index, figi in enumerate(figis):
            candles += [
                make_candle(figi, f"2021-09-0{day}", 1.0, loaded_at_by_figi[figi])
                for day in (1, 2)
            ]
            entries = [{"figi": figi, "name": figi, "currency": "usd"}]
            pages.append(
                (
                    index,
                    index,
                    "stock",
                    loaded_at_by_figi[figi],
                    body("instruments", entries),
                )
            )
        data_dir = write_tables(
            tmp_path / figis,
            instruments=make_catalog_rows(*loaded_at_by_figi),
            candles=candles,
            catalog_pages=pages,
        )
        return {
            figi
            for (figi,) in collect_sorted_rows(
                job(spark, data_dir, new_since=new_since, output=str(tmp_path)), "figi"
            )
        }

    assert run_job("A", loaded_at_by_figi["A"] - timedelta(days=1)) == {"A"}
    assert run_job("ABCD", loaded_at_by_figi["D"]) == set("ABCD")


def test_stored_close_is_updated_only_by_higher_precedence_candle(spark, tmp_path):
    store = CloseStore(spark, str(tmp_path))
    initial_candles = make_daily_candles("A", [1.0, 2.0, 3.0], "2021-10-01")
    store.absorb(make_df(spark, initial_candles, "candles"), load=1)
    incoming_candles = [
        initial_candles[0],
        make_candle("A", "2021-10-02", 9.0, "2021-10-02T01:00"),
        make_candle("A", "2021-10-03", 3.0, "2021-10-09"),
    ]
    for _ in range(2):
        store.absorb(
            make_df(
                spark,
                incoming_candles + make_daily_candles("A", [4.0], "2021-11-01"),
                "candles",
            ),
            load=2,
        )
        actions = [
            row[1:]
            for row in collect_sorted_rows(store.effect_of(2), "dt", "closed", "action")
        ]
        assert actions == [
            (1.0, "kept"),
            (2.0, "kept"),
            (3.0, "updated"),
            (4.0, "inserted"),
        ]


def test_close_store_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.close_store_upsert(spark, awkward_dir, output=str(tmp_path))
    rerun_df = ingestion.close_store_upsert(spark, awkward_dir, output=str(tmp_path))
    assert_results_equal(
        rerun_df, run_sql(awkward_dir, ingestion_sql.CLOSE_STORE_UPSERT)
    )


def test_catalog_upsert_handles_duplicate_and_out_of_order_snapshots(
    spark, awkward_dir, tmp_path
):
    pages_df = Inputs(spark, awkward_dir).read("catalog_pages")
    store = CatalogStore(spark, str(tmp_path))
    for page_filter in (col("page_id") >= 40, col("page_id") < 50):
        store.absorb(pages_df.where(page_filter))
    assert_results_equal(
        store.read(), run_sql(awkward_dir, ingestion_sql.CATALOG_UPSERT)
    )


def test_refresh_recomputes_only_affected_instrument_months(spark, tmp_path):
    catalog_df = clean_catalog(
        make_df(spark, make_catalog_rows("A", "B"), "instruments")
    )
    old_candles = (
        make_daily_candles("A", [1.0, 2.0], "2021-08-02")
        + make_daily_candles("A", [1.0], "2021-09-01")
        + make_daily_candles("B", [1.0, 3.0], "2021-09-01")
    )
    new_candles = make_daily_candles("A", [5.0], "2021-09-30T23:59")
    store = MonthlyStatsStore(spark, str(tmp_path))
    store.fill(catalog_df, make_df(spark, old_candles, "candles"))
    august_files = list_month_files(store.table, "2021-08")

    # B's extra candle is not in the incremental load, so B's row changes only if it is recomputed.
    all_candles_df = make_df(
        spark,
        old_candles + new_candles + make_daily_candles("B", [7.0], "2021-09-09"),
        "candles",
    )
    for _ in range(2):
        store.refresh(
            catalog_df, all_candles_df, make_df(spark, new_candles, "candles")
        )
        monthly_growth = collect_sorted_rows(
            store.table.read(), "figi", "month", "total_incr"
        )
        assert monthly_growth == [
            ("A", "2021-08", 2.0),
            ("A", "2021-09", 5.0),
            ("B", "2021-09", 3.0),
        ]
    assert list_month_files(store.table, "2021-08") == august_files != []

    # An interrupted partition swap leaves the partition missing, so the next refresh recomputes it in full.
    archive_partitions(spark, store.table.path, ["month=2021-09"])
    store.refresh(catalog_df, all_candles_df, make_df(spark, new_candles, "candles"))
    assert collect_sorted_rows(store.table.read(["2021-09"]), "figi", "total_incr") == [
        ("A", 5.0),
        ("B", 7.0),
    ]
