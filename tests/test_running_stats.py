"""Test that the running statistics job minimizes shuffles of closes, regardless of the feed's contents."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pricesieve.operators import closes
from pricesieve.plans import streams, streams_sql
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.partitioning import partition_by_column
from pricesieve.sources.tables import Inputs
from pricesieve.stores.closes import get_instrument_months
from tests.comparing import assert_results_equal, list_parquet_files, run_sql
from tests.landing import LandingZone
from tests.made_up import make_candle, make_daily_candles, make_catalog_rows


@pytest.fixture
def landing(tmp_path):
    """Land synthetic candles spanning two months, with a hot key, duplicates, null closes, and unlisted or null FIGIs."""
    landing_zone = LandingZone(
        tmp_path, "candles", make_catalog_rows(*"ABCDEFGH", "flood")
    )
    copies_by_figi = dict.fromkeys("ABCDEFGH", 2) | {
        "flood": 40,
        "unlisted": 1,
        None: 1,
    }
    prices = [1.0, 2.0, None, 3.0, 5.0, 4.0]
    landing_zone.land(
        [
            row
            for figi in copies_by_figi
            for row in make_daily_candles(figi, prices, "2021-09-28T07:00")
            * copies_by_figi[figi]
        ]
    )
    return landing_zone


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins without ``session_setting``, because the streaming thread needs its lock."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_closes_are_shuffled_once_to_write_and_once_to_aggregate_new_months(
    spark, landing, no_broadcasts, plan_of, monkeypatch
):
    write_plans = []
    upsert_plans = []
    original_parquet = DataFrameWriter.parquet
    original_upsert = DerivedTable.upsert

    def spy_parquet(writer, path):
        if path.endswith("/closes"):
            write_plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    def spy_upsert(table, df):
        if table.path.endswith("/months"):
            upsert_plans.append(plan_of(df))
        original_upsert(table, df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DerivedTable, "upsert", spy_upsert)
    landing.land([make_candle("A", "2021-09-29T07:00", 7.0, "2021-11-01")])
    result = landing.run(spark, streams.stream_running_stats)
    assert_results_equal(
        result, run_sql(landing.data_dir, streams_sql.STREAM_RUNNING_STATS)
    )
    assert [plan.count("Exchange") for plan in write_plans] == [1, 1]
    assert len(list_parquet_files(f"{landing.output}/running_stats_state/closes")) == 3
    new_months_plan, correction_plan = upsert_plans
    assert new_months_plan.count("Exchange") == 1 and "Join" not in new_months_plan
    assert "LeftSemi" in correction_plan


@pytest.mark.parametrize("listed", [1000, 0], ids=["floods listed", "too many to list"])
def test_large_month_spans_multiple_partitions_and_hot_keys_are_preaggregated(
    spark, landing, plan_of, monkeypatch, listed
):
    monkeypatch.setattr(closes, "_MAX_PART_ROWS", 30)
    monkeypatch.setattr(closes, "_MAX_LISTED_FLOODS", listed)
    candles = Inputs(spark, landing.data_dir).candles
    deliveries_df = closes.prepare_deliveries(candles)
    deduplicated_df = closes.deduplicate_by_month(
        deliveries_df, get_instrument_months(candles, "first_day", "count")
    )
    assert "partial_max" in plan_of(deduplicated_df).rpartition("Exchange")[2]
    assert Counter(deduplicated_df.collect()) == Counter(
        closes.winners(deliveries_df).collect()
    )
    partition_months = deduplicated_df.select(
        spark_partition_id(), F.month("dt")
    ).collect()
    assert set(map(tuple, partition_months)) == {(0, 9), (1, 9), (2, 10), (3, 10)}


def test_outdated_keys_are_unique_with_null_and_duplicate_figis(spark, tmp_path):
    schema = "figi string, month string"
    table = DerivedTable(
        spark,
        str(tmp_path),
        f"{schema}, value int",
        ["figi", "month"],
        partition_by_column("month"),
    )
    (tmp_path / "month=old").mkdir()
    changed_keys = [
        (figi, month) for figi in ("A", "unlisted", None) for month in ("old", "new")
    ]
    instruments = spark.createDataFrame(
        [("A",), ("B",), ("B",), (None,)], "figi string"
    )
    outdated_df = table.outdated(
        spark.createDataFrame(changed_keys * 2, schema), instruments
    )
    assert Counter(map(tuple, outdated_df.collect())) == Counter(
        [*changed_keys, ("B", "new")]
    )
