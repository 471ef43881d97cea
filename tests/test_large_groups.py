"""Test that the skew-handling operators return the same results as a plain window or join."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    lit,
    median,
    row_number,
    spark_partition_id,
    udf,
)

from pricesieve.operators.joins import join_lookup
from pricesieve.operators.ordering import (
    accumulate_before,
    compute_exact_median,
    add_global_row_number,
    number_rows,
    top_rows,
)
from tests.comparing import assert_results_equal
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 1500 + [f"key {rng.randrange(40)}" for _ in range(500)] + ["alone"]
    return make_df(
        spark,
        [(key, row_id, float(rng.randrange(50))) for row_id, key in enumerate(keys)],
        "key string, id bigint, value double",
    )


def order():
    return [desc("value"), "id"]


def build_group_window():
    return Window.partitionBy("key").orderBy(*order())


def test_add_global_row_number(rows):
    expected = rows.withColumn("place", row_number().over(Window.orderBy(*order())) - 1)
    assert_results_equal(
        add_global_row_number(rows, order(), "place", start=0), expected
    )


def test_number_rows(rows):
    expected = rows.withColumns(
        {
            "place": row_number().over(build_group_window()),
            "size": count("*").over(Window.partitionBy("key")),
        }
    )
    assert_results_equal(
        number_rows(rows, ["key"], order(), "place", "size").select(expected.columns),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 7, 1200])
def test_top_rows(rows, limit):
    expected = rows.withColumn("place", row_number().over(build_group_window())).where(
        col("place") <= limit
    )
    assert_results_equal(top_rows(rows, ["key"], order(), limit, "place"), expected)


@pytest.mark.parametrize("fold", [F.sum, F.max])
def test_accumulate_before(rows, fold):
    expected = rows.withColumn(
        "before",
        fold("id").over(
            build_group_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_results_equal(
        accumulate_before(rows, ["key"], order(), fold, {"before": col("id")}), expected
    )


def test_compute_exact_median(rows):
    assert_results_equal(
        compute_exact_median(rows, ["key"], "value", "id", "median"),
        rows.groupBy("key").agg(median("value").alias("median")),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "salted"])
def test_join_lookup(spark, rows, how, broadcast_bytes):
    lookup_df = make_df(
        spark,
        [("hot", "a"), ("hot", "b"), ("alone", "c"), ("unused", "d"), (None, "e")],
        "key string, label string",
    )
    joined_df = join_lookup(
        rows, lookup_df, ["key"], how, broadcast_bytes=broadcast_bytes, rows_per_task=50
    )
    assert_results_equal(joined_df, rows.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_with_identical_rows(spark):
    duplicates_df = spark.range(6400, numPartitions=64).select(lit("hot").alias("key"))
    joined_df = join_lookup(
        duplicates_df,
        make_df(spark, [("hot", 1)], "key string, label int"),
        ["key"],
        broadcast_bytes=0,
        rows_per_task=100,
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6400 / 3
    )


def test_lookup_is_computed_once(spark, rows):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: call_count.add(1) or "hot", "string")
    assert (
        join_lookup(
            rows, spark.range(1).select(counting_udf("id").alias("key")), ["key"]
        ).count()
        == 1500
    )
    assert call_count.value == 1


def test_salting_supports_arbitrary_column_names_and_types(spark, rows):
    facts_df = rows.withColumns({name: lit(1) for name in ("a.b", "_salt", "_salts")})
    facts_df = facts_df.withColumn("tags", create_map("key", "id"))
    joined_df = join_lookup(
        facts_df,
        make_df(spark, [("hot",)], "key string"),
        ["key"],
        broadcast_bytes=0,
        rows_per_task=50,
    )
    assert (joined_df.columns, joined_df.count()) == (facts_df.columns, 1500)
