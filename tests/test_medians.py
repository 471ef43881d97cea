"""Test that the exact median computation sorts only the values near the median."""

import pytest
from pyspark.sql.functions import col, floor, median, sqrt, xxhash64

from pricesieve.operators import ordering
from tests.comparing import assert_results_equal


def values(spark, num_rows, key_col, modulus):
    value_col = (xxhash64("id") % modulus).cast("double")
    return spark.range(num_rows).select(
        key_col.alias("key"), "id", value_col.alias("value")
    )


def assert_medians(df):
    expected = df.groupBy("key").agg(median("value").alias("median"))
    assert_results_equal(
        ordering.compute_exact_median(df, ["key"], "value", "id", "median"), expected
    )


def test_median_sorts_only_a_fraction_of_a_large_group(spark, monkeypatch):
    sorted_row_counts = []
    original_number_rows = ordering.number_rows

    def spy_number_rows(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(ordering, "number_rows", spy_number_rows)
    assert_medians(values(spark, 40_001, col("id") % 2, 10**6))
    assert 0 < sum(sorted_row_counts) < 8000


@pytest.mark.parametrize(
    ("rows_per_pivot", "distinct"), [(1, 1000), (1, 2), (8, 1000), (8, 1)]
)
def test_median_is_correct_on_either_side_of_a_pivot(
    spark, monkeypatch, rows_per_pivot, distinct
):
    monkeypatch.setattr(ordering, "_ROWS_PER_PIVOT", rows_per_pivot)
    increasing_group_size_key = floor((sqrt(8 * col("id") + 1) - 1) / 2)
    assert_medians(values(spark, 820, increasing_group_size_key, distinct))
