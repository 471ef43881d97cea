"""Test that multi-stage operators return the same results after losing shuffle output and cached blocks."""

import os
from pathlib import Path

import pytest

from pricesieve.llm import queries
from tests.comparing import assert_results_equal
from tests.losses import run_with_executor_data_loss


@pytest.mark.parametrize(
    "name",
    [
        "personal_data",
        "suffix_dedup",
        "near_dedup",
        "embedding_whitening",
        "token_output",
        "vector_codes",
    ],
)
def test_query_result_is_unchanged_after_executor_data_loss(spark, name):
    query = getattr(queries, name)
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    baseline = query(spark, data_dir).toArrow()
    assert baseline.num_rows
    assert_results_equal(run_with_executor_data_loss(query, spark, data_dir), baseline)
