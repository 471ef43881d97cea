"""Simulate executor loss in a local session by dropping all shuffle output and cached blocks."""

from contextlib import ExitStack
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow"),
    DataFrameWriter: ("parquet", "save", "saveAsTable"),
}


def evict_executor_data(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_with_executor_data_loss(job, spark, data_dir):
    """Run a job, evicting executor data after every action. Collect its result twice and return the second read."""

    def wrap_with_eviction(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            evict_executor_data(spark)
            return result

        return wrapper

    with ExitStack() as stack:
        for cls, method_names in _ACTIONS.items():
            for method_name in method_names:
                stack.enter_context(
                    patch.object(
                        cls, method_name, wrap_with_eviction(getattr(cls, method_name))
                    )
                )
        result_df = job(spark, data_dir)
        result_df.toArrow()
        return result_df.toArrow()
