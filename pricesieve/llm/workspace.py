"""Temporary storage for the intermediate tables of a single operator run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricesieve import files
from pricesieve.scratch import get_checkpoint_dir
from pricesieve.session import session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for a temporary directory under the cluster's shared checkpoint directory, deleted on exit.

    Its tables survive executor loss. Any result needed after the ``with`` block must be checkpointed inside the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = f"{get_checkpoint_dir(spark)}/workspace-{uuid.uuid4().hex}"

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        files.remove_owned_folder(self._spark, self._own_folder)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet, clean up its shuffle files, and return a DataFrame that reads it back."""
        path = f"{self._own_folder}/{name}"
        with session_setting(self._spark, _SHUFFLE_CLEANUP_CONF, True):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
