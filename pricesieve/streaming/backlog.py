"""File-based buffer that keeps a stream's input rows out of the state store while it catches up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pricesieve import files
from pricesieve.periods import EPOCH, from_micros, to_micros
from pricesieve.session import session_setting
from pricesieve.sinks.parquet import read_folders
from pricesieve.sources.layout import HOT_KEY_COLUMN


class Backlog:
    """Plain Parquet with one directory per catch-up, named by its end time (``until``), and a subdirectory per batch.

    An interrupted catch-up resumes with its original end time, even if an earlier one is passed.
    """

    def __init__(self, spark: SparkSession, path: str, until: datetime = EPOCH) -> None:
        self._spark = spark
        self._path = path
        self.until = max([until, *self._catch_ups()])

    def keep(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows and read them back. Replaying a batch duplicates its rows.

        Rows flagged as hot keys go to separate files, so a scan for hot or non-hot keys can skip the others.
        """
        batch_path = f"{self._folder(self.until)}/{batch_id}"
        if HOT_KEY_COLUMN in df.columns:
            # Concurrent writers let a task keep both files open, which avoids sorting by the partition column.
            with session_setting(
                df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3
            ):
                df.withColumn("flood", col(HOT_KEY_COLUMN)).write.mode(
                    "append"
                ).partitionBy("flood").parquet(batch_path)
        else:
            df.write.mode("append").parquet(batch_path)
        return read_folders(
            self._spark, [batch_path], df.schema, recursiveFileLookup="true"
        )

    def read(self, after: datetime, schema: StructType) -> DataFrame:
        """Read all rows from the catch-ups whose end time is later than ``after``."""
        paths = [self._folder(until) for until in self._catch_ups() if until > after]
        return read_folders(self._spark, paths, schema, recursiveFileLookup="true")

    def _catch_ups(self) -> list[datetime]:
        return [
            from_micros(int(name))
            for name in files.children(self._spark, self._path)
            if name.isdigit()
        ]

    def _folder(self, until: datetime) -> str:
        return f"{self._path}/{to_micros(until)}"
