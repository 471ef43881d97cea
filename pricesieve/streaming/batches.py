"""Shared micro-batch utilities for the streaming queries.

The writer builders in this package return a writer that can be started with any trigger. Each writes its
micro-batches idempotently, because Spark may replay the last batch after a restart. Rows that can be corrected
at any time are stored in tables; only data that expires is kept in streaming state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from pricesieve import files
from pricesieve.periods import EPOCH, from_micros


def build_foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch and checkpoints to ``<output>/checkpoints/<name>``."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchWatermarkTable:
    """A plain Parquet table, partitioned by micro-batch, that stores the stream's watermark after each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def after(self, batch_id: int) -> datetime:
        """Return the watermark recorded for a batch, or the epoch if there is none."""
        if not files.exists(
            self._spark, batch_path := f"{self._path}/batch={batch_id}"
        ):
            return EPOCH
        watermark_df = self._spark.read.schema("reached timestamp").parquet(batch_path)
        return from_micros(watermark_df.select(unix_micros("reached")).first()[0])

    def latest(self) -> datetime:
        """Return the watermark of the second-to-last batch, or the epoch if there is none."""
        batch_ids = [
            name.removeprefix("batch=")
            for name in files.children(self._spark, self._path)
        ]
        # The last batch may have been interrupted, so use the one before it.
        return self.after(max(map(int, filter(str.isdigit, batch_ids)), default=0) - 1)

    def record(self, batch_id: int, watermark: datetime) -> None:
        """Record the watermark for a batch. A replayed batch appends the same value again."""
        watermark_df = self._spark.range(1, numPartitions=1).select(
            lit(watermark).alias("reached")
        )
        watermark_df.write.mode("append").parquet(f"{self._path}/batch={batch_id}")
