"""A landing zone that simulates incremental file arrival for streaming jobs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.made_up import make_arrow_table


class LandingZone:
    """A data directory that receives a single table one file at a time."""

    def __init__(self, folder, table_name, instruments=()):
        self.data_dir = str(folder / "data")
        self.output = str(folder / "out")
        self._table = table_name
        self._folder = Path(self.data_dir) / f"{table_name}.parquet"
        self._folder.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(instruments, "instruments"),
            f"{self.data_dir}/instruments.parquet",
        )

    def land(self, rows):
        file_index = len(list(self._folder.iterdir()))
        path = self._folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, self._table), path)
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)

    def run(self, spark, job):
        return job(spark, self.data_dir, files_per_batch=1, output=self.output)

    def crash(self, spark, job):
        """Fail the job after it writes its next micro-batch but before Spark commits it to the checkpoint."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise InterruptedError("stopped on purpose")

            return original_foreach_batch(writer, process_then_fail)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run(spark, job)
