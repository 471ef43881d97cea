"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricesieve-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the checkpoint directory."""
    return output or f"{get_checkpoint_dir(spark)}/pricesieve-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory and return the checkpointed DataFrame."""
    get_checkpoint_dir(frame.sparkSession)
    # toDF assigns new attribute IDs; otherwise Spark may reject a join back to the source as an ambiguous self-join.
    checkpointed_df = frame.checkpoint().toDF(*frame.columns)
    checkpointed_df.is_checkpoint = True
    return checkpointed_df


def computed_once(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` unless it is already checkpointed."""
    return frame if "is_checkpoint" in vars(frame) else checkpoint(frame)
