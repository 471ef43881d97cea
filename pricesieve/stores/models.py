"""Persistent storage for forecast models."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when, xxhash64
from pyspark.sql.types import StructType

from pricesieve import files
from pricesieve.functions.fitting import ModelSettings
from pricesieve.operators.forecasting import (
    MIN_POINTS,
    MODEL_SCHEMA,
    fit_models,
    collect_points,
)
from pricesieve.scratch import checkpoint
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.parquet import new_version, read_table
from pricesieve.sinks.partitioning import partition_by_hash

_SETTINGS = "_SETTINGS.json"


class ModelMismatchError(ValueError):
    """The saved models were fitted with different settings, so test data may have leaked into their training set."""


class TrainedModelStore:
    """``<output>/models``: the models for one train/test split, retained until they are refitted.

    The model ``settings`` and ``split_params`` are saved alongside them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: ModelSettings,
        **split_params: object,
    ) -> None:
        self._spark = spark
        self._path = f"{output}/models"
        self._model = settings._replace(flexibility=float(settings.flexibility))
        self._settings = {
            name: str(value)
            for name, value in {**split_params, **self._model._asdict()}.items()
        }

    def fit(self, split_df: DataFrame) -> DataFrame:
        """Fit models on the training rows of a split and overwrite any saved models."""
        series = collect_points(split_df, col("split") == "train")
        with new_version(self._spark, self._path) as staging_path:
            fit_models(series, self._model, with_band=True).write.parquet(staging_path)
            files.write_text(
                self._spark, f"{staging_path}/{_SETTINGS}", json.dumps(self._settings)
            )
        return self._read()

    def read_or_fit(self, split_df: DataFrame) -> DataFrame:
        """Return the saved models, whose settings must match. Evaluate and fit ``split_df`` only if none exist."""
        if not files.exists(self._spark, f"{self._path}/{_SETTINGS}"):
            return self.fit(split_df)
        saved = json.loads(files.read_text(self._spark, f"{self._path}/{_SETTINGS}"))
        if mismatches := [
            f"{name} {saved.get(name)}"
            for name, expected in self._settings.items()
            if saved.get(name) != expected
        ]:
            raise ModelMismatchError(
                f"{self._path} was fitted with {', '.join(mismatches)}; fit it again first"
            )
        return self._read()

    def _read(self) -> DataFrame:
        return read_table(self._spark, self._path, StructType.fromDDL(MODEL_SCHEMA))


class ModelStore:
    """``<output>/current_models``: one model per instrument, with a fingerprint of its training data and settings."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = f"{MODEL_SCHEMA}, fingerprint bigint"
        self.table = DerivedTable(
            spark,
            f"{output}/current_models",
            schema,
            ["figi"],
            partition_by_hash("figi"),
        )

    def refresh(self, df: DataFrame, settings: ModelSettings) -> DataFrame:
        """Sync the models with a DataFrame of ``figi, ds, y``, fitting only the series that changed.

        Returns each instrument's ``action``: ``added``, ``refitted``, ``kept`` or ``deleted``.
        """
        series = collect_points(df).where(size("points") >= MIN_POINTS)
        series = series.withColumn(
            "fingerprint", xxhash64("points", *map(lit, settings))
        )
        saved_fingerprints = self.table.read().select(
            "figi", col("fingerprint").alias("saved")
        )
        action = (
            when(col("saved").isNull(), "added")
            .when(col("fingerprint").isNull(), "deleted")
            .when(col("fingerprint") == col("saved"), "kept")
            .otherwise("refitted")
        )
        diff_df = checkpoint(
            series.join(saved_fingerprints, "figi", "full").select(
                "figi",
                "fingerprint",
                action.alias("action"),
                when(action != "kept", col("points")).alias("points"),
            )
        )
        fitted_models = fit_models(
            diff_df.where(col("points").isNotNull()), settings, with_band=True
        )
        self.table.upsert(
            fitted_models, delete=diff_df.where(col("action") == "deleted")
        )
        return diff_df.select("figi", "action")
