"""Lossless CSV export and import of the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricesieve.sinks.parquet import new_version

HISTORY_SCHEMA = "name string, figi string, currency string, closed double, dt date"

# Use RFC 4180 quoting and disable trimming: names contain commas, quotes, newlines and surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
_ROWS_PER_FILE = 2_000_000


def write_history_csv(history: DataFrame, folder: str) -> None:
    """Export the history to CSV, replacing any previous export only if the write succeeds."""
    export_df = history.select("name", "figi", "currency", "closed", "dt")
    with new_version(history.sparkSession, folder) as staging_path:
        export_df.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
            staging_path
        )


def read_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export. The history has no null strings, so empty string fields are read as empty strings."""
    df = (
        spark.read.schema(HISTORY_SCHEMA)
        .options(multiLine="true", mode="FAILFAST", **_CSV_OPTIONS)
        .csv(folder)
    )
    return df.fillna("")
