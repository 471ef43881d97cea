"""Compact partitions that have accumulated many loads, so reads avoid a shuffle and open fewer files.

Run periodically, while no other job is using the directory. Replaced loads are moved to ``_versions``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pricesieve.session import build_session
from pricesieve.stores.catalog import CatalogStore
from pricesieve.stores.closes import CloseStore
from pricesieve.streaming.closes import get_running_close_store, get_score_table
from pricesieve.streaming.responses import get_response_close_table
from pricesieve.streaming.silences import (
    INACTIVITY_THRESHOLD_HOURS,
    get_activity_session_table,
)

MIN_LOADS = 8


def compact_tables(
    spark: SparkSession,
    output: str,
    min_loads: int = MIN_LOADS,
    silence_hours: int = INACTIVITY_THRESHOLD_HOURS,
) -> dict[str, list[str]]:
    """Compact partitions under ``output`` that have at least ``min_loads`` loads, and return them by table path."""
    tables = [
        CloseStore(spark, output).table,
        CatalogStore(spark, output).table,
        get_response_close_table(spark, output),
        get_score_table(spark, output),
        get_running_close_store(spark, output).table,
        get_activity_session_table(spark, output, silence_hours),
    ]
    return {
        table.path: compacted
        for table in tables
        if (compacted := table.compact(min_loads))
    }


def main() -> None:
    """Run compaction from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "output", help="the folder under which the jobs keep their tables"
    )
    parser.add_argument(
        "--min-loads", type=int, default=MIN_LOADS, help="default: %(default)s"
    )
    parser.add_argument(
        "--silence-hours",
        type=int,
        default=INACTIVITY_THRESHOLD_HOURS,
        help="as given to stream_feed_silences",
    )
    args = parser.parse_args()
    for path, partitions in compact_tables(build_session(), **vars(args)).items():
        print(f"{path}: {', '.join(partitions)}")


if __name__ == "__main__":
    main()
