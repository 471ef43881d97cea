"""Job entry points. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Periods, sizes and thresholds are keyword arguments. Jobs that persist tables write them under their
``output`` directory, or under a new directory in ``spark.checkpoint.dir`` if none is given.

Jobs that need only closes over whole days also accept the table written by ``price_history`` as their input.

A companion module ``x_sql`` implements module ``x`` in plain DuckDB SQL, as a reference for the tests.
"""

__all__ = [
    "history",
    "statistics",
    "screens",
    "reports",
    "track_record",
    "ingestion",
    "quality",
    "peers",
    "forecasts",
    "research",
    "streams",
    "stages",
]
