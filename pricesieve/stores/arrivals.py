"""Incremental reads of source data that a store has not ingested yet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from pricesieve.operators.bloom import prefilter_for_semi_join
from pricesieve.periods import Period
from pricesieve.sinks.checklist import open_items
from pricesieve.sources.tables import Inputs


@contextmanager
def pending_loads(
    inputs: Inputs, table: str, arrival: str, new_since: datetime, store_path: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows of new or modified files, split by ``arrival`` into before and at or after ``new_since``.

    Processed files are tracked in ``<store_path>_sources``. Progress does not depend on row values, so neither
    future-dated nor late-arriving rows cause other rows to be skipped.
    """
    with open_items(inputs.files(table), f"{store_path}_sources") as new_files:
        df = inputs.read(
            table,
            None if new_files is None else [row.path for row in new_files.collect()],
        )
        yield df.where(Period(end=new_since).holds(arrival)), df.where(
            Period(start=new_since).holds(arrival)
        )


@contextmanager
def unfinished_responses(responses: DataFrame, store_path: str) -> Iterator[DataFrame]:
    """Yield the responses not yet recorded in ``<store_path>_sources``, so only their bodies are shuffled or parsed."""
    with open_items(
        responses.select("response_id"), f"{store_path}_sources"
    ) as new_ids:
        yield (
            responses
            if new_ids is None
            else prefilter_for_semi_join(responses, new_ids).join(
                new_ids, "response_id", "left_semi"
            )
        )
