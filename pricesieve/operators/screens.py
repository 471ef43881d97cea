"""Screens: top-N instrument rankings, by growth alone or by volatility and then growth.

All rankings sort nulls last, regardless of direction, and break ties by ascending figi.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    inline,
    lag,
    lit,
    lower,
    to_date,
    when,
)

from pricesieve.functions.literals import struct_array_literal
from pricesieve.functions.prices import round_for_comparison
from pricesieve.operators.growth import MARKET_KEYS
from pricesieve.operators.many_periods import compute_requested_stats
from pricesieve.operators.ordering import get_window_group_limit, number_rows, top_rows
from pricesieve.scratch import checkpoint

SCREEN_FIELDS = "screen string, top_incr bigint, top_std bigint, ascending_std boolean, ascending_incr boolean"
VOLATILITY_SIDES = {"calm": True, "volatile": False}
GROWTH_SIDES = {"best": False, "worst": True}


@dataclass(frozen=True)
class Screen:
    """Selects the top ``top_incr`` instruments by growth, from the ``top_std`` most volatile if that is set.

    ``ascending_std`` selects the lowest volatility instead, and ``ascending_incr`` the lowest growth.
    """

    screen: str
    top_incr: int
    top_std: int | None = None
    ascending_std: bool = False
    ascending_incr: bool = False

    @property
    def width(self) -> int:
        """The shortlist size: the number of instruments that pass the first stage."""
        return self.top_incr if self.top_std is None else self.top_std

    @property
    def title(self) -> str:
        """The screen in a few words, such as ``Min std 20, max incr``."""
        growth_label = "min incr" if self.ascending_incr else "max incr"
        if self.top_std is None:
            return growth_label.capitalize()
        return f"{'Min' if self.ascending_std else 'Max'} std {self.top_std}, {growth_label}"


def build_standard_screens(top_std: int, top_incr: int) -> tuple[Screen, ...]:
    """Build the top-growth screens for the least volatile, the most volatile, and all instruments."""
    return (
        Screen("calm", top_incr, top_std, ascending_std=True),
        Screen("volatile", top_incr, top_std),
        Screen("growth", top_incr),
    )


def _sort_key(statistic: Column, ascending: Column) -> Column:
    """Return an ascending sort key for the requested direction. A null ``ascending`` means descending."""
    return when(ascending, statistic).otherwise(-statistic)


def _top_n_by_key(
    rows: DataFrame, by: Sequence[str], key: Column, limit: int, name: str
) -> DataFrame:
    keyed_df = rows.withColumn("_key", key).withColumn(
        "_key", round_for_comparison("_key")
    )
    return top_rows(keyed_df, by, [asc_nulls_last("_key"), "figi"], limit, name).drop(
        "_key"
    )


def run_screens(
    candidates: DataFrame, by: Sequence[str], max_shortlist_size: int
) -> DataFrame:
    """Screen each group using the settings in its columns, which are named after the fields of ``Screen``.

    ``max_shortlist_size`` is the largest first-stage limit of any group. Adds ``rank`` and the first-stage
    ``shortlist_rank``. The second stage ranks only the shortlist and needs no additional shuffle.
    """
    growth_key = _sort_key(col("total_incr"), col("ascending_incr"))
    volatility_key = _sort_key(col("std_incr_rate"), col("ascending_std"))
    shortlist_key = when(col("top_std").isNull(), growth_key).otherwise(volatility_key)
    shortlist = _top_n_by_key(
        candidates, by, shortlist_key, max_shortlist_size, "shortlist_rank"
    )
    shortlist = shortlist.where(
        col("shortlist_rank") <= coalesce("top_std", "top_incr")
    )
    return _top_n_by_key(shortlist, by, growth_key, max_shortlist_size, "rank").where(
        col("rank") <= col("top_incr")
    )


def apply_screens(
    stats: DataFrame, screens: Sequence[Screen], by: Sequence[str]
) -> DataFrame:
    """Run several screens on each group in a single pass over the statistics."""
    candidates = stats.select(
        "*", inline(struct_array_literal(map(asdict, screens), SCREEN_FIELDS))
    )
    return run_screens(
        candidates, [*by, "screen"], max(screen.width for screen in screens)
    )


def rank_extremes(
    stats: DataFrame,
    statistic: str,
    sides: Mapping[str, bool],
    size: int,
    by: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Return the top ``size`` instruments by ``statistic`` per group and side, adding ``side`` and ``rank``.

    ``sides`` maps each side's name to whether it sorts in ascending order.
    """
    settings = [
        {"side": side, "ascending": ascending} for side, ascending in sides.items()
    ]
    exploded_df = stats.select(
        "*", inline(struct_array_literal(settings, "side string, ascending boolean"))
    )
    key = _sort_key(col(statistic), col("ascending"))
    return _top_n_by_key(exploded_df, [*by, "side"], key, size, "rank").drop(
        "ascending"
    )


def build_volatility_shortlists(
    stats: DataFrame, size: int, by: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Shortlist each group's least and most volatile instruments for reranking, adding ``std_side`` and ``std_rank``."""
    shortlists = rank_extremes(stats, "std_incr_rate", VOLATILITY_SIDES, size, by)
    return shortlists.withColumnsRenamed({"side": "std_side", "rank": "std_rank"})


def rank_all(
    rows: DataFrame, by: Sequence[str], statistic: str, name: str = "rank"
) -> DataFrame:
    """Rank all instruments in each group by ``statistic``, descending."""
    # The sort samples its input first, so checkpoint to avoid computing the statistics twice.
    keyed_df = checkpoint(rows.withColumn("_key", round_for_comparison(statistic)))
    return number_rows(keyed_df, by, [desc_nulls_last("_key"), "figi"], name).drop(
        "_key"
    )


def rank_monthly_leaders(monthly_stats: DataFrame, size: int) -> DataFrame:
    """Return the top instruments by growth per month and market, with ``previous_rank`` even if it exceeds ``size``."""
    ranked_df = rank_all(
        monthly_stats.select("month", *MARKET_KEYS, "figi", "total_incr"),
        ["month", *MARKET_KEYS],
        "total_incr",
    )
    month_window = Window.partitionBy("figi").orderBy("month")
    first_day = to_date("month", "yyyy-MM")
    is_consecutive = add_months(lag(first_day).over(month_window), 1) == first_day
    previous_rank = when(is_consecutive, lag("rank").over(month_window))
    return ranked_df.withColumn("previous_rank", previous_rank).where(
        col("rank") <= size
    )


def run_requested_screens(
    catalog: DataFrame, candles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ranked results of every requested screen. Invalid or unmatched requests produce no rows."""
    has_valid_limits = (col("top_incr") >= 1) & (coalesce("top_std", lit(1)) >= 1)
    valid_requests = requests.where(
        has_valid_limits & (col("date_from") < col("date_to"))
    ).withColumn("currency", lower("currency"))
    shortlist_size = coalesce("top_std", "top_incr")
    is_large = shortlist_size > get_window_group_limit(requests.sparkSession)
    max_small_size, max_large_size = valid_requests.agg(
        F.max(when(~is_large, shortlist_size)), F.max(when(is_large, shortlist_size))
    ).first()
    stats = compute_requested_stats(catalog, candles, valid_requests)
    # Only requests whose limit is too large to push down before the shuffle need a full sort.
    stats = checkpoint(stats) if max_large_size else stats
    ranked_df = run_screens(stats.where(~is_large), ["request_id"], max_small_size or 1)
    if max_large_size:
        ranked_df = ranked_df.unionByName(
            run_screens(stats.where(is_large), ["request_id"], max_large_size)
        )
    return ranked_df.join(catalog.select("figi", "name"), "figi")
