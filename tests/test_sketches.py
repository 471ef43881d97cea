import math

from pricesieve.plans import quality, quality_sql, statistics, statistics_sql
from tests.comparing import collect_sorted_rows, run_sql


def test_approx_active_instrument_counts_are_within_five_percent(spark, sample_dir):
    approx_rows = collect_sorted_rows(
        quality.approx_active_instruments(spark, sample_dir)
    )
    exact_rows = collect_sorted_rows(
        run_sql(sample_dir, quality_sql.EXACT_ACTIVE_INSTRUMENTS)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 1)
            for estimate, count in zip(approx_row[2:], exact_row[2:])
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    select_clause = (
        "SELECT kind, currency, strftime(dt, '%Y-%m'), list(move ORDER BY move)"
    )
    exact_rows = collect_sorted_rows(
        run_sql(
            sample_dir,
            f"{select_clause} FROM ({statistics_sql.MARKET_MOVES}) GROUP BY ALL",
        )
    )
    for approx_row, (*group_key, moves) in zip(
        collect_sorted_rows(statistics.approx_ratio_quantiles(spark, sample_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:4] == (*group_key, len(moves))
        assert list(approx_row[4:]) == sorted(approx_row[4:])
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), approx_row[4:]):
            min_rank = math.floor((quantile - 0.005) * len(moves)) - 1
            max_rank = math.ceil((quantile + 0.005) * len(moves))
            assert (
                moves[max(min_rank, 0)]
                <= estimate
                <= moves[min(max_rank, len(moves) - 1)]
            )
