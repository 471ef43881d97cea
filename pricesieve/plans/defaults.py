"""Default job parameters. Dates are fixed so that runs are reproducible."""

from datetime import UTC, datetime

from pricesieve.periods import Period

ANALYSIS_DAY = datetime(2021, 11, 1, tzinfo=UTC)
ETF_DUE = ANALYSIS_DAY.replace(hour=5)
STOCK_DUE = ANALYSIS_DAY.replace(hour=5, minute=30)

FOUR_YEARS = Period.before(ANALYSIS_DAY, 4 * 365)
ONE_YEAR = Period.before(ANALYSIS_DAY, 365)
SIXTY_DAYS = Period.before(ETF_DUE, 60)

TEST_SHARE = 0.2
