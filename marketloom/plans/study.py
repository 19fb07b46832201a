"""Default dates and benchmark for the built-in reports."""

from datetime import date

from marketloom.market import run_time_on

BENCHMARK = "ZORQ"
# Start date for long-term analyses.
STUDY_START = date(2020, 1, 1)
RATING_YEAR = 2021
INDEX_GROWTH_START = date(2021, 1, 1)
INDEX_GROWTH_END = date(2024, 3, 15)
FORECAST_CUTOFF = date(2022, 1, 1)
VALIDATION_CUTOFFS = tuple(date(2021, month, 1) for month in (1, 4, 7, 10))
# Stocks with no trades on or after this date are treated as delisted.
STALE_BEFORE = date(2022, 2, 1)

# Dates of the trend model's first nightly run and its two latest runs.
FIRST_RUN = date(2021, 9, 1)
PREVIOUS_RUN = date(2022, 2, 5)
AS_OF = date(2022, 2, 8)
# Date of the nightly load that ingests the data received since the latest run.
LOAD_DAY = date(2022, 3, 5)
LOAD_TIME = run_time_on(LOAD_DAY)
# Completeness check threshold for datasets that may be far smaller than production.
SMALL_MARKET_MIN_ROWS = 5
