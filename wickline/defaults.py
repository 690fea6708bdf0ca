"""Default query parameters. Each can be overridden per call or on the command line."""

from datetime import date, datetime

# Reference time for freshness checks.
AS_OF = datetime(2024, 7, 2, 6)

# Time of the first run when replaying monitored daily runs.
FIRST_RUN = datetime(2024, 7, 1, 6)

# End date for trailing periods.
LAST_DATE = date(2024, 6, 30)

# Last date whose outcomes may be used to train forecasts.
TRAINING_END = date(2024, 5, 31)

# First and last month-start cutoffs for point-in-time queries.
FIRST_CUTOFF = date(2023, 8, 1)
LAST_CUTOFF = date(2024, 8, 1)

# Ticker for symbol history lookups, and the benchmark coin that other coins are quoted in.
SYMBOL = "ZRVQ"
BENCHMARK_COIN = "zorvanth"
