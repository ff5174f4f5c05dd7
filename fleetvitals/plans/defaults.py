"""Default timestamps for the predefined queries. Time is always passed in, never read from the system clock."""

from datetime import datetime

# Reference time for age and retention calculations.
AS_OF = datetime(2024, 3, 5, 0, 0, 20)
# Reference time for a subsequent job run, three days later.
LATER_AS_OF = datetime(2024, 3, 8, 0, 0, 20)
# Boundary between the baseline and current periods of a comparison.
CURRENT_PERIOD_FROM = datetime(2024, 2, 29)
# Training cutoff: models train on earlier data and predict the rest.
TRAIN_BEFORE = datetime(2024, 3, 2)
# Target time for file size forecasts.
FORECAST_AT = datetime(2024, 4, 4)
# Ingestion cutoff for the initial load of a rollup that is later refreshed.
FIRST_LOAD_BEFORE = datetime(2024, 3, 1, 10, 10)
