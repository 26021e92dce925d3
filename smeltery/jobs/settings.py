"""Reference dates and load timestamps used by the built-in jobs."""

import datetime as dt

AS_OF = dt.date(2025, 1, 1)
FIRST_LOAD = dt.datetime(2025, 1, 1)
SECOND_LOAD = dt.datetime(2025, 1, 2)
THIRD_LOAD = dt.datetime(2025, 1, 3)
# The day after the last of the nightly deliveries that follow `AS_OF`.
NIGHTLY_AS_OF = dt.date(2026, 1, 1)

# Models train on orders before these dates; later orders are held out for evaluation.
MODEL_CUTOFF = dt.date(2024, 7, 1)
FORECAST_START = dt.date(2024, 9, 30)
