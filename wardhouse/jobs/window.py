"""Default run parameters: the demonstration window of the daily schedule."""

import datetime as dt

# The schedule's demonstration window: twelve daily runs.
RUN_START = dt.date(2022, 1, 1)
RUN_END = dt.date(2022, 1, 12)
# The default single run date.
RUN_DATE = dt.date(2022, 1, 5)
