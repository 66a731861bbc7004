"""Default dates for the built-in queries.

The dates are fixed rather than read from the system clock so that query results
are reproducible. The CLI defaults to today instead.
"""

from datetime import date, datetime

# Reference date for age, recency and future-date checks.
AS_OF = date(2025, 4, 1)

# Load timestamp written to the cleaned rows.
LOAD_TIME = datetime(2025, 4, 1)

# Models train on orders before this date and are compared with the actuals that follow.
TRAINING_CUTOFF = date(2024, 7, 1)
