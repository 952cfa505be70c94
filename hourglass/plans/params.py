"""Default parameters of the scheduled audit jobs."""

import datetime as dt

# Audit range of the scheduled jobs: the year ending 1 July 2025, both ends inclusive.
AUDIT_START = dt.date(2024, 7, 1)
AUDIT_END = dt.date(2025, 7, 1)

# Day the default trailing-year view ends on.
TRAILING_AS_OF = dt.date(2025, 12, 31)

# Month ends tracked by the rolling-year leader job.
ROLLING_FIRST_AS_OF = dt.date(2023, 12, 31)
ROLLING_LAST_AS_OF = dt.date(2025, 12, 31)
