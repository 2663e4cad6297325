"""Default run times and dates for jobs.

Jobs never read the system clock, so runs are reproducible. A scheduler passes its own times.
"""

from __future__ import annotations

from datetime import date, datetime

# The morning run after the latest period close, and the last business day it covers.
RUN_TIME = datetime(2025, 3, 1, 6)
LAST_DAY = date(2025, 2, 28)

# The runs leading up to RUN_TIME.
DAILY_RUNS = (
    datetime(2025, 2, 22, 6),
    datetime(2025, 2, 25, 6),
    datetime(2025, 2, 28, 6),
)
FILE_REFRESHES = (datetime(2025, 2, 10), datetime(2025, 2, 17), datetime(2025, 2, 24))
CHECK_RUNS = {
    datetime(2025, 1, 31, 6): "prod",
    datetime(2025, 2, 14, 6): "default",
    RUN_TIME: "prod",
}

# The first day of the web order feed.
FEED_START = date(2025, 1, 1)
