"""Business codes and default dates shared by the jobs."""

import datetime as _dt

# Business date the jobs run for when none is given.
DEFAULT_DAY = _dt.date(2025, 10, 16)
# First day of the activity window (start of user history and traffic backfills).
HISTORY_START = _dt.date(2025, 9, 1)
# Partition of rows that are still open (unfinished orders, current user versions).
OPEN_END = _dt.date(9999, 12, 31)

# Order status codes.
ORDER_CREATED = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_FINISHED = "1004"

# Payment status codes.
PAYMENT_SUCCESS = "1602"
PAYMENT_FAILED = "1603"
