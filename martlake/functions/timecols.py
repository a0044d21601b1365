"""Time expressions that do not depend on the session time zone.

Business times are local wall-clock ``TIMESTAMP_NTZ``. The app log carries epoch milliseconds
(UTC); we shift them by a fixed offset on a zone-free epoch so the result is the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's business zone, GMT+8 (no daylight saving).
LOCAL_OFFSET_HOURS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time_from_epoch_ms(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch milliseconds (UTC) as local wall-clock ``TIMESTAMP_NTZ`` with millisecond precision."""
    shifted = _col(ts) + F.lit(offset_hours * 3_600_000)
    return F.timestamp_add("MILLISECOND", shifted, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def hour_start(t) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to its hour, staying zone-free."""
    t = _col(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0),
                                F.lit(0))


def day_of(t) -> Column:
    return F.to_date(_col(t))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def local_midnight_after(day: _dt.date) -> Column:
    """``day + 1`` at 00:00 as a ``TIMESTAMP_NTZ`` literal (zone-free)."""
    return F.lit(day + _dt.timedelta(days=1)).cast("timestamp_ntz")


def epoch_ms_of_local_midnight(day: _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch milliseconds (UTC) of local 00:00 on ``day``."""
    return ((day - _dt.date(1970, 1, 1)).days * 86_400 - offset_hours * 3_600) * 1000


def epoch_ms_in_local_days(ts, first: _dt.date | None, last: _dt.date | None) -> Column:
    """``ts`` (epoch ms) falls on local days ``first..last``: a plain range the scan can push."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (_col(ts) >= F.lit(epoch_ms_of_local_midnight(first)))
    if last is not None:
        cond = cond & (_col(ts) < F.lit(epoch_ms_of_local_midnight(last + _dt.timedelta(days=1))))
    return cond
