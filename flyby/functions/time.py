"""Time handling that does not depend on the session time zone.

Stored approach times are instants (``TIMESTAMP``).  Reports show them as UTC wall-clock
times (``TIMESTAMP_NTZ``) and group them by UTC day or year.  Casting an instant to
``TIMESTAMP_NTZ`` or calling ``to_date`` on it follows ``spark.sql.session.timeZone``, so
these helpers add the instant's microseconds since the epoch to the zone-less epoch
instead: the result is the same under every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant ``ts`` as a zone-less UTC wall-clock timestamp, microseconds kept."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of the instant ``ts``."""
    return F.to_date(utc_wall_clock(ts))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of the instant ``ts``."""
    return F.year(utc_wall_clock(ts))


def _whole_seconds(epoch_ms: Column | str) -> Column:
    # Integer division truncating toward zero: -1500 ms gives -1 s.
    ms = _col(epoch_ms).cast("long")
    return ((ms - ms % 1000) / 1000).cast("long")


def epoch_ms_to_instant(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds to an instant in whole seconds, truncated toward zero."""
    return F.timestamp_seconds(_whole_seconds(epoch_ms))


def epoch_ms_to_wall_clock(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC wall-clock time in whole seconds, truncated toward zero."""
    return F.timestamp_add("SECOND", _whole_seconds(epoch_ms), F.expr(_NTZ_EPOCH))
