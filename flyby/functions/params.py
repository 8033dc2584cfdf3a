"""Query parameters given as text, turned into zone-independent literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str | datetime) -> Column:
    """A ``TIMESTAMP`` literal for a UTC wall-clock time such as ``'2022-01-01 00:00:00'``.

    The literal is built from microseconds since the epoch, so it denotes the same
    instant under every session time zone.
    """
    dt = text if isinstance(text, datetime) else datetime.fromisoformat(str(text))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
