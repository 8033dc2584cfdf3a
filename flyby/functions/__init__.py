"""Column expressions shared by every job; all run inside the JVM (no Python UDFs)."""

from flyby.functions.names import clean_name
from flyby.functions.time import (
    epoch_ms_to_instant,
    epoch_ms_to_wall_clock,
    utc_date,
    utc_wall_clock,
    utc_year,
)
from flyby.functions.units import (
    AU_KM,
    LUNAR_DISTANCE_KM,
    MILE_KM,
)

__all__ = [
    "AU_KM",
    "LUNAR_DISTANCE_KM",
    "MILE_KM",
    "clean_name",
    "epoch_ms_to_instant",
    "epoch_ms_to_wall_clock",
    "utc_date",
    "utc_wall_clock",
    "utc_year",
]
