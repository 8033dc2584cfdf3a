"""Unit conversions for miss distances and velocities.

The feed reports each measure in several units; the stored tables keep kilometres and
kilometres per second.  These constants are the conversion factors the feed uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres in one astronomical unit, one mean lunar distance and one statute mile.
AU_KM = 149597870.7
LUNAR_DISTANCE_KM = 384400.0
MILE_KM = 1.609344


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def km_to_au(km: Column | str) -> Column:
    return _col(km) / F.lit(AU_KM)


def km_to_lunar(km: Column | str) -> Column:
    return _col(km) / F.lit(LUNAR_DISTANCE_KM)


def km_to_miles(km: Column | str) -> Column:
    return _col(km) / F.lit(MILE_KM)


def kms_to_kmh(kms: Column | str) -> Column:
    return _col(kms) * F.lit(3600.0)


def kms_to_mph(kms: Column | str) -> Column:
    return _col(kms) * F.lit(3600.0) / F.lit(MILE_KM)
