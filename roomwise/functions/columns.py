"""Column helpers: grid cells, unit conversion, time buckets, distances.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


# Mean Earth radius (IUGG) used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micro_degrees(x: Column | str) -> Column:
    """A coordinate with at most six decimals as an exact integer count of 1e-6 degrees."""
    return F.round(_col(x) * F.lit(1_000_000.0)).cast("long")


def grid_index(x: Column | str, decimals: int = 2) -> Column:
    """Snap a coordinate to its grid cell: ``round(x, decimals)`` times 10^decimals.

    Halves go away from zero.  Working on integer micro-degrees makes the tie
    at ``x.xx5`` exact, which rounding the binary double directly does not.
    """
    m = micro_degrees(x)
    step = 10 ** (6 - decimals)
    half = step // 2
    return (F.signum(m).cast("long") * F.floor((F.abs(m) + F.lit(half)) / F.lit(step))).cast("long")


def to_fahrenheit_whole(celsius: Column | str) -> Column:
    """Celsius to whole degrees Fahrenheit: ``round(c * 9 / 5) + 32``, halves away from zero.

    The multiplication and division stay in this order so that rounding sees
    the same double value the threshold rule was written against.
    """
    return F.round(_col(celsius) * F.lit(9) / F.lit(5), 0) + F.lit(32)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a UTC TIMESTAMP_NTZ."""
    return F.to_date(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The TIMESTAMP_NTZ truncated to the hour (the session runs in UTC)."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a UTC TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3_600_000_000.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def km_to_lat_degrees(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    return math.degrees(km / radius_km)


def fixed6(x: Column | str) -> Column:
    """A number printed with exactly six decimals, no exponent and no grouping."""
    return _col(x).cast("decimal(38,6)").cast("string")


def is_unknown_place(city: Column | str) -> Column:
    """City missing, or ``unknown`` after trimming white space, ignoring case."""
    c = _col(city)
    return c.isNull() | (F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")) == F.lit("unknown"))


def batch_stamp(ts: Column | str, by_epoch_second: bool = False) -> Column:
    """Label of a landed batch: ``yyyyMMdd_HHmmss`` of its time, or its whole epoch second."""
    if by_epoch_second:
        return F.floor(F.timestamp_diff("SECOND", epoch_ntz(), _col(ts))).cast("string")
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")
