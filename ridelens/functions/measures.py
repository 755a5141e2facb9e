"""Arithmetic on trip measures: deviation from a mean, distance, speed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_deviation(x: Column | str, base: Column | str) -> Column:
    """(x - base) / base * 100, unrounded; NULL when either side is NULL or base is 0.

    The order subtract, divide, multiply is kept so results are reproducible
    bit for bit by any engine that evaluates the same expression.
    """
    return F.try_divide(_col(x) - _col(base), _col(base)) * F.lit(100)


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def speed_kmh(distance_km: Column | str, duration_seconds: Column | str) -> Column:
    """Average speed; NULL unless the duration is positive and the distance known."""
    d = _col(duration_seconds)
    return F.when(d > 0, _col(distance_km) / (d / F.lit(3600.0)))
