"""Great-circle and planar distances as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.functions.numeric import round_even

# Mean Earth radius (IUGG), in km and in metres.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8

# Origin of the local planar projection (degrees) and its false easting (metres).
PROJECTION_ORIGIN_LAT = 11.045706877864594
PROJECTION_ORIGIN_LON = 77.01213631503671
PROJECTION_FALSE_EASTING_M = 500000.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; the inner term is clamped to [0, 1].

    NULL when any coordinate is NULL.
    """
    la1, lo1, la2, lo2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    dphi = F.radians(la2 - la1)
    dlam = F.radians(lo2 - lo1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(F.sin(dlam / 2), 2)
    # greatest/least skip NULLs, so clamp with CASE to keep a NULL coordinate NULL
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def haversine_km_r3(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance rounded half-even to 3 decimals (the standard distance)."""
    return round_even(haversine_km(lat1, lon1, lat2, lon2, radius_km), 3)


def unit_vector(lat, lon) -> list[Column]:
    """The place on a globe of radius 1, as x, y and z."""
    la, lo = F.radians(_c(lat)), F.radians(_c(lon))
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def chord_km_r3(a: list[Column], b: list[Column], radius_km: float = EARTH_RADIUS_KM) -> Column:
    """``haversine_km_r3`` between two unit vectors.

    A quarter of the squared chord is the haversine term, so a pair needs no sine or cosine.
    """
    dx, dy, dz = (p - q for p, q in zip(a, b))
    h = (dx * dx + dy * dy + dz * dz) * 0.25
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return round_even(F.lit(2.0 * radius_km) * F.asin(F.sqrt(h)), 3)


def project_x(lon) -> Column:
    """Easting in metres of the local equirectangular projection."""
    import math

    k = EARTH_RADIUS_M * math.cos(math.radians(PROJECTION_ORIGIN_LAT))
    return F.lit(k) * F.radians(_c(lon) - F.lit(PROJECTION_ORIGIN_LON)) + F.lit(PROJECTION_FALSE_EASTING_M)


def project_y(lat) -> Column:
    """Northing in metres of the local equirectangular projection."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_c(lat) - F.lit(PROJECTION_ORIGIN_LAT))
