"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_central_angle(lat1, lon1, lat2, lon2) -> Column:
    """Central angle in radians between two points given in degrees (NULL if any is NULL).

    The haversine term is clamped at 1 so that rounding error on near-antipodal points cannot
    push ``asin`` out of its domain.
    """
    c = [F.col(x) if isinstance(x, str) else x for x in (lat1, lon1, lat2, lon2)]
    la1, lo1, la2, lo2 = c
    h = (F.pow(F.sin(F.radians(la2 - la1) / 2), 2)
         + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(F.sin(F.radians(lo2 - lo1) / 2), 2))
    root = F.sqrt(h)
    return 2 * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km on a sphere of the given radius."""
    return F.lit(radius) * haversine_central_angle(lat1, lon1, lat2, lon2)
