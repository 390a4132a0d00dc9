"""Great-circle distance by the spherical law of cosines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371000.0


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points given in degrees.

    c = sin(latA) sin(latB) + cos(latA) cos(latB) cos(lonA - lonB), clamped to
    [-1, 1] so rounding never pushes acos out of its domain.
    """
    pa, pb = F.radians(lat_a), F.radians(lat_b)
    c = F.sin(pa) * F.sin(pb) + F.cos(pa) * F.cos(pb) * F.cos(F.radians(lon_a) - F.radians(lon_b))
    # least/greatest skip nulls, so a missing coordinate is kept null explicitly.
    clamped = F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c)))
    metres = F.lit(EARTH_RADIUS_M) * F.acos(clamped)
    # Rounding leaves c a hair under 1 for identical points; their distance is 0.
    same = (lat_a == lat_b) & (lon_a == lon_b)
    return F.when(same, F.lit(0.0)).otherwise(metres)
