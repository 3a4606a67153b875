"""Great-circle geometry as plain column arithmetic (no UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadplan.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # greatest/least skip nulls, so guard explicitly: a missing coordinate
    # gives a null distance, never 0.
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def km_to_lat_degrees(km: float | Column) -> float | Column:
    """Latitude span in degrees of an arc of `km` along a meridian."""
    return km / EARTH_RADIUS_KM * (180 / math.pi)
