"""Points on the earth as a sphere: unit vectors, so that no border or pole is special, and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """``x``, ``y`` and ``z`` of a point on the unit sphere."""
    phi, lam = F.radians(latitude), F.radians(longitude)
    return [(F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z")]


def chord(km: float) -> float:
    """Straight distance on the unit sphere of points ``km`` apart on the earth's surface."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance, also exact for points close together."""
    across = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2)
    along = F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    part = across + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def usable_position(latitude: Column, longitude: Column) -> Column:
    """True for coordinates on the globe; missing ones are none."""
    return F.coalesce(latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0), F.lit(False))
