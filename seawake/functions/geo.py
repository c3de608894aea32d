"""Bounding boxes and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box with all four edges inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        return (lat >= self.lat_min) & (lat <= self.lat_max) & \
            (lon >= self.lon_min) & (lon <= self.lon_max)


# The operations area: latitude 12 to 28 north, longitude 50 to 65 east.
DEFAULT_BOX = Box(12.0, 28.0, 50.0, 65.0)


def in_box_columns(lat: Column, lon: Column, lat_min: Column, lat_max: Column,
                   lon_min: Column, lon_max: Column) -> Column:
    """Box test with the edges taken from columns (used for joins with area tables)."""
    return (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max)


def truncated_cell(degrees: Column, cell: int = 2) -> Column:
    """Lower edge of a dashboard grid cell: degrees / cell truncated toward zero, times cell."""
    return ((degrees / F.lit(cell)).try_cast("int") * F.lit(cell)).cast("int")


def floor_cell(degrees: Column, cell: float) -> Column:
    """Lower edge of a heatmap cell: floor(degrees / cell) * cell."""
    return (F.floor(degrees / F.lit(cell)) * F.lit(cell)).cast("double")


EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance between two places on a sphere; equal places are 0 apart."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def longitude_reach(lat: Column, km: float) -> Column:
    """Degrees of longitude by which a place within ``km`` can differ; all around where a pole is in reach."""
    share = math.sin(km / EARTH_RADIUS_KM) / F.cos(F.radians(lat))
    return F.when(share < 1, F.degrees(F.asin(share))).otherwise(180.0)
