"""Coordinate lookups and distances between named locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

CoordinatesByCode = Mapping[str, Sequence[float]]


def lookup_coordinates(code: Column, coordinates: CoordinatesByCode) -> Column:
    """Look up `lat` and `lon` by location code, converting degrees to radians. Unknown codes return null."""
    points = [
        F.struct(F.radians(F.lit(lat)).alias("lat"), F.radians(F.lit(lon)).alias("lon"))
        for lat, lon in coordinates.values()
    ]
    codes = F.array(*map(F.lit, coordinates)).cast("array<string>")
    lookup_map = F.map_from_arrays(
        codes, F.array(*points).cast("array<struct<lat:double,lon:double>>")
    )
    return F.try_element_at(lookup_map, code)


def great_circle_km(origin: Column, target: Column) -> Column:
    """Return the haversine distance in kilometers between two points from `lookup_coordinates`."""

    def haversine(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), 2)

    cos_lat_product = F.cos(origin["lat"]) * F.cos(target["lat"])
    hav_angle = haversine(target["lat"] - origin["lat"]) + cos_lat_product * haversine(
        target["lon"] - origin["lon"]
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
