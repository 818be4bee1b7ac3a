"""Geospatial expressions for points, distances and coordinate formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    concat,
    cos,
    format_string,
    lit,
    radians,
    regexp_replace,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build a point struct with longitude as `x` and latitude as `y`."""
    return struct(longitude.alias("x"), latitude.alias("y"))


def is_on_globe(longitude: Column, latitude: Column) -> Column:
    """Check whether both coordinates are present and in range. Never returns null."""
    return coalesce(
        longitude.between(-180, 180) & latitude.between(-90, 90), lit(False)
    )


def haversine(delta_lon: Column, delta_lat: Column, cos_lat_product: Column) -> Column:
    """Compute the haversine term, which increases with distance.

    Takes the coordinate differences in degrees and the product of the latitudes' cosines.
    """
    half_radians_per_degree = math.pi / 360
    return F.pow(
        sin(delta_lat * half_radians_per_degree), 2.0
    ) + cos_lat_product * F.pow(sin(delta_lon * half_radians_per_degree), 2.0)


def haversine_to_km(haversine_term: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine_term))


def cos_degrees(angle: Column) -> Column:
    return cos(radians(angle))


def great_circle_km(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Compute the great-circle distance in km between two points given in degrees."""
    cos_lat_product = cos_degrees(latitude_a) * cos_degrees(latitude_b)
    return haversine_to_km(
        haversine(longitude_b - longitude_a, latitude_b - latitude_a, cos_lat_product)
    )


def _format_decimal(number: Column) -> Column:
    formatted = when(number.isNotNull(), format_string("%.20f", number))
    return regexp_replace(formatted, r"(?<=\d)0+\z", "")


def format_coordinates(latitude: Column, longitude: Column) -> Column:
    """Format `latitude,longitude` for routing requests, at full precision and without scientific notation."""
    return concat(_format_decimal(latitude), lit(","), _format_decimal(longitude))
