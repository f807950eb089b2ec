"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

from tallyhouse.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = (
        radians(degrees) for degrees in (lat_a, lng_a, lat_b, lng_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    )
    half_chord = least(sqrt(F.abs(haversine)), lit(1.0))
    return when(
        (lat_a + lng_a + lat_b + lng_b).isNotNull(),
        2 * EARTH_RADIUS_KM * asin(half_chord),
    )
