"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def distance_km(origin: str, destination: str) -> Column:
    """Return the great-circle distance between two `latitude`/`longitude` struct columns.

    Coordinates are in degrees. Returns null if any is null, and exactly 0 for identical points.
    """
    haversine = (
        f"pow(sin(radians({destination}.latitude - {origin}.latitude) / 2), 2)"
        f" + cos(radians({origin}.latitude)) * cos(radians({destination}.latitude))"
        f" * pow(sin(radians({destination}.longitude - {origin}.longitude) / 2), 2)"
    )
    # Floating-point error can push the term just below 0, or just above 1 for antipodal points.
    return F.expr(
        f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt(abs({haversine}))), pi() / 2)"
    )
