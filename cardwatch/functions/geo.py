"""Distances, speeds and grid cells. A point is a struct with `latitude` and `longitude`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def geo_point(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Build a point struct from two columns, defaulting to the payment's coordinates."""
    return struct(col(lat_col).alias("latitude"), col(lon_col).alias("longitude"))


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the haversine great-circle distance; null if either point is missing, never NaN."""
    lat1 = radians(origin["latitude"])
    lat2 = radians(destination["latitude"])
    lon1 = radians(origin["longitude"])
    lon2 = radians(destination["longitude"])
    lat_term = F.pow(sin((lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin((lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(lat1) * cos(lat2) * lon_term
    # Floating-point error can push the haversine just outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the elapsed time is not positive."""
    return when(seconds > 0, try_divide(km, seconds / 3600))


def has_valid_coordinates() -> Column:
    """Check that the payment's coordinates are in range, which often catches swapped values."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the payment's grid cell as `cell_lat` and `cell_lon` columns."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    ]


def unit_vector(point: Column) -> list[Column]:
    """Convert a point to unit-sphere x, y, z, avoiding edge cases at the poles and antimeridian."""
    lat = radians(point["latitude"])
    lon = radians(point["longitude"])
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
