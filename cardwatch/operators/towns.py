"""Nearest-town spatial join and per-town payment metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from cardwatch.functions import geo
from cardwatch.functions.labels import is_anomaly
from cardwatch.functions.numbers import is_finite
from cardwatch.functions.planning import pushdown_barrier
from cardwatch.operators.skew import salted_join

_CUBE_KEYS = ["cube_x", "cube_y", "cube_z"]


def with_nearest_town(
    payments: DataFrame, towns: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Add the nearest `town_id` to each payment, dropping payments with no town within `max_km`.

    Towns are indexed on a 3D grid and replicated to neighbouring cubes, so each payment is compared
    only with the candidates for its own cube. The join is salted to handle skew in large cities.
    """
    cube_size = max_km / geo.EARTH_RADIUS_KM
    cube_indices = {
        name: floor(axis / cube_size)
        for name, axis in zip(_CUBE_KEYS, geo.unit_vector(geo.geo_point()))
    }
    town_cubes = towns.filter(is_finite(col("latitude")) & is_finite(col("longitude")))
    for name, index in cube_indices.items():
        town_cubes = town_cubes.withColumn(
            name, explode(sequence(index - 1, index + 1))
        )
    town = struct("town_id", "latitude", "longitude")
    towns_by_cube = town_cubes.groupBy(xxhash64(*_CUBE_KEYS).alias("cube")).agg(
        collect_set(town).alias("towns")
    )

    def build_distance_struct(town: Column) -> Column:
        km = geo.distance_km(geo.geo_point(), town)
        return struct(km.alias("km"), town["town_id"].alias("town_id"))

    indexed_payments = payments.filter(geo.has_valid_coordinates()).withColumn(
        "cube", xxhash64(*cube_indices.values())
    )
    candidates = salted_join(indexed_payments, towns_by_cube, "cube")
    nearest = pushdown_barrier(array_min(transform("towns", build_distance_struct)))
    matched = candidates.withColumn("nearest", nearest).filter(
        col("nearest.km") <= max_km
    )
    return matched.select(*payments.columns, "nearest.town_id")


def summarize_town_activity(payments: DataFrame, towns: DataFrame) -> DataFrame:
    """Return payment, distinct card and labelled anomaly counts and the anomaly rate per town."""
    totals = (
        with_nearest_town(payments, towns)
        .groupBy("town_id")
        .agg(
            count("*").alias("n_payments"),
            count_distinct("card_id").alias("n_cards"),
            count_if(is_anomaly()).alias("n_anomalies"),
        )
    )
    town_stats = (
        towns.select("town_id", "town_name").join(totals, "town_id", "left").fillna(0)
    )
    return town_stats.withColumn(
        "anomaly_rate", try_divide("n_anomalies", "n_payments")
    )
