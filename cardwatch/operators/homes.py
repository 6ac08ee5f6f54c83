"""Estimate each user's home as the location that minimizes total distance to their payments.

Unlike the mean of the coordinates, this geometric median is robust to outliers like distant fraud.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, percentile_approx, sqrt

from cardwatch.functions import geo
from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed

_AXES = ("x", "y", "z")
_HOME_SCHEMA = "user_id BIGINT, home_lat DOUBLE, home_lon DOUBLE"

# Maximum cell size as a fraction of its distance from the user's approximate centre.
_CELL_SIZE_RATIO = 1 / 16
# Angles below this, a few millimetres, are treated as zero.
_EPSILON = 1e-9
_MEDOID_TOLERANCE = 0.004
_DISTANCES_PER_STEP = 100_000
_MAX_ITERATIONS = 50


def estimate_home_locations(payments: DataFrame) -> DataFrame:
    """Return each user's estimated home, payment count and total payment distance from home."""
    locations = payments.filter(geo.has_valid_coordinates()).select(
        "seq", "user_id", "latitude", "longitude"
    )
    homes = (
        _aggregate_into_cells(locations)
        .groupBy("user_id")
        .applyInArrow(_estimate_user_home, _HOME_SCHEMA)
    )
    km = geo.distance_km(geo.geo_point(), geo.geo_point("home_lat", "home_lon"))
    return (
        salted_join(locations, checkpointed(homes), "user_id")
        .groupBy("user_id", "home_lat", "home_lon")
        .agg(count("*").alias("n_payments"), F.sum(km).alias("total_km"))
        .select("user_id", "n_payments", "home_lat", "home_lon", "total_km")
    )


def _aggregate_into_cells(locations: DataFrame) -> DataFrame:
    """Aggregate each user's locations into weighted grid cells that double in size with distance.

    The error stays proportional to the distances being summed. Regardless of payment count, a user
    has at most a few thousand cells at each of about thirty grid resolutions.
    """
    points = locations.withColumns(dict(zip(_AXES, geo.unit_vector(geo.geo_point()))))
    centres = points.groupBy("user_id").agg(
        *(percentile_approx(axis, 0.5, 100).alias(f"mid_{axis}") for axis in _AXES)
    )
    offsets = {axis: col(axis) - col(f"mid_{axis}") for axis in _AXES}
    distance = sqrt(sum(offset * offset for offset in offsets.values()))
    cell_size = F.pow(2, floor(log2(distance + _EPSILON))) * _CELL_SIZE_RATIO
    cell_keys = [
        floor(offset / col("side")).alias(f"at_{axis}")
        for axis, offset in offsets.items()
    ]
    # Checkpoint the centres because approximate percentiles can change when a task is rerun.
    return (
        salted_join(points, checkpointed(centres), "user_id")
        .withColumn("side", cell_size)
        .groupBy("user_id", "side", *cell_keys)
        .agg(count("*").alias("weight"), *(F.sum(axis).alias(axis) for axis in _AXES))
        .select("user_id", "weight", *_AXES)
    )


def _estimate_user_home(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(axis, "ascending") for axis in _AXES])
    points = _normalize(np.column_stack([cells[axis].to_numpy() for axis in _AXES]))
    weights = cells["weight"].to_numpy().astype(float)
    x, y, z = _refine_geometric_median(_find_medoid(points, weights), points, weights)
    lat, lon = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return pa.table(
        {"user_id": cells["user_id"][:1], "home_lat": [lat], "home_lon": [lon]}
    )


def _find_medoid(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the point with the lowest total weighted distance, within `_MEDOID_TOLERANCE`.

    On a sphere this cost has several local minima, so every point is a candidate. Each evaluated
    point gives lower bounds on all other costs by the triangle inequality, which prunes most
    candidates without evaluating them (Newling and Fleuret, 2017).
    """
    candidates = np.random.default_rng(0).permutation(len(points))
    batch_size = max(1, _DISTANCES_PER_STEP // len(points))
    medoid, min_cost = None, np.inf
    lower_bounds = np.zeros(len(points))
    while len(candidates):
        batch = points[candidates[:batch_size]]
        candidates = candidates[batch_size:]
        angles = _angular_distances(points, batch[:, None])
        costs = angles @ weights
        if costs.min() < min_cost:
            medoid = batch[costs.argmin()]
            min_cost = costs.min()
        batch_bounds = np.abs(costs[:, None] - weights.sum() * angles)
        lower_bounds = np.maximum(lower_bounds, batch_bounds.max(axis=0))
        candidates = candidates[
            lower_bounds[candidates] * (1 + _MEDOID_TOLERANCE) < min_cost
        ]
    return medoid


def _refine_geometric_median(
    estimate: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere until the total distance stops decreasing."""
    angles = _angular_distances(points, estimate)
    for _ in range(_MAX_ITERATIONS):
        nonsingular = np.sin(angles) > _EPSILON
        weighted_sum = (weights[nonsingular] / np.sin(angles[nonsingular])) @ points[
            nonsingular
        ]
        if not weighted_sum.any():
            break
        new_estimate = _normalize(weighted_sum)
        new_angles = _angular_distances(points, new_estimate)
        if new_angles @ weights >= angles @ weights * (1 - 1e-6):
            break
        estimate, angles = new_estimate, new_angles
    return estimate


def _angular_distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(points - origin, axis=-1) / 2, 1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
