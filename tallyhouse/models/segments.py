"""K-means segmentation of paying users by order count and average order value.

Centroids are initialised from a fixed-size histogram of the users. This leaves little for the
iterations over the full dataset to correct, and keeps the result from depending on a single
random initialisation or on how the rows are partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import get_registered_paid_orders
from tallyhouse.functions.money import exact_sum, is_finite
from tallyhouse.workspace import materialize_measured

_AXES = ("log_orders", "log_mean_value")
_CELLS_PER_AXIS = 64
_HISTOGRAM_STARTS = 10

# Refinement stops when an iteration reassigns at most this fraction of users.
_CONVERGENCE_THRESHOLD = 0.005


def segment_users(orders: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each paying user's features (`log_orders`, `log_mean_value`) and zero-based `segment`.

    Only orders with a positive value are included. All segments are used if there are enough
    distinct points.
    """
    valid_orders = (
        get_registered_paid_orders(orders)
        .filter(is_finite("total_amount"))
        .filter("total_amount > 0")
    )
    totals = valid_orders.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        exact_sum("total_amount").alias("spent"),
        F.min("total_amount").alias("smallest"),
    )
    # Clamp the mean to the minimum order value, as amounts under a millionth can round to zero.
    features = totals.selectExpr(
        "user_id",
        "ln(orders) AS log_orders",
        "ln(greatest(double(spent) / orders, smallest)) AS log_mean_value",
    )
    users, feature_ranges = materialize_measured(
        features, **{axis: F.max(axis) - F.min(axis) for axis in _AXES}
    )
    if feature_ranges[_AXES[0]] is None:
        return users.withColumn("segment", F.lit(0))

    bins = [
        F.floor(F.col(axis) * _CELLS_PER_AXIS / max(feature_ranges[axis], 1e-9))
        for axis in _AXES
    ]
    histogram = users.groupBy(*bins).agg(F.count("*"), *map(F.avg, _AXES))
    bin_stats = np.array(sorted(histogram.collect()))[:, len(_AXES) :]
    centroids = _refine_centroids(
        users,
        _fit_histogram(bin_stats[:, 1:], bin_stats[:, 0], num_segments),
        num_segments,
    )
    return users.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _fit_histogram(
    points: np.ndarray, weights: np.ndarray, num_segments: int
) -> list[list[float]]:
    """Return the centroids from the best of several weighted k-means runs on the histogram bins."""
    rng = np.random.default_rng(0)
    num_clusters = min(num_segments, len(points))
    runs = []
    for _ in range(_HISTOGRAM_STARTS):
        centroids = rng.choice(
            points, num_clusters, replace=False, p=weights / weights.sum()
        )
        inertia = np.inf
        while True:
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            previous_inertia = inertia
            inertia = weights @ distances.min(axis=1)
            if inertia >= previous_inertia:
                break
            assignments = distances.argmin(axis=1)
            for segment in np.unique(assignments):
                mask = assignments == segment
                centroids[segment] = np.average(
                    points[mask], axis=0, weights=weights[mask]
                )
        runs.append((inertia, sorted(centroids.tolist())))
    return min(runs)[1]


def _refine_centroids(
    users: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Run k-means iterations over all users until the segment assignments converge.

    Empty clusters are reseeded at the points farthest from their nearest centroid.
    """
    previous_centroids = None
    while True:
        segment = _nearest_centroid(centroids)["segment"]
        is_reassigned = (
            segment != _nearest_centroid(previous_centroids)["segment"]
            if previous_centroids
            else F.lit(True)
        )
        cluster_stats = sorted(
            users.groupBy(segment.alias("segment"))
            .agg(
                F.count("*").alias("users"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, _AXES)).alias("mean"),
            )
            .collect()
        )
        means = [row.mean for row in cluster_stats]
        if len(cluster_stats) < num_segments:
            reseeded = _reseed_empty_clusters(users, means, num_segments)
            if len(reseeded) < num_segments:
                return reseeded
            previous_centroids, centroids = None, reseeded
        elif sum(row.moved for row in cluster_stats) <= _CONVERGENCE_THRESHOLD * sum(
            r.users for r in cluster_stats
        ):
            return previous_centroids
        else:
            previous_centroids, centroids = centroids, means


def _reseed_empty_clusters(
    users: DataFrame, means: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Pad `means` to `num_segments` centroids using the farthest points.

    If there are at most `num_segments` distinct points, return those points instead.
    """
    distinct_points = users.select(*_AXES).distinct()
    farthest = distinct_points.orderBy(
        F.desc(_nearest_centroid(means)["distance"]), *_AXES
    ).take(num_segments + 1)
    points = [list(row) for row in farthest]
    return (
        sorted(points)
        if len(points) <= num_segments
        else (means + points)[:num_segments]
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""

    def build_distance_expr(segment: int, centroid: list[float]) -> str:
        distance = " + ".join(
            f"pow({axis} - {coord!r}D, 2)" for axis, coord in zip(_AXES, centroid)
        )
        return f"struct({distance} AS distance, {segment} AS segment)"

    candidates = ", ".join(
        build_distance_expr(segment, centroid)
        for segment, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates}))")
