"""Geometric median per group: the point that minimises the mean Euclidean distance to the group's points.

Iterating over all points would take dozens of passes. Instead, each pass bins a group's points into
a bounded number of cells, finest near the current estimate, and solves the binned problem.
Replacing points with their centroid never increases the mean distance, so the binned problem also gives
a lower bound on the true minimum. An estimate is accepted only when it is within tolerance of that bound.
"""

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    hypot,
    lit,
    log,
    pandas_udf,
    sort_array,
)

from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import checkpoint_and_measure, stage

# Pickle the solver by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SECTORS = 128
_RINGS_PER_E_FOLD = 8
_DISTANCE_EPSILON = 1e-9
_MAX_PASSES = 25


def _weiszfeld_step(
    points: np.ndarray, weights: np.ndarray, estimate: complex
) -> tuple[float, float, complex]:
    """Return the mean distance from `estimate`, a lower bound on the minimum, and the next estimate.

    Points are complex numbers and weights sum to 1. Uses Weiszfeld's update with the Vardi and Zhang
    (2000) correction for an estimate that coincides with a point. The bound comes from the dual problem.
    """
    offsets = points - estimate
    distances = np.abs(offsets)
    nonzero_mask = distances > 0
    inverse_distance_weights = weights[nonzero_mask] / distances[nonzero_mask]
    descent = inverse_distance_weights @ offsets[nonzero_mask]
    mean_distance = weights @ distances
    coincident_weight = weights[~nonzero_mask].sum()
    if abs(descent) <= coincident_weight:
        return mean_distance, mean_distance, estimate
    descent *= 1 - coincident_weight / abs(descent)
    lower_bound = (mean_distance - (descent.conjugate() * (weights @ offsets)).real) / (
        1 + abs(descent)
    )
    return (
        mean_distance,
        lower_bound,
        estimate + descent / inverse_distance_weights.sum(),
    )


def weighted_median(points: np.ndarray, weights: np.ndarray) -> tuple[complex, float]:
    """Return the geometric median of a small weighted point set and a lower bound on the minimum mean distance."""
    normalised_weights = weights / weights.sum()
    estimate = 0j
    best_estimate = 0j
    min_distance = math.inf
    lower_bound = 0.0
    for _ in range(2000):
        # Convergence is slow when the median is one of the input points, so also try the nearest point.
        for candidate in (points[np.abs(points - estimate).argmin()], estimate):
            mean_distance, candidate_bound, next_estimate = _weiszfeld_step(
                points, normalised_weights, candidate
            )
            lower_bound = max(lower_bound, candidate_bound)
            if mean_distance < min_distance:
                best_estimate = candidate
                min_distance = mean_distance
        if min_distance - lower_bound <= 5e-5 * min_distance:
            break
        estimate = next_estimate
    return best_estimate, lower_bound


def _solve_binned_medians(cells: pd.Series) -> pd.DataFrame:
    """Return the offset from estimate to median and the lower bound for each group's `[east, north, weight]` cells."""
    solutions = []
    for group_cells in cells:
        east, north, weights = np.stack(group_cells).T
        offset, lower_bound = weighted_median(east + 1j * north, weights)
        solutions.append((offset.real, offset.imag, lower_bound))
    return pd.DataFrame(solutions, columns=["east", "north", "floor"])


def _evaluate_estimates(
    weighted_points: DataFrame, estimates: DataFrame, key: str
) -> DataFrame:
    """Return each estimate with its group's `weight`, exact `mean_distance` and `solution` to the binned problem."""
    east = col("spot_x") - col("x")
    north = col("spot_y") - col("y")
    weight = col("weight")
    distance = hypot(east, north)
    ring = floor(log(greatest(distance, lit(_DISTANCE_EPSILON))) * _RINGS_PER_E_FOLD)
    sector = floor(atan2(north, east) / math.tau * _SECTORS)
    cell = array(
        F.sum(weight * east) / F.sum(weight),
        F.sum(weight * north) / F.sum(weight),
        F.sum(weight),
    )
    solve_udf = pandas_udf(
        _solve_binned_medians, "east double, north double, floor double"
    )
    return (
        weighted_points.join(broadcast_if_small(estimates), key)
        .groupBy(key, "x", "y", ring, sector)
        .agg(
            cell.alias("cell"),
            F.sum(weight).alias("weight"),
            F.sum(weight * distance).alias("distance"),
        )
        .groupBy(key, "x", "y")
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum("distance") / F.sum(weight)).alias("mean_distance"),
            solve_udf(sort_array(collect_list("cell"))).alias("solution"),
        )
    )


def geometric_medians(
    points: DataFrame, key: str, x: str, y: str, tolerance: float = 0.0009
) -> DataFrame:
    """Return the point count (`weight`), geometric median (`x`, `y`) and `mean_distance` from it for each key.

    The mean distance is within the relative `tolerance` of the true minimum. Keys must not be
    null, and coordinates must be finite.
    """
    weight = col("weight")
    weighted_points = points.groupBy(
        key, col(x).alias("spot_x"), col(y).alias("spot_y")
    ).agg(count("*").alias("weight"))
    weighted_points = stage(weighted_points, "spots")
    centroid = [
        (F.sum(weight * col(f"spot_{axis}")) / F.sum(weight)).alias(axis)
        for axis in "xy"
    ]
    estimates = weighted_points.groupBy(key).agg(*centroid)

    is_converged = (
        col("mean_distance")
        <= col("solution.floor") * (1 + tolerance) + 10 * _DISTANCE_EPSILON
    )
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        evaluated, metrics = checkpoint_and_measure(
            _evaluate_estimates(weighted_points, estimates, key),
            unproven=count_if(~is_converged),
        )
        converged_dfs.append(evaluated.where(is_converged))
        if not metrics["unproven"]:
            return reduce(DataFrame.unionByName, converged_dfs).select(
                key, "weight", "x", "y", "mean_distance"
            )
        estimates = evaluated.where(~is_converged).select(
            key,
            (col("x") + col("solution.east")).alias("x"),
            (col("y") + col("solution.north")).alias("y"),
        )
    raise ArithmeticError(
        f"the medians of {metrics['unproven']} groups did not settle in {_MAX_PASSES} passes"
    )
