"""Compute the geometric median (the point minimising total distance to a group's points) for groups of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    var_pop,
)

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import checkpoint

# A cell's angular width in radians, and its radial width as a fraction of its distance from the grid origin.
_CELL_SIZE = 2 * math.pi / 512

# Points within this radius of the origin share the innermost ring, which bounds the number of cells.
_INNER_RADIUS = 1e-9

# A centre has converged once moving it would reduce its total distance by less than this fraction.
_MIN_IMPROVEMENT = 1e-4


def geometric_medians(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Return each key's ``point_count``, geometric median (``x``, ``y``) and its ``total_distance`` to the points.

    Iterating over the raw points would take dozens of passes. Instead, each pass aggregates every group onto a
    log-polar grid around its current centre, with finer cells near the centre, and one task solves that bounded-size
    summary. The next pass evaluates the new centre exactly and checks it on a recentred grid. Two or three passes
    bring every total within 0.1% of the minimum.
    """
    coordinates = checkpoint(points.select(key, col(x).alias("x"), col(y).alias("y")))
    centres = coordinates.groupBy(key).agg(
        avg("x").alias("centre_x"), avg("y").alias("centre_y")
    )
    schema = (
        f"{key} {points.schema[key].dataType.simpleString()}, point_count bigint, "
        "centre_x double, centre_y double, total_distance double, is_final boolean"
    )
    converged = []
    while True:
        refined = checkpoint(
            _aggregate_cells(coordinates, centres, key)
            .groupBy(key)
            .applyInArrow(_refine_centre, schema)
        )
        converged.append(refined.filter("is_final").drop("is_final"))
        centres = refined.filter(~col("is_final")).select(key, "centre_x", "centre_y")
        if centres.isEmpty():
            return union_all(converged).withColumnsRenamed(
                {"centre_x": x, "centre_y": y}
            )


def _aggregate_cells(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Compute the point count, mean offset from the centre, variance and total distance of each non-empty cell."""
    dx = col("x") - col("centre_x")
    dy = col("y") - col("centre_y")
    distance = sqrt(dx * dx + dy * dy)
    ring = floor(log(greatest(distance, lit(_INNER_RADIUS))) / _CELL_SIZE)
    sector = floor(atan2(dy, dx) / _CELL_SIZE)
    return (
        lookup_join(points, centres, key, "inner")
        .groupBy(
            key, "centre_x", "centre_y", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            count("*").alias("points"),
            avg(dx).alias("dx"),
            avg(dy).alias("dy"),
            (var_pop(dx) + var_pop(dy)).alias("variance"),
            F.sum(distance).alias("distance"),
        )
        .drop("ring", "sector")
    )


def _refine_centre(cells: pa.Table) -> pa.Table:
    """Refine one group's centre from its cell aggregates, and flag whether the centre and total distance are final."""
    weights, dx, dy, variance = (
        cells[name].to_numpy() for name in ("points", "dx", "dy", "variance")
    )
    offsets = dx + 1j * dy
    total = cells["distance"].to_numpy().sum()
    shift = (
        _weiszfeld(offsets, weights, variance + (1e-5 * total / weights.sum()) ** 2)
        if total > 0
        else 0j
    )
    # By Jensen's inequality this is an upper bound on the true total, and it is exact if all cells have zero variance.
    upper_bound = weights @ np.sqrt(np.abs(offsets - shift) ** 2 + variance)
    is_better = upper_bound < total * (1 - _MIN_IMPROVEMENT)
    if not is_better:
        shift, upper_bound = 0j, total
    return pa.table(
        {
            cells.column_names[0]: cells.column(0)[:1],
            "point_count": [weights.sum()],
            "centre_x": [cells["centre_x"][0].as_py() + shift.real],
            "centre_y": [cells["centre_y"][0].as_py() + shift.imag],
            "total_distance": [upper_bound],
            "is_final": [not (is_better and variance.any())],
        }
    )


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, smoothing: np.ndarray
) -> complex:
    """Minimise the weighted sum of sqrt(distance^2 + smoothing), which is smooth and convex, over the complex plane."""

    def compute_distances(centre: complex) -> np.ndarray:
        return np.sqrt(np.abs(points - centre) ** 2 + smoothing)

    centre, distances = 0j, compute_distances(0j)
    while True:
        scaled_weights = weights / distances
        neg_gradient = scaled_weights @ (points - centre)
        # The relative optimality gap is at most twice the gradient norm divided by the total weight.
        if not abs(neg_gradient) > _MIN_IMPROVEMENT / 2 * weights.sum():
            return centre
        # Standard Weiszfeld steps converge slowly near a data point, so double the step while the objective decreases.
        step = neg_gradient / scaled_weights.sum()
        distances = compute_distances(centre + step)
        while (
            weights @ (trial_distances := compute_distances(centre + 2 * step))
            < weights @ distances
        ):
            step, distances = 2 * step, trial_distances
        centre += step
