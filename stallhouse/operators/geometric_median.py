"""Approximate geometric medians for groups of any size, with a guaranteed error bound.

Spark bins each group's points into a polar grid around an initial estimate. The number of cells is
bounded, so one task can solve for the median of their weighted centroids. Replacing points by their
centroid never increases a sum of distances, so a lower bound for the cells holds for the points.
Spark then sums the exact distances to the solution. If a group's sum is not within tolerance of its
bound, it is retried with an extra grid around that solution. Retries are rarely needed.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.session import Iterates, materialize, scratch_folder

RELATIVE_TOLERANCE = 9e-4
ABSOLUTE_TOLERANCE = 5e-7

# Cell size in both angle and log radius. Between the smallest radius and 10,000, this gives
# 128 sectors and fewer than 900 rings.
_CELL_SPAN = 2 * math.pi / 128
_SMALLEST_RADIUS = 1e-15
_MAX_GRIDS = 64

_SOLVER_TOLERANCE = 1e-4
_SOLVER_STEPS = 20_000

# Serialize the solver with its tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce_by_group(
    values: np.ndarray, sizes: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    return ufunc.reduceat(values, np.cumsum(sizes) - sizes)


def _lower_bounds(
    vectors: np.ndarray, offsets: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each group's minimum total distance.

    By duality, any vectors with norm at most 1 and a weighted sum of zero give such a bound.
    """
    max_norms = np.maximum(_reduce_by_group(np.abs(vectors), sizes, np.maximum), 1)
    return (
        _reduce_by_group(weights * (vectors.conj() * offsets).real, sizes) / max_norms
    )


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm on contiguous groups of weighted points, given as complex numbers.

    Returns each group's median and a lower bound on its total distance.
    """
    medians = _reduce_by_group(points * weights, sizes) / _reduce_by_group(
        weights, sizes
    )
    bounds = np.zeros(len(sizes))
    active = np.arange(len(sizes))
    for _ in range(_SOLVER_STEPS):
        offsets = points - np.repeat(medians[active], sizes)
        # Clamp distances so that a step away from a nearby point is not lost to rounding.
        min_distances = _SMALLEST_RADIUS + 16 * np.spacing(np.abs(points))
        distances = np.maximum(np.abs(offsets), min_distances)
        unit_vectors = offsets / distances
        neg_gradient = _reduce_by_group(unit_vectors * weights, sizes)
        step = neg_gradient / _reduce_by_group(weights / distances, sizes)

        # Make the vectors sum to zero by spreading the residual by inverse distance, or uniformly.
        mean_residual = neg_gradient / _reduce_by_group(weights, sizes)
        for correction in (
            np.repeat(step, sizes) / distances,
            np.repeat(mean_residual, sizes),
        ):
            bound = _lower_bounds(unit_vectors - correction, offsets, weights, sizes)
            bounds[active] = np.maximum(bounds[active], bound)

        total_distances = _reduce_by_group(weights * np.abs(offsets), sizes)
        unconverged = (
            total_distances
            > bounds[active] * (1 + _SOLVER_TOLERANCE) + ABSOLUTE_TOLERANCE / 10
        )
        if not unconverged.any():
            break
        point_mask = np.repeat(unconverged, sizes)
        points = points[point_mask]
        weights = weights[point_mask]
        sizes = sizes[unconverged]
        active = active[unconverged]
        medians[active] += step[unconverged]
    return medians, bounds


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y, weights = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        medians, bounds = _weiszfeld(
            x + 1j * y, weights, batch["cells"].value_lengths().to_numpy()
        )
        columns = [batch["key"], medians.real.copy(), medians.imag.copy(), bounds]
        yield pa.record_batch(columns, names=["key", "median_x", "median_y", "bound"])


def _aggregate_grid_cells(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Aggregate each group's points into polar grid cells around the nearest of its `centres`."""
    polar_sql = """array_min(transform(centres, (centre, grid) -> struct(
        hypot(x - centre.x, y - centre.y) AS radius,
        grid,
        atan2(y - centre.y, x - centre.x) AS angle
    )))"""
    cell_keys = [
        "polar.grid",
        F.expr(
            f"floor(ln(greatest(polar.radius, {_SMALLEST_RADIUS}D)) / {_CELL_SPAN}D)"
        ),
        F.expr(f"floor(polar.angle / {_CELL_SPAN}D)"),
    ]
    return (
        lookup_join(points, estimates, "key", how="inner")
        .withColumn("polar", F.expr(polar_sql))
        .groupBy("key", *cell_keys)
        .agg(
            F.expr(
                "struct(avg(x) AS x, avg(y) AS y, DOUBLE(count(*)) AS weight) AS cell"
            )
        )
        .groupBy("key")
        .agg(F.collect_list("cell").alias("cells"))
    )


def _compute_total_distances(points: DataFrame, medians: DataFrame) -> DataFrame:
    total_distance = F.expr("sum(hypot(x - median_x, y - median_y)) AS total_distance")
    groups = lookup_join(points, medians, "key", how="inner").groupBy(*medians.columns)
    return groups.agg(F.count("*").alias("point_count"), total_distance)


def compute_geometric_medians(points: DataFrame) -> DataFrame:
    """Find the point that minimizes the sum of distances for each group of `key`, `x`, `y` rows.

    Returns `key`, `point_count`, `median_x`, `median_y` and `total_distance`, which exceeds the
    optimum by at most the relative plus the absolute tolerance. Input columns must not be null.
    """
    spark = points.sparkSession
    with scratch_folder(spark) as scratch, Iterates(spark) as iterations:
        points = materialize(
            points.selectExpr("key", "DOUBLE(x) AS x", "DOUBLE(y) AS y"), scratch
        )
        schema = (
            f"key {points.dtypes[0][1]}, median_x double, median_y double, bound double"
        )
        initial_centre = (
            "percentile_approx(x, 0.5, 100) AS x, percentile_approx(y, 0.5, 100) AS y"
        )
        estimates = iterations.advance(
            points.groupBy("key").agg(
                F.expr(f"array(struct({initial_centre})) centres")
            )
        )
        is_converged = (
            f"total_distance <= bound * {1 + RELATIVE_TOLERANCE} + {ABSOLUTE_TOLERANCE}"
        )
        columns = ("key", "point_count", "median_x", "median_y", "total_distance")
        results = []
        for _ in range(_MAX_GRIDS):
            with scratch_folder(spark) as iteration_scratch:
                medians = materialize(
                    _aggregate_grid_cells(points, estimates).mapInArrow(
                        _solve_batches, schema
                    ),
                    iteration_scratch,
                )
                candidates = iterations.advance(
                    _compute_total_distances(points, medians).join(estimates, "key")
                )
            results.append(
                materialize(candidates.filter(is_converged).select(*columns))
            )
            unconverged = candidates.filter(f"NOT ({is_converged})")
            if unconverged.isEmpty():
                return union_all(results)
            centres = (
                "array_append(centres, struct(median_x AS x, median_y AS y)) AS centres"
            )
            estimates = unconverged.selectExpr("key", centres)
    raise ArithmeticError(
        f"Some geometric medians are still unproven with {_MAX_GRIDS} grids"
    )
