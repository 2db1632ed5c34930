"""Conjugate gradient solvers for sparse, symmetric, positive definite systems.

One solver works on NumPy arrays within a task and the other on DataFrames across the cluster. Both
use a Jacobi (diagonal) preconditioner and iterate until the maximum absolute residual is within the
tolerance, raising ``ArithmeticError`` if they do not converge.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import IterationCheckpointer, materialize

# Exact arithmetic needs at most one step per unknown. Rounding can require several times as many.
STEPS_PER_UNKNOWN = 10


def until_converged(max_steps: int) -> Iterator[int]:
    """Yield step indices, raising ``ArithmeticError`` unless the caller breaks on convergence."""
    yield from range(max_steps)
    raise ArithmeticError(f"no convergence within {max_steps} steps")


def solve_in_task(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x`` in memory."""
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = residual / diagonal
    rho = (residual * direction).sum()
    for _ in until_converged(STEPS_PER_UNKNOWN * (len(rhs) + 1)):
        if np.abs(residual).max() <= tolerance:
            break
        product = matvec(direction)
        step_size = rho / (direction * product).sum()
        solution += step_size * direction
        residual -= step_size * product
        rho, prev_rho = (residual * residual / diagonal).sum(), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return solution


def solve_distributed(matrix: DataFrame, rhs: DataFrame, tolerance: float) -> DataFrame:
    """Solve the system across the cluster, returning the ``solution`` for each unknown ``i``.

    ``matrix`` has entries ``(i, j, value)``, with duplicates summed, and ``rhs`` has one
    ``(i, target)`` row per unknown. Each iteration checkpoints its vectors to shared storage and
    collects only a few aggregates to the driver.
    """
    matrix = materialize(
        matrix.groupBy("i", "j").agg(F.expr("double(sum(value)) AS value"))
    )
    diagonal = matrix.filter("i = j").selectExpr("i", "value AS diagonal")
    state = lookup(rhs, diagonal, ["i"]).selectExpr(
        "i",
        "diagonal",
        "0D AS solution",
        "target AS residual",
        "target / diagonal AS direction",
    )
    checkpointer = IterationCheckpointer(matrix.sparkSession)
    for _ in until_converged(STEPS_PER_UNKNOWN * (diagonal.count() + 1)):
        terms = lookup(matrix, state.select("i", "direction"), {"j": "i"})
        product = terms.groupBy("i").agg(F.expr("sum(value * direction) AS image"))
        state = checkpointer.advance(state.join(product, "i"))
        stats = state.selectExpr(
            "coalesce(max(abs(residual)), 0) AS error",
            "sum(residual * residual / diagonal) AS energy",
            "sum(direction * image) AS curvature",
            "sum(residual * image / diagonal) AS overlap",
            "sum(image * image / diagonal) AS image_energy",
        ).first()
        if stats.error <= tolerance:
            break
        step_size = stats.energy / stats.curvature
        # Derive the next residual's preconditioned squared norm from these sums to save a pass.
        next_rho = (
            stats.energy
            - 2 * step_size * stats.overlap
            + step_size**2 * stats.image_energy
        )
        residual = F.col("residual") - step_size * F.col("image")
        state = state.withColumns(
            {
                "solution": F.col("solution") + step_size * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal")
                + max(next_rho, 0.0) / stats.energy * F.col("direction"),
            }
        ).drop("image")
    return state.select("i", "solution")
