"""Distributed solver for sparse symmetric systems, using block-preconditioned flexible conjugate gradients (Notay).

The matrix and all vectors are DataFrames, and a matrix-vector product is a join followed by an aggregation. Only
inner products are collected to the driver. An iteration costs several Spark jobs, so each does as much work as
possible: the unknowns are partitioned into blocks with a bounded number of entries, and tasks solve their blocks
locally with standard conjugate gradients. The outer iterations then only resolve the coupling between blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, expr, lit
from pyspark.sql.types import ArrayType

from hearthline.operators.keys import salted_lookup_join
from hearthline.operators.ordering import with_preceding_sum
from hearthline.schemas import DOUBLE, struct
from hearthline.sources.scratch import materialize

BLOCK_ENTRIES = 1_000_000

# A system has converged when its residual norm is at most this fraction of the norm of its right-hand side.
CONVERGENCE_TOLERANCE = 1e-11
MAX_ITERATIONS = 500
MAX_BLOCK_ITERATIONS = 20_000


class ConvergenceError(ArithmeticError):
    """Raised when the system is too ill-conditioned to converge within the iteration limit."""


def times(
    entries: DataFrame, vectors: DataFrame, column: str, num_vectors: int
) -> DataFrame:
    """Multiply the matrix by the vectors stored in the array ``column``, returning index ``a`` and product ``image``.

    The join is salted to handle skew: one unknown, such as an intercept, may have an entry for every other unknown.
    """
    factors = vectors.selectExpr("a AS b", f"{column} AS factors")
    sums = ", ".join(f"sum(value * factors[{i}])" for i in range(num_vectors))
    return (
        salted_lookup_join(entries, factors, ["b"], "a", "inner")
        .groupBy("a")
        .agg(expr(f"array({sums}) AS image"))
    )


def solve(
    entries: DataFrame,
    rhs: DataFrame,
    num_rhs: int,
    block_entries: int = BLOCK_ENTRIES,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Solve ``num_rhs`` systems that share one matrix, returning a ``solution`` array for each unknown ``a``.

    ``entries`` holds the ``value`` at row ``a`` and column ``b`` of a positive semi-definite matrix with a unit
    diagonal. ``rhs`` holds the right-hand sides as an array ``right`` for each ``a``. The matrix may be singular if
    the systems are consistent, in which case one solution is returned. Both DataFrames are read several times.
    """
    row_offsets = with_preceding_sum(
        entries.groupBy("a").count(), [], ["a"], col("count"), "before"
    )
    blocks = materialize(
        row_offsets.selectExpr("a", f"before DIV {block_entries} AS block")
    )
    with_blocks = salted_lookup_join(entries, blocks, ["a"], "b", "inner")
    with_blocks = salted_lookup_join(
        with_blocks,
        blocks.toDF("b", "other_block"),
        ["b"],
        "a",
        "inner",
        hot_in=entries,
    )
    block_diagonal = materialize(
        with_blocks.where("block = other_block").drop("other_block")
    )
    # Solve the blocks to full precision if they are independent. Otherwise an approximate solve works just as well.
    roughness = 0.0 if block_diagonal.count() == entries.count() else 0.01

    zeros = array_repeat(lit(0.0), num_rhs)
    state = rhs.join(blocks, "a").selectExpr("a", "block", "right AS residual")
    state = state.withColumns(dict.fromkeys(["solution", "direction", "push"], zeros))
    block_schema = struct(
        blocks.schema, **dict.fromkeys([*state.columns[2:], "guess"], ArrayType(DOUBLE))
    )
    (residual_sq,) = _inner_products(state, num_rhs, ("residual", "residual"))
    goal = residual_sq * CONVERGENCE_TOLERANCE**2
    curvature = np.zeros(num_rhs)
    precondition = partial(
        _solve_block,
        goal=goal / (4 * blocks.select("block").distinct().count() or 1),
        roughness=roughness,
    )

    for _ in range(max_steps):
        if (residual_sq <= goal).all():
            break
        grouped = state.groupBy("block").cogroup(block_diagonal.groupBy("block"))
        preconditioned = materialize(
            grouped.applyInArrow(
                lambda unknowns, matrix: precondition(unknowns, matrix), block_schema
            )
        )
        state = materialize(
            preconditioned.join(times(entries, preconditioned, "guess", num_rhs), "a")
        )

        pairs = (("guess", other) for other in ("residual", "image", "push"))
        slope, guess_curvature, cross_term = _inner_products(state, num_rhs, *pairs)
        beta = -_safe_divide(cross_term, curvature)
        curvature = (guess_curvature + beta * cross_term) * (residual_sq > goal)
        alpha = _safe_divide(slope, curvature)
        direction_cols = {
            "direction": _add_scaled("guess", beta, "direction"),
            "push": _add_scaled("image", beta, "push"),
        }
        step_cols = {
            "solution": _add_scaled("solution", alpha, "direction"),
            "residual": _add_scaled("residual", -alpha, "push"),
        }
        state = (
            state.withColumns(direction_cols)
            .withColumns(step_cols)
            .drop("guess", "image")
        )
        (residual_sq,) = _inner_products(state, num_rhs, ("residual", "residual"))
    if not (residual_sq <= goal).all():
        raise ConvergenceError(f"the sparse system was not solved in {max_steps} steps")
    return state.select("a", "solution")


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _add_scaled(base_col: str, factors: np.ndarray, step_col: str) -> Column:
    return array(
        *(
            col(base_col)[i] + factor * col(step_col)[i]
            for i, factor in enumerate(factors.tolist())
        )
    )


def _inner_products(
    state: DataFrame, num_rhs: int, *pairs: tuple[str, str]
) -> np.ndarray:
    sums = [
        f"zeroifnull(sum({left}[{i}] * {right}[{i}]))"
        for left, right in pairs
        for i in range(num_rhs)
    ]
    return np.array(state.selectExpr(*sums).first(), float).reshape(len(pairs), num_rhs)


def _solve_block(
    unknowns: pa.Table, entries: pa.Table, goal: np.ndarray, roughness: float
) -> pa.Table:
    """Solve one diagonal block against its residuals with conjugate gradients, and append the result as ``guess``."""
    rows, columns = (
        pc.index_in(entries[name], unknowns["a"].combine_chunks()).to_numpy()
        for name in "ab"
    )
    values = entries["value"].to_numpy()
    rows = rows.astype(np.intp)
    columns = columns.astype(np.intp)
    residuals = (
        pc.list_flatten(unknowns["residual"])
        .to_numpy()
        .reshape(len(unknowns), -1)
        .T.copy()
    )
    guesses = np.zeros_like(residuals)
    for guess, residual, threshold in zip(guesses, residuals, goal, strict=True):
        direction = residual.copy()
        residual_sq = np.square(residual).sum()
        threshold = max(threshold, residual_sq * roughness**2)
        for _ in range(MAX_BLOCK_ITERATIONS):
            matvec = np.bincount(rows, values * direction[columns], len(guess))
            curvature = (direction * matvec).sum()
            if residual_sq <= threshold or curvature <= 0:
                break
            guess += residual_sq / curvature * direction
            residual -= residual_sq / curvature * matvec
            prev_residual_sq = residual_sq
            residual_sq = np.square(residual).sum()
            direction = residual + residual_sq / prev_residual_sq * direction
    result = unknowns.append_column(
        "guess", pa.FixedSizeListArray.from_arrays(guesses.T.ravel(), len(goal))
    )
    vector_fields = [(name, pa.list_(pa.float64())) for name in result.column_names[2:]]
    return result.cast(
        pa.schema([result.field("a"), result.field("block"), *vector_fields])
    )
