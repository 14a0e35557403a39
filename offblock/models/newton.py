"""Newton solver for logistic regression on a few numeric features and one-hot destinations.

Spark sums the loss derivatives per destination in a single aggregation for any number of models.
Each Newton step needs only those sums, one small row per destination.

Models use the same layout of one row per destination. Each ``weights`` array holds the numeric
weights, which are shared by all of the model's rows, followed by that destination's weight.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from offblock.functions.scores import log_loss, sigmoid

# Features can be constant or collinear with the destination. Damping each by this fraction of its
# Hessian diagonal entry leaves those directions unchanged instead of dividing by zero.
_DAMPING = 1e-11

# The loss has almost no curvature at a badly mispredicted flight, which would make a step
# overshoot. This floor applies only where the predicted probability of the true label is below 1%.
_MIN_SLOPE_PER_ERROR = 0.01

# The solver has converged when the next step's expected loss decrease per flight is below this.
_TOLERANCE = 1e-6


def margin(numeric: Sequence[str]) -> Column:
    """Compute the log-odds of an example that has been joined to its ``weights``."""
    terms = [f"weights[{slot}] * {name}" for slot, name in enumerate([*numeric, "1"])]
    return expr(" + ".join(terms))


def derivative_sums(
    scored_df: DataFrame, keys: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Sum ``copies``, ``loss``, ``gradient`` and ``curvature`` by ``keys`` and destination.

    Expects examples with a ``margin`` column. ``curvature`` is the upper triangle of the Hessian.
    """
    features = [*numeric, "1"]
    gradient = [f"sum(residual * {name})" for name in features]
    curvature = [
        f"sum(slope * {a} * {b})" for a, b in combinations_with_replacement(features, 2)
    ]
    slope = f"copies * greatest(p * (1 - p), abs(p - label) * {_MIN_SLOPE_PER_ERROR})"
    return (
        scored_df.withColumns(
            {"p": sigmoid(col("margin")), "loss": log_loss(col("margin"), col("label"))}
        )
        .selectExpr("*", "copies * (p - label) AS residual", f"{slope} AS slope")
        .groupBy(*keys, "dest")
        .agg(
            expr("sum(copies) AS copies"),
            expr("sum(copies * loss) AS loss"),
            expr(f"array({', '.join(gradient)}) AS gradient"),
            expr(f"array({', '.join(curvature)}) AS curvature"),
        )
    )


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_hessians(curvature: np.ndarray) -> np.ndarray:
    """Expand rows of packed upper triangles into a stack of symmetric matrices."""
    dim = math.isqrt(2 * curvature.shape[1])
    hessians = np.zeros((len(curvature), dim, dim))
    row, column = np.triu_indices(dim)
    hessians[:, row, column] = hessians[:, column, row] = curvature
    return hessians


def solve_newton_step(gradient: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Solve for one model's Newton step. Inputs and output have one row per destination.

    Each indicator interacts only with the numeric features, so the indicators are eliminated first.
    The remaining system (the Schur complement) has just one equation per numeric feature.
    """
    numeric_block = hessians[:, :-1, :-1].sum(axis=0)
    cross_terms = hessians[:, :-1, -1]
    dest_diag = hessians[:, -1, -1] + _DAMPING

    means = cross_terms / dest_diag[:, None]
    schur = (
        numeric_block
        - means.T @ cross_terms
        + np.diag(_DAMPING * (np.diag(numeric_block) + 1))
    )
    numeric_step = np.linalg.solve(
        schur, means.T @ gradient[:, -1] - gradient[:, :-1].sum(axis=0)
    )
    dest_step = -gradient[:, -1] / dest_diag - means @ numeric_step
    return np.column_stack([np.tile(numeric_step, (len(dest_diag), 1)), dest_step])


class Sums(NamedTuple):
    """One model's derivative sums as arrays with one entry per destination."""

    copies: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    hessians: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Sums":
        """Build the sums from an Arrow table of ``derivative_sums`` rows."""
        copies = table["copies"].to_numpy()
        loss = table["loss"].to_numpy()
        return cls(
            copies,
            loss,
            to_matrix(table["gradient"]),
            unpack_hessians(to_matrix(table["curvature"])),
        )

    @classmethod
    def from_examples(
        cls, examples_by_dest: Sequence[np.ndarray], weights: np.ndarray
    ) -> "Sums":
        """Compute the sums in memory from example rows of ``[*features, 1, label, copies]``."""

        def compute_dest_sums(examples: np.ndarray, dest_weights: np.ndarray) -> tuple:
            features = examples[:, :-2]
            label = examples[:, -2]
            copies = examples[:, -1]
            margins = features @ dest_weights
            softplus = np.logaddexp(0, margins)
            p = np.exp(margins - softplus)
            slope = copies * np.maximum(
                p * (1 - p), abs(p - label) * _MIN_SLOPE_PER_ERROR
            )
            loss = copies @ (softplus - margins * label)
            gradient = copies * (p - label) @ features
            return copies.sum(), loss, gradient, features.T * slope @ features

        return cls(
            *map(
                np.array,
                zip(*map(compute_dest_sums, examples_by_dest, weights), strict=True),
            )
        )


class Search(NamedTuple):
    """One model's solver state: the candidate ``weights`` and the best ``accepted`` so far."""

    weights: np.ndarray
    accepted: np.ndarray
    penalty: np.ndarray
    objective: float
    finished: bool

    @classmethod
    def start(cls, initial_sums: Sums, reg_param: float) -> "Search":
        """Initialize the solver and take the first step from zero weights.

        At zero, every flight has a curvature of 1/4, so the Hessians are scaled raw moments and give
        the feature variances for the L2 penalty. Each numeric feature's penalty is split evenly
        across the destination rows.
        """
        num_flights = initial_sums.copies.sum()
        moments = 4 * initial_sums.hessians.sum(axis=0)
        numeric_scale = np.maximum(
            np.diag(moments) - moments[-1] ** 2 / num_flights, 0
        )[:-1]
        numeric_scale_per_row = np.tile(
            numeric_scale / len(initial_sums.copies), (len(initial_sums.copies), 1)
        )
        dest_scale = initial_sums.copies * (1 - initial_sums.copies / num_flights)
        penalty = reg_param * np.column_stack([numeric_scale_per_row, dest_scale])
        zeros = np.zeros_like(penalty)
        return cls(zeros, zeros, penalty, math.inf, False).advance(initial_sums)

    def advance(self, sums: Sums) -> "Search":
        """Take a Newton step, or backtrack by halving the last step if the objective got worse."""
        objective = sums.loss.sum() + (self.penalty * self.weights**2).sum() / 2
        if not objective <= self.objective:
            return self._replace(weights=(self.weights + self.accepted) / 2)
        gradient = sums.gradient + self.penalty * self.weights
        hessians = sums.hessians + self.penalty[:, None] * np.eye(gradient.shape[1])
        step = solve_newton_step(gradient, hessians)
        expected_decrease = -(gradient * step).sum() / 2
        converged = expected_decrease < _TOLERANCE * sums.copies.sum()
        return Search(
            self.weights + step, self.weights, self.penalty, objective, converged
        )
