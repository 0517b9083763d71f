"""Estimate ideal points: members' positions on the first principal component of their votes.

A member's voting vector encodes YES as 1, NO as -1 and anything else as 0. The models only need the
Gram matrix (pairwise dot products) of these vectors, which takes one pass over the ballots, so the
cost of fitting does not depend on the number of votings.
"""

from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import NO, YES
from rollcall.models.products import MAX_CELLS_PER_TASK, solve_groups
from rollcall.operators.similarity import compute_product_rows
from rollcall.schemas import BIGINT, DOUBLE, struct_of

_POSITION_SCHEMA = struct_of(n_yes_no=BIGINT, position=DOUBLE, explained_share=DOUBLE)

# Positions are rounded so that mathematically equal entries compare equal despite floating-point error.
_ROUNDING_DIGITS = 12
# An axis has converged when its residual norm is at most this fraction of the largest variance.
_TOLERANCE = 1e-11
# Number of basis vectors added per iteration, and the scale used to quantize those unit vectors to integers.
_KRYLOV_BLOCK_SIZE = 16
_QUANTIZATION_SCALE = 2**20


def filter_yes_no(choices: DataFrame) -> DataFrame:
    """Keep only YES and NO choices, the non-zero entries of a voting vector."""
    return choices.filter(F.col("vote").isin(YES, NO))


def dot_products(choices: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return one sparse Gram matrix row per member, covering all members who share a voting with them."""
    return compute_product_rows(filter_yes_no(choices), group)


class Axes(NamedTuple):
    """PCA result: principal axes as columns (largest first), the sum of squares along each, and the total sum of squares."""

    directions: np.ndarray
    variances: np.ndarray
    spread: float


def _extend_basis(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return integer vectors spanning ``candidates`` after projecting out the constant vector and orthonormal ``basis``."""
    candidates = candidates / np.linalg.norm(candidates, axis=0).clip(
        min=np.finfo(float).tiny
    )
    candidates -= candidates.mean(axis=0) + basis @ (basis.T @ candidates)
    directions, singular_values, _ = np.linalg.svd(candidates, full_matrices=False)
    return np.rint(directions[:, singular_values > 1e-6] * _QUANTIZATION_SCALE).astype(
        np.int64, order="C"
    )


def principal_axes(
    squared_lengths: np.ndarray, k: int, tolerance: float
) -> Generator[np.ndarray, np.ndarray, Axes]:
    """Compute the top ``k`` axes of the centred vectors, using the generator protocol of :mod:`rollcall.models.products`.

    Uses block Krylov iteration: each step solves the eigenproblem exactly in the current subspace, then extends
    the basis with the residuals. Stops on convergence or when the basis can no longer be extended.
    """
    n = len(squared_lengths)
    basis = basis_products = np.zeros((n, 0))
    block = _extend_basis(
        np.random.default_rng(0).normal(size=(n, _KRYLOV_BLOCK_SIZE)), basis
    )
    initial_products = yield np.column_stack([np.ones(n, np.int64), block])
    row_sums = initial_products[:, :1]
    products = initial_products[:, 1:]
    total_sum_squares = (n * int(squared_lengths.sum()) - int(row_sums.sum())) / n
    if total_sum_squares == 0:
        return Axes(np.zeros((n, 1)), np.zeros(1), 0.0)
    while True:
        # Quantization leaves the vectors with a small non-zero mean; remove its contribution from the products.
        products = products - row_sums * block.mean(axis=0)
        basis, r_factor = np.linalg.qr(
            np.hstack([basis, (block - block.mean(axis=0)) / _QUANTIZATION_SCALE])
        )
        basis_products = np.hstack(
            [basis_products, (products - products.mean(axis=0)) / _QUANTIZATION_SCALE]
        ) @ np.linalg.inv(r_factor)
        eigvals, eigvecs = (
            part[..., ::-1][..., :_KRYLOV_BLOCK_SIZE]
            for part in np.linalg.eigh(basis.T @ basis_products)
        )
        residuals = basis_products @ eigvecs - basis @ eigvecs * eigvals
        block = _extend_basis(residuals, basis)
        if (
            not block.size
            or np.linalg.norm(residuals[:, :k], axis=0).max() <= tolerance * eigvals[0]
        ):
            return Axes(basis @ eigvecs[:, :k], eigvals[:k], total_sum_squares)
        products = yield block


def _leading_axis(
    n_yes_no: np.ndarray,
) -> Generator[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    axes = yield from principal_axes(n_yes_no, 1, _TOLERANCE)
    position = axes.directions[:, 0].round(_ROUNDING_DIGITS)
    position *= np.sign(position[np.abs(position).argmax()])
    explained_share = min(axes.variances[0] / axes.spread, 1.0) if axes.spread else 0.0
    return {
        "n_yes_no": n_yes_no,
        "position": position,
        "explained_share": np.full(len(position), explained_share),
    }


def ideal_points(
    choices: DataFrame, max_cells_in_task: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Compute each member's position on their term's first principal component, and its explained variance ratio.

    Each term's position vector has unit norm and is oriented so that the most extreme member is positive.
    ``max_cells_in_task`` only affects partitioning, not the result.
    """
    return solve_groups(
        dot_products(choices, ["term"]),
        ["term"],
        _leading_axis,
        _POSITION_SCHEMA,
        max_cells_in_task,
    )
