"""Leading principal components of a sparse matrix, keeping the matrix and all its vectors distributed.

The solver is a restarted block Krylov iteration. Its vectors are the columns of a tall table with one row per column
of the matrix. Only their Gram matrix, at most 321 by 321, is collected; each iteration is solved on the driver and
sent back to the executors as the coefficients of a linear combination.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    concat,
    expr,
    lit,
    xxhash64,
    zip_with,
)

from tickloom.plans.lookups import look_up
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.sweeps import Batches
from tickloom.plans.workers import ship_library

_BLOCK_SIZE = 32
_RETAINED_VECTORS = 4 * _BLOCK_SIZE
_MAX_PASSES = 100
_EPSILON = 1e-10


def leading_components(
    entries: DataFrame,
    means: DataFrame,
    num_rows: int,
    num_components: int,
    tolerance: float = 5e-3,
) -> tuple[np.ndarray, DataFrame]:
    """Compute the top ``num_components`` non-zero eigenpairs of ``CᵀC``, where ``C`` is the column-centred matrix.

    Args:
        entries: The matrix's non-zero ``(row, column, value)`` entries; row and column keys may be of any type.
        means: ``(column, mean)`` for every column; must not be empty.
        num_rows: The number of rows in the matrix.
        tolerance: The maximum residual norm of an eigenpair, relative to its eigenvalue.

    Returns:
        The eigenvalues, and a ``(column, weights)`` DataFrame with each column's entries in the unit eigenvectors.
    """
    ship_library(entries.sparkSession)
    entries = checkpoint_frame(entries.select("row", "column", "value"))
    random_block = (xxhash64("column", lit(i)) / 2.0**63 for i in range(_BLOCK_SIZE))
    # Vector layout: the means, then the basis, then its images. Initially a random block replaces the last two.
    vectors = checkpoint_frame(
        means.select("column", array("mean", *random_block).alias("values"))
    )
    gram = _compute_gram_matrix(vectors)
    identity = np.eye(1 + _BLOCK_SIZE)
    basis = identity[:, :0]
    images = identity[:, :0]
    directions = identity[:, 1:]
    for _ in range(_MAX_PASSES):
        new_block = _orthonormalise(directions, basis, gram)
        mean = np.eye(len(gram))[:, :1]
        centring = -num_rows * mean @ mean.T @ gram @ new_block
        vectors = _extend_basis(
            vectors,
            np.hstack([mean, basis, new_block, images, centring]),
            entries,
            new_block,
        )

        gram = _compute_gram_matrix(vectors)
        basis, images = np.hsplit(np.eye(len(gram))[:, 1:], 2)
        eigvals, rotation = np.linalg.eigh(basis.T @ gram @ images)
        eigvals = eigvals[::-1][:_RETAINED_VECTORS]
        rotation = rotation[:, ::-1][:, :_RETAINED_VECTORS]
        basis = basis @ rotation
        images = images @ rotation
        residuals = (images - basis * eigvals)[:, :_BLOCK_SIZE]
        residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
        top_indices = np.flatnonzero(eigvals[:num_components] > _EPSILON * eigvals[0])
        is_unconverged = residual_norms > np.maximum(
            tolerance * eigvals[:_BLOCK_SIZE], _EPSILON**0.5 * eigvals[0]
        )
        if not is_unconverged[top_indices].any():
            return eigvals[top_indices], vectors.select(
                "column", _multiply_values(basis[:, top_indices]).alias("weights")
            )
        directions = residuals[:, is_unconverged] / residual_norms[is_unconverged]
    raise ArithmeticError(
        f"The eigenvectors did not settle within {_MAX_PASSES} passes."
    )


def _orthonormalise(
    directions: np.ndarray, basis: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Orthonormalise ``directions`` against ``basis`` and each other, dropping linearly dependent ones."""
    projected = directions - basis @ (basis.T @ gram @ directions)
    squared_norms, rotation = np.linalg.eigh(projected.T @ gram @ projected)
    is_independent = squared_norms > _EPSILON**0.5 * squared_norms[-1]
    return (
        projected @ rotation[:, is_independent] / np.sqrt(squared_norms[is_independent])
    )


def _extend_basis(
    vectors: DataFrame,
    coefficients: np.ndarray,
    entries: DataFrame,
    new_block: np.ndarray,
) -> DataFrame:
    """Compute ``vectors @ coefficients`` and add ``AᵀA @ vectors @ new_block`` to its trailing columns."""
    width = new_block.shape[1]
    offset = coefficients.shape[1] - new_block.shape[1]
    product = vectors.select("column", _multiply_values(new_block).alias("block"))
    for join_key, group_key in (("column", "row"), ("row", "column")):
        sums = expr(
            f"array({', '.join(f'sum(value * block[{i}])' for i in range(width))})"
        )
        product = (
            look_up(entries, product, [join_key], "inner", spread_by=group_key)
            .groupBy(group_key)
            .agg(sums.alias("block"))
        )
    updated_values = zip_with(
        "values", concat(array_repeat(lit(0.0), offset), "block"), lambda x, y: x + y
    )
    combined = vectors.select("column", _multiply_values(coefficients).alias("values"))
    return checkpoint_frame(
        combined.join(product, "column").select(
            "column", updated_values.alias("values")
        )
    )


def _multiply_values(coefficients: np.ndarray) -> Column:
    """Multiply the ``values`` array column by a small coefficient matrix."""

    @arrow_udf("array<double>")
    def multiply(values: pa.Array) -> pa.Array:
        product = (
            values.flatten().to_numpy().reshape(-1, len(coefficients)) @ coefficients
        )
        return pa.ListArray.from_arrays(
            np.arange(len(product) + 1, dtype=np.int32) * product.shape[1],
            product.ravel(),
        )

    return multiply("values")


def _compute_gram_matrix(vectors: DataFrame) -> np.ndarray:
    def compute_partial_gram(batches: Batches) -> Batches:
        blocks = (
            batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in filter(len, batches)
        )
        if np.ndim(partial_gram := sum(block.T @ block for block in blocks)):
            yield pa.record_batch(
                {"cell": np.arange(partial_gram.size), "part": partial_gram.ravel()}
            )

    partial_sums = vectors.select("values").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("cell")["sum"]
        .to_numpy()
    )
    return cells.reshape(round(len(cells) ** 0.5), -1)
