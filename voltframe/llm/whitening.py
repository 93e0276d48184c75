"""Whitening of embeddings: uncorrelated coordinates of variance one.

The leading eigenvectors of the covariance come from the Jacobi-Davidson method. The covariance
is never formed: Spark multiplies it with a few vectors at a time, block by block over the
centred rows, and the driver holds only a basis of at most MAX_BASIS vectors. Every
round takes the best approximations from that basis, locks those that are exact to double precision, and
extends the basis by corrections for the others, which MINRES finds from a few more products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from voltframe.llm.storage import Workspace

COMPONENTS = 8
MAX_BASIS = 96
INNER_STEPS = 3
MAX_ROUNDS = 500
#: Largest residual of an exact eigenvector, as a share of the largest eigenvalue.
EXACT = 2.0 ** -44
#: Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """``components`` has a unit eigenvector in each column, by falling ``variances``. ``identity_error`` is the largest
    entry of the whitened rows' covariance minus the identity, measured over all rows."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(
        F.forall(F.col(column), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch["vector"]).tobytes()])], ["block"])


def _summed(blocks: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all blocks of rows, added up by position on the cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = measure(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "total"])

    sums = blocks.mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    return sums["total"].to_numpy()[np.argsort(sums["at"].to_numpy())]


def _orthogonal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the given ones."""
    known = np.hstack(bases)
    for _ in range(2):
        new = new - known @ (known.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    u, size, _ = np.linalg.svd(new, full_matrices=False)
    u = u[:, size > 1e-8][:, :known.shape[0] - known.shape[1]]
    return np.linalg.qr(u - known @ (known.T @ u))[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions, one for each column of ``right``, of symmetric systems that share their products."""
    beta = eta = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(beta, 1e-300), np.zeros_like(right)
    solution, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old, beta = np.ones(len(eta)), np.ones(len(eta)), np.zeros(len(eta)), np.zeros(len(eta)), np.zeros(len(eta))
    for _ in range(steps):
        new = product(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        rho = np.maximum(np.hypot(delta, beta_new), 1e-300)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / rho, w
        cos, cos_old, sin, sin_old = delta / rho, cos, beta_new / rho, sin
        solution = solution + cos * eta * w
        eta = -sin * eta
        v, v_old, beta = new / np.maximum(beta_new, 1e-300), v, beta_new
    return solution


def leading_eigenvectors(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix that is known by its products alone, and their vectors."""
    count = min(count, dimensions)
    locked, values = np.zeros((dimensions, 0)), []
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, min(2 * count, dimensions))))[0]
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        theta, inner = np.linalg.eigh((small + small.T) / 2)
        theta, inner = theta[::-1], inner[:, ::-1]
        basis, image = basis @ inner, image @ inner
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        scale = max([*values, theta[0], 1e-300])
        whole = basis.shape[1] + locked.shape[1] == dimensions
        # Only pairs with no open one before them are locked, so that none is passed over.
        exact = wanted if whole else int(np.cumprod(np.linalg.norm(residual, axis=0) <= EXACT * scale).sum())
        locked, values = np.hstack([locked, basis[:, :exact]]), [*values, *theta[:exact]]
        basis, image, theta, residual = basis[:, exact:], image[:, exact:], theta[exact:], residual[:, exact:]
        wanted -= exact
        if not wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        if basis.shape[1] + wanted > MAX_BASIS:
            basis, image = basis[:, :3 * count], image[:, :3 * count]
        near, shift = basis[:, :wanted], theta[:wanted]

        def project(x: np.ndarray) -> np.ndarray:
            return x - locked @ (locked.T @ x) - near * (near * x).sum(axis=0)

        correction = minres(lambda x: project(product(x) - shift * x), project(-residual), INNER_STEPS)
        new = _orthogonal(correction, locked, basis)
        if not new.shape[1]:
            new = _orthogonal(np.random.default_rng(len(values)).standard_normal((dimensions, wanted)), locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{count - len(values)} eigenvectors are not exact after {MAX_ROUNDS} rounds")


def fit(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows with a usable vector; None if there is none. All vectors have one length."""
    work = Workspace(vectors.sparkSession, "whitening")
    rows = usable(vectors, column).select(F.col(column).cast("array<double>").alias("vector"))
    shape = rows.agg(F.max(F.size("vector")).alias("most"), F.min(F.size("vector")).alias("least")).first()
    if shape["most"] is None:
        return None
    if shape["most"] != shape["least"]:
        raise ValueError(f"vectors have {shape['least']} to {shape['most']} entries")
    size = shape["most"]
    blocks = work.keep("blocks", rows.mapInArrow(_blocks, "block binary"))
    sums = _summed(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)))
    n, mean = int(sums[-1]), sums[:-1] / sums[-1]

    def product(z: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ z)).ravel()
        return _summed(blocks, size, part).reshape(z.shape) / n

    total = float(_summed(blocks, size, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    variances, components = leading_eigenvectors(product, size, count)
    spread = variances > LEAST_VARIANCE * max(variances[0], 1e-300)
    variances, components = variances[spread], components[:, spread]
    scaled = components / np.sqrt(variances)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()) if len(variances) else 0.0
    return Whitening(n, mean, components, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add the whitened coordinates of each row, an array of doubles; rows without a usable vector are left out.

    All rows of the table, repeated ones and those with null ids too, are kept otherwise. Directions in which
    the rows do not differ have no coordinate.
    """
    rows = usable(vectors, column).withColumn(name, F.col(column).cast("array<double>"))
    scaled = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(name)
            found = (_matrix(batch.column(place)) - model.mean) @ scaled if batch.num_rows else np.zeros((0, scaled.shape[1]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * scaled.shape[1], pa.int32()), pa.array(found.ravel()))
            yield batch.set_column(place, name, lists)

    return rows.mapInArrow(project, rows.schema)
