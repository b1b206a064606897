"""Whitening of embeddings: leading principal components by a Jacobi-Davidson iteration.

The covariance is never formed. Spark multiplies it with a block of vectors in one pass
over the data, and only such blocks, whose size depends on the number of dimensions,
reach the driver. The iteration searches a growing subspace, takes the best approximations
in it, and widens it by corrections, which MINRES finds for all components side by side.
Components that have converged are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries become whole numbers: 64 steps for each unit, moved by a million.
SCALE, SHIFT = 64, 1_000_000

# Entries from here on don't fit the arithmetic in whole numbers.
LARGEST = float(1 << 40)

# MINRES steps for each round of corrections; each is one pass over the data.
INNER_STEPS = 4

# Residuals are rounding errors below this share of the largest eigenvalue.
TOLERANCE = 256 * np.finfo(float).eps


class Centre(NamedTuple):
    """The number of the vectors that the components are fitted on, and their exact sum."""

    n: int
    total: np.ndarray

    def whole(self, batch: pa.RecordBatch) -> np.ndarray:
        """n times the distance of each vector from the mean, exactly."""
        mean, rest = np.divmod(self.total, self.n)
        return self.n * (_entries(batch) - mean) - rest

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        mean, rest = np.divmod(self.total, self.n)
        return (_entries(batch) - mean) - rest / self.n


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(batch.num_rows, -1) + SHIFT


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector has finite entries only and the most common length (the larger one on a tie)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (common.length if common else 0))


def _sum_over_tasks(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Add up an array that each batch gives, within the tasks first."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    cells = vectors.mapInArrow(tasks, f"part array<{kind}>").select(F.posexplode("part"))
    total = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    for row in cells.groupBy("pos").agg(F.sum("col").alias("value")).collect():
        total[row.pos] = row.value
    return total.reshape(shape)


def centre_of(vectors: DataFrame) -> Centre | None:
    """Count and add up the vectors; None if there are none."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first.embedding)
    sums = _sum_over_tasks(vectors, lambda b: np.append(_entries(b).sum(axis=0), b.num_rows), (size + 1,), "long")
    return Centre(int(sums[-1]), sums[:-1])


def covariance_product(vectors: DataFrame, centre: Centre, block: np.ndarray) -> np.ndarray:
    """The covariance times the columns of `block`, in one pass over the vectors."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        centred = centre.centred(batch)
        return centred.T @ (centred @ block)

    return _sum_over_tasks(vectors, part, block.shape) / centre.n


def _minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of `right`, all in step; `multiply` takes and returns a block."""
    norm = lambda block: np.linalg.norm(block, axis=0)
    unit = lambda block, length: np.divide(block, length, out=np.zeros_like(block), where=length > 0)
    length = norm(right)
    before, now = np.zeros_like(right), unit(right, length)
    ways, solution = [np.zeros_like(right)] * 2, np.zeros_like(right)
    left, cosines, sines = length, [np.ones_like(length)] * 2, [np.zeros_like(length)] * 2
    for _ in range(steps):
        image = multiply(now)
        along = (now * image).sum(axis=0)
        image = image - along * now - length * before
        following = norm(image)
        diagonal = cosines[1] * along - cosines[0] * sines[1] * length
        turned = np.hypot(diagonal, following)
        way = unit(now - sines[0] * length * ways[0] - (sines[1] * along + cosines[0] * cosines[1] * length) * ways[1], turned)
        cosine, sine = unit(diagonal, turned), unit(following, turned)
        solution = solution + cosine * left * way
        left = -sine * left
        ways, cosines, sines = [ways[1], way], [cosines[1], cosine], [sines[1], sine]
        before, now, length = now, unit(image, following), following
    return solution


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `block` adds to `basis`."""
    length = np.linalg.norm(block, axis=0)
    block = block[:, length > 0] / length[length > 0]
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block[:, : basis.shape[0] - basis.shape[1]]


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, inner_steps: int = INNER_STEPS, max_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    `multiply` returns the matrix times a block of columns. Stops when every residual is a
    rounding error, and fails if `max_rounds` are not enough.
    """
    wanted = min(wanted, size)
    basis = _new_directions(np.random.default_rng(0).normal(size=(size, wanted)), np.zeros((size, 0)))
    image = multiply(basis)
    for _ in range(max_rounds):
        values, turns = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors = basis @ turns[:, :wanted]
        residuals = image @ turns[:, :wanted] - vectors * values[:wanted]
        is_open = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(values[0], 0)
        # A basis of the whole space leaves nothing to search.
        if not is_open.any() or basis.shape[1] == size:
            return values[:wanted], vectors
        if basis.shape[1] + wanted > max(4 * wanted, 64):
            basis, image = basis @ turns[:, : 2 * wanted], image @ turns[:, : 2 * wanted]
        beside = lambda block: block - vectors @ (vectors.T @ block)
        shifted = lambda block: beside(multiply(beside(block)) - beside(block) * values[:wanted][is_open])
        corrections = _minres(shifted, -beside(residuals[:, is_open]), inner_steps)
        added = _new_directions(corrections, basis)
        if not added.shape[1]:
            added = _new_directions(np.random.default_rng(basis.shape[1]).normal(size=(size, wanted)), basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, multiply(added)])
    raise ArithmeticError(f"{int(is_open.sum())} of {wanted} components have not converged after {max_rounds} rounds")


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's whitened coordinates along the leading principal components, one row per component.

    `embeddings` needs vec_id and embedding; other columns are ignored. Vectors that are
    null, empty, of an uncommon length, or hold null, non-finite or enormous entries are
    left out; repeated rows count and return as often as they occur. component counts from
    1; n is the number of vectors; deviation is the sum over dimensions of (n*x - S)^2 with
    S the sum of all vectors, null beyond 64 bits; whitened has mean 0 and variance 1 over
    all vectors; explained is the component's share of the total variance; identity_error is
    the largest distance of the whitened covariance from the identity. Components without
    variance are left out, so equal vectors have no rows.
    """
    spark = embeddings.sparkSession
    rows = usable_vectors(embeddings)
    centre = centre_of(rows)
    if centre is None:
        return spark.createDataFrame([], WHITENED)
    size = len(centre.total)
    variance = _sum_over_tasks(rows, lambda b: (centre.centred(b) ** 2).sum(axis=0), (size,)).sum() / centre.n
    values, vectors = leading_eigenvectors(lambda block: covariance_product(rows, centre, block), size, components)
    varied = values > 1e-12 * variance
    values, vectors = values[varied], vectors[:, varied]
    projection = vectors / np.sqrt(values)
    kept = len(values)

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        whitened = centre.centred(batch) @ projection
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    moments = _sum_over_tasks(rows, spread, (kept + 1, kept)) / centre.n if kept else np.zeros((1, 0))
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(kept)).max(initial=0))
    shares = values / variance if kept else values

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = centre.whole(batch)
            fits = (whole.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((whole**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(batch.num_rows), kept))
            once = lambda values: np.tile(values, batch.num_rows)
            columns = [
                batch.column("vec_id").take(each),
                pa.array(once(np.arange(1, kept + 1, dtype=np.int32))),
                pa.array(np.full(len(each), centre.n)),
                deviation.take(each),
                pa.array((centre.centred(batch) @ projection).ravel()),
                pa.array(once(shares)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(whiten, WHITENED)
