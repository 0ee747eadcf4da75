"""Whiten embeddings: project them on principal components of equal spread.

The components come from shifted Cholesky QR. A pass over the centred rows adds
up their Gram matrix; its Cholesky factor, shifted so that it exists, makes the
rows nearly orthogonal by a triangular solve. Passes repeat until they are
orthogonal to rounding. The product R of all factors has the rows' singular
values and directions, without the squared rounding errors of a covariance
matrix. Only matrices of the vectors' length reach the driver.

Vectors hold whole numbers (fixed-point values), so sums are exact and don't
depend on the order of rows, however large a common offset is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetspark.llm.tables import written

ROUNDING = np.finfo(np.float64).eps
MOST_PASSES = 8
LEAST_SPREAD = 1e-12


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up a matrix that ``part`` makes of the rows of each batch."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                matrix = part(_matrix(batch["vector"]))
                total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "line": list(total)})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "line": [_matrix(rows["line"].combine_chunks()).sum(axis=0)]})

    schema = f"row long, line array<{kind}>"
    lines = vectors.select("vector").mapInArrow(parts, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([row.line for row in lines.orderBy("row").collect()])


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve X @ factor = rows for an upper triangular factor."""
    found = np.empty_like(rows)
    for k in range(len(factor)):
        found[:, k] = (rows[:, k] - found[:, :k] @ factor[:k, k]) / factor[k, k]
    return found


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, with as much added to its diagonal as it needs."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(100 * shift, 11 * len(gram) * (len(gram) + 1) * ROUNDING * np.trace(gram))


def _components(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances from the largest down, and a unit vector for each."""
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = centred(rows)
        for factor in factors:
            rows = _solved(rows, factor)
        return rows.T @ rows

    product = None
    for _ in range(MOST_PASSES):
        found = _summed(vectors, gram, "double")
        if product is None:
            size, product = len(found), np.eye(len(found))
            if not found.any():
                return np.zeros(0), np.zeros((0, size))
            shift = 11 * size * (n + size + 1) * ROUNDING * np.trace(found)
        elif np.abs(found @ found - found).max() < 100 * size * ROUNDING:
            break
        else:
            shift = 0.0
        factors.append(_factor(found, shift))
        product = factors[-1] @ product
    _, spreads, directions = np.linalg.svd(product)
    real = spreads > LEAST_SPREAD * spreads[0]
    return spreads[real] ** 2 / n, directions[real]


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project every vector on the components with most variance and scale them to variance 1.

    ``vectors`` has vec_id and vector (whole numbers, none null). Returns a row
    for each vector and component: vec_id, component (from 1), n (number of
    vectors), deviation (the sum of (n * x - sum of all x) squared over all
    dimensions, exact), whitened, explained (the component's share of all
    variance) and identity_error (the largest entry by which the covariance of
    the result misses the identity, the same in all rows).

    Directions without variance have no component, so equal vectors or a single
    one give no rows. Repeated rows count as often as they occur. Null and
    empty vectors are left out, and so are those of another length than most.
    """
    vectors = written(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
                      .where("size(vector) > 0"), "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    length, n = lengths[0] if lengths else (1, 1)
    vectors = vectors.where(F.size("vector") == length)
    totals = _summed(vectors, lambda rows: rows.sum(axis=0, keepdims=True), "long")

    def centred(rows: np.ndarray) -> np.ndarray:
        return (n * rows - totals[0]) / n

    variances, directions = _components(vectors, centred, n) if lengths else (np.zeros(0), np.zeros((0, 1)))
    shares = variances[:components] / variances.sum()
    scaled = (directions[:components] / np.sqrt(variances[:components])[:, None]).T
    count = len(shares)
    error = 0.0
    if count:
        covariance = _summed(vectors, lambda rows: (centred(rows) @ scaled).T @ (centred(rows) @ scaled), "double") / n
        error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                rows = _matrix(batch["vector"])
                size = len(rows) * count
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))), pa.array(np.full(size, n)),
                    pa.array(np.repeat(_squares(n * rows - totals[0]), count)), pa.array((centred(rows) @ scaled).reshape(-1)),
                    pa.array(np.tile(shares, len(rows))), pa.array(np.full(size, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double")


def _squares(rows: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each row; one past 64 bits is an error."""
    if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] >= 2**62:
        return np.array([sum(int(x) ** 2 for x in row) for row in rows], np.int64)
    return (rows * rows).sum(axis=1)
