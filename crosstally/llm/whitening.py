"""Whitening embeddings with shifted Cholesky QR.

Entries are first rounded down to multiples of ``1 / GRAIN``, so that counts and sums are exact. The
covariance is that of the different vectors, each taken once:

1. *Gram passes.* Each task multiplies its centred rows with themselves, and Spark adds up the small
   square matrices. The Cholesky factor of the sum orthogonalises the rows by a triangular solve in the
   next pass. The first pass shifts the diagonal, so that the factor exists however flat the data are;
   two more passes remove what the shift and rounding leave.
2. *Components.* The product of the factors is the triangular factor of all rows. Its singular vectors
   are the components, and its singular values their spreads.
3. *Check.* One more pass measures how far the whitened vectors' covariance is from the identity.

Only sums travel to the driver, at most a square matrix of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.shared import through_shared_folder

#: Steps into which entries are divided between one integer and the next.
GRAIN = 256
COMPONENTS = 4
GRAM_PASSES = 3
_EPS = float(np.finfo(np.float64).eps)
_RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column as the rows of a matrix, short ones filled up with 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _gram(fit: DataFrame, width: int, columns: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``m.T @ m`` over all rows, where ``m`` is ``columns`` of a block of rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                m = columns(_rows(batch["x"], width))
                total = m.T @ m if total is None else total + m.T @ m
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["line", "sums"])

    parts = fit.select("x").mapInArrow(multiply, "line int, sums array<double>")
    added = parts.select("line", F.posexplode("sums")).groupBy("line", "pos").agg(F.sum("col").alias("sum")).toArrow()
    line, pos = added["line"].to_numpy(), added["pos"].to_numpy()
    out = np.zeros((line.max() + 1, line.max() + 1))
    out[line, pos] = added["sum"].to_numpy()
    return out


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, whose diagonal is raised by ``shift``, or more if it must be."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, _EPS * float(np.trace(gram)))


def triangular_factor(fit: DataFrame, width: int, n: int, mean: np.ndarray) -> np.ndarray:
    """The upper triangular factor of all centred rows of ``fit``, which holds ``n`` different ones."""
    if n == 1:
        return np.zeros((width, width))
    factor = np.eye(width)
    for turn in range(GRAM_PASSES):
        gram = _gram(fit, width, lambda x, r=factor: np.linalg.solve(r.T, (x - mean).T).T)
        shift = 0.0 if turn else 11 * _EPS * width * (n + width + 1) * float(np.trace(gram))
        factor = _upper_factor(gram, shift) @ factor
    return factor


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's whitened coordinates on the ``components`` directions of greatest variance.

    ``vectors`` has vec_id and embedding. Rows whose vector is NULL or holds NULL or non-finite
    entries are left out; shorter vectors count as filled up with 0. One row per vector and component:

    * ``n``: the different vectors that the covariance is taken over,
    * ``deviation``: ``n`` squared times the squared distance from their mean, in steps of ``1 / GRAIN``;
      NULL beyond 38 digits,
    * ``whitened``: the coordinate, of variance 1 over these vectors; NULL where nothing varies,
    * ``explained``: the component's share of the total variance,
    * ``identity_error``: the largest difference between the whitened covariance and the identity.

    A table without usable vectors gives an empty result, and so do vectors without entries.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull()).where(sound).select(
        F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * GRAIN)).alias("x")
    )
    fit = through_shared_folder(rows.select("x").distinct(), "whitening/different")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum")).toArrow()
    width, n = len(sums), fit.count()
    if not width:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    total = np.zeros(width, dtype=object)
    total[sums["pos"].to_numpy()] = [int(s) for s in sums["sum"].to_pylist()]
    mean = (total / n).astype(np.float64)

    _, spread, directions = np.linalg.svd(triangular_factor(fit, width, n, mean))
    variance = spread**2 / n
    explained = variance / variance.sum() if variance.sum() else variance
    kept = min(components, width)
    varied = int((explained[:kept] > width * _EPS).sum())
    directions = directions[:kept] * np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(axis=1)])[:, None]
    project = (directions[:varied] / np.sqrt(variance[:varied])[:, None]).T
    error = float(np.abs(_gram(fit, width, lambda x: (x - mean) @ project) / n - np.eye(varied)).max()) if varied else 0.0

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch["x"], width)
            away = ((n * x.astype(object) - total) ** 2).sum(axis=1)
            whitened = np.full((len(x), kept), np.nan)
            whitened[:, :varied] = (x - mean) @ project
            every = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    every(np.arange(1, kept + 1), pa.int32()),
                    every(np.full(kept, n), pa.int64()),
                    pa.array([d if d < 10**38 else None for d in away for _ in range(kept)], pa.decimal128(38, 0)),
                    pa.array(whitened.ravel(), from_pandas=True),
                    every(explained[:kept], pa.float64()),
                    every(np.full(kept, error), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(coordinates, _RESULT)
