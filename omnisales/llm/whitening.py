"""Whitening of embeddings: principal components of unit variance, from spectra that grow row by row.

Every task keeps the mean and the eigendecomposition of the scatter of its rows.
New rows enter as centred rank-one updates: the eigenvalues are the roots of a
secular equation, and directions that an update doesn't touch, or that share an
eigenvalue, are deflated and stay as they are. Some thousand rows are first reduced
to as many rows as they have dimensions, with the same scatter, so that their
number doesn't set the number of updates.

The tasks' spectra are merged in a tree by the same updates. One more pass over
the vectors projects them on the merged basis and diagonalises what is left
there (a Rayleigh-Ritz step), which brings the components to full precision.

Entries are taken as the whole numbers ``floor(64 * c)``. Their sums are exact,
and nothing is multiplied before it is centred.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.corpus import read_table
from omnisales.session import checkpoint

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
BLOCK_ROWS = 4000
FAN_IN = 16
NEGLIGIBLE = 1e-14
LARGEST = 2.0**52


class Spectrum(NamedTuple):
    """Number of rows, their exact sum, and the eigenvalues (ascending) and eigenvectors of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))`` and their distances to every pole (rows: roots).

    One root follows each of the ascending poles. Each is sought as a distance to
    the nearer pole, so that roots close to a pole keep their precision.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    right = (1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.where(right, ends, poles)
    distances = poles - origin[:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, np.where(ends > poles + half, half, 0.0))
    high[-1] = 2 * half[-1]
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (weights / (distances - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    root = np.where(right, low, high)
    return origin + root, distances - root[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition after ``outer(row, row)`` is added, eigenvalues ascending."""
    z = vectors.T @ row
    size = max(values[-1], z @ z)
    if not size:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    touched = np.flatnonzero(np.abs(z) > NEGLIGIBLE * math.sqrt(size))
    for i, j in zip(touched, touched[1:]):
        if values[j] - values[i] <= NEGLIGIBLE * size:
            # Any rotation of two directions of one eigenvalue is as good: turn the first out of the update's way.
            length = math.hypot(z[i], z[j])
            c, s = z[j] / length, z[i] / length
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
            z[i], z[j] = 0.0, length
    touched = touched[z[touched] != 0]
    if not len(touched):
        return values, vectors
    poles = values[touched]
    roots, distances = secular_roots(poles, z[touched] ** 2)
    # The update whose exact roots these are; its vectors are orthogonal even where roots lie close together.
    gaps = poles[:, None] - poles
    np.fill_diagonal(gaps, 1.0)
    exact = np.sqrt(np.abs(np.prod(distances / -gaps, axis=0))) * np.sign(z[touched])
    turned = (exact / distances).T
    vectors[:, touched] = vectors[:, touched] @ (turned / np.linalg.norm(turned, axis=0))
    values[touched] = roots
    order = np.argsort(values)
    return values[order], vectors[:, order]


def absorb(spectrum: Spectrum | None, n: int, total: np.ndarray, rows: np.ndarray) -> Spectrum:
    """Add ``n`` vectors with the sum ``total``, whose centred scatter is that of ``rows``."""
    if spectrum is None:
        spectrum = Spectrum(0, np.zeros_like(total), np.zeros(len(total)), np.eye(len(total)))
    values, vectors = spectrum.values, spectrum.vectors
    if spectrum.n:
        apart = total / n - spectrum.total / spectrum.n
        rows = np.vstack([rows, apart * math.sqrt(n * spectrum.n / (n + spectrum.n))])
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    return Spectrum(n + spectrum.n, total + spectrum.total, values, vectors)


def whole_numbers(batch: pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors of a batch's usable rows, as ``floor(64 * c)``."""
    column = batch.column("embedding")
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    flat = column.drop_null().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.floor(flat.reshape(-1, dimensions) * SCALE)
    usable = (np.abs(found) < LARGEST).all(axis=1)
    return rows[usable], found[usable].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        _, found = whole_numbers(batch, dimensions)
        for start in range(0, len(found), BLOCK_ROWS):
            yield found[start : start + BLOCK_ROWS]


_STATE = "n long, total binary, first binary, second binary"


def _state(n: int, total: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    columns = [[n], [total.astype(np.int64).tobytes()], [first.tobytes()], [second.tobytes()]]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["n", "total", "first", "second"])


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[Spectrum]:
    for batch in batches:
        for row in batch.to_pylist():
            total = np.frombuffer(row["total"], np.int64)
            yield Spectrum(row["n"], total, np.frombuffer(row["first"]), np.frombuffer(row["second"]).reshape(len(total), -1))


def _merge_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = None
    for s in sorted(_spectra(batches), key=lambda s: -s.n):
        merged = absorb(merged, s.n, s.total, np.sqrt(np.maximum(s.values, 0))[:, None] * s.vectors.T) if merged else s
    if merged:
        yield _state(*merged)


def _merge_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scatter = [s.vectors for s in _spectra(batches)]
    if scatter:
        yield _state(0, np.zeros(len(scatter[0])), np.zeros(0), np.sum(scatter, axis=0))


def _merge_all(states: DataFrame, merge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Spectrum | None:
    """One state out of those of all tasks, merged a few at a time."""
    states = checkpoint(states)
    left = states.count()
    while left > 1:
        states = checkpoint(states.repartition(math.ceil(left / FAN_IN)).mapInArrow(merge, _STATE))
        left = states.count()
    row = states.first()
    return next(_spectra(iter([pa.RecordBatch.from_pylist([row.asDict()])]))) if row else None


def fit_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum | None:
    """The spectrum of all rows of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for block in _blocks(batches, dimensions):
            total = block.sum(axis=0)
            spectrum = absorb(spectrum, len(block), total, np.linalg.qr(block - total / len(block), mode="r"))
        if spectrum:
            yield _state(*spectrum)

    return _merge_all(vectors.select("embedding").mapInArrow(run, _STATE), _merge_spectra)


def projected_scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The scatter of all rows around ``mean``, in the coordinates of ``basis``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((basis.shape[1],) * 2)
        for block in _blocks(batches, len(basis)):
            places = (block - mean) @ basis
            scatter += places.T @ places
        yield _state(0, np.zeros(len(scatter)), np.zeros(0), scatter)

    return _merge_all(vectors.select("embedding").mapInArrow(run, _STATE), _merge_scatter).vectors


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the first principal components, with unit variance on each.

    One row per usable row of ``embeddings`` and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (usable rows), ``deviation`` (summed over
    dimensions, the square of ``n * x`` minus the sum of all x; null if a long can't
    hold it), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the covariance of all ``whitened`` values is from the identity at most).

    Rows whose vector is null, has null, non-finite or huge entries, or has another
    length than most are left out. Repeated rows count each time. Components without
    variance are left out, so one single vector, or none, gives an empty result.
    """
    lengths = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("d")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    dimensions = most.d if most else 1
    vectors = embeddings.select("vec_id", "embedding").where(F.size("embedding") == dimensions)

    spectrum = fit_spectrum(vectors, dimensions) if most else None
    n, values, basis = 0, np.zeros(0), np.zeros((dimensions, 0))
    mean, total, trace, error = np.zeros(dimensions), np.zeros(dimensions, np.int64), 1.0, 0.0
    if spectrum:
        n, total = spectrum.n, spectrum.total
        mean = total / n
        basis, _ = np.linalg.qr(spectrum.vectors)
        values, turned = np.linalg.eigh(projected_scatter(vectors, mean, basis) / n)
        trace = values.sum()
        first = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * trace]
        values, basis = values[first], basis @ turned[:, first] / np.sqrt(values[first])
        if first:
            error = float(np.abs(projected_scatter(vectors, mean, basis) / n - np.eye(len(first))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_numbers(batch, dimensions)
            apart = n * found - total
            if len(rows) and float(np.abs(apart).max()) ** 2 * dimensions < 2.0**63:
                deviation = (apart * apart).sum(axis=1)
            else:
                exact = [sum(int(a) ** 2 for a in row) for row in apart]
                deviation = [d if d < 1 << 63 else None for d in exact]
            places = (found - mean) @ basis
            ends = pa.array(np.arange(len(rows) + 1) * basis.shape[1], pa.int32())
            columns = [batch.column("vec_id").take(pa.array(rows)), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(places.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "places"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    placed = vectors.mapInArrow(run, f"vec_id {kind}, deviation long, places array<double>")
    explained = F.array(*(F.lit(float(v / trace)) for v in values)).cast("array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings of a folder on up to 32 components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
