"""Whiten embeddings: rotate them to their principal components and scale these to variance 1.

Eigenvectors come from an incremental eigendecomposition.  Each task folds its centred
vectors into a spectrum (eigenvalues with their vectors) by rank-one updates, each of which
solves a secular equation.  Spectra are combined by further such updates, first in many
tasks, then in one.  A last pass over all vectors refines the result (Rayleigh-Ritz), so
its precision doesn't depend on how the updates were ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Vectors whose triangular factor is folded into a task's spectrum at once.
BLOCK = 1 << 16
#: Tasks that combine what all partitions found, before one task combines their results.
COMBINERS = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; ``components`` has a column for each kept eigenvector."""

    n: int
    #: Sums of the vectors, one for each dimension; exact if the entries are integers.
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(poles) + z z'``, and each pole minus each of them.

    ``poles`` rise strictly and ``z`` has no zero.  Each eigenvalue lies between its pole
    and the next.  It is searched as a distance from the nearer of the two, so the
    differences stay precise however close they are.
    """
    weights = z * z
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    with np.errstate(divide="ignore"):
        middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    right = middle < 0
    right[-1] = False
    from_pole = poles - np.where(right, ends, poles)[:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = 2 * half[-1]
    while True:
        at = (low + high) / 2
        if ((at == low) | (at == high)).all():
            break
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weights / (from_pole - at[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, at), np.where(above, at, high)
    at = np.where(low == 0, high, np.where(high == 0, low, at))
    return np.where(right, ends, poles) + at, from_pole - at[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix after the outer product of ``added`` with itself is added to it.

    ``values`` are the matrix's eigenvalues in ascending order, ``vectors`` has its
    eigenvectors as columns.  Eigenvectors that ``added`` doesn't touch are kept as they
    are; of those with equal eigenvalues, all but one are turned away from it (deflation).
    """
    z = added @ vectors
    least = 8 * EPS * max(np.abs(values).max(), z @ z)
    starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > least)
    if len(starts) < len(values):
        vectors, z = vectors.copy(), z.copy()
        for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
            length = np.linalg.norm(z[start:end])
            if end - start > 1 and length:
                mirror = z[start:end].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
                z[start:end - 1], z[end - 1] = 0, -np.copysign(length, z[end - 1])
    live = np.abs(z) * np.linalg.norm(z) > least
    if not live.any():
        return values, vectors
    poles = values[live]
    roots, gaps = secular_roots(poles, z[live])
    # The vector for which these roots are exact; it keeps eigenvectors orthogonal.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, -1.0)
    exact = np.sqrt(np.abs(np.prod(gaps / apart, axis=0)))
    turned = np.copysign(exact, z[live]) / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def spectrum(rows: Iterator[np.ndarray], size: int) -> np.ndarray:
    """Fold blocks of vectors into one spectrum: eigenvectors as rows, as long as the root of their eigenvalue.

    A block counts by its triangular factor, which has the same scatter and at most
    ``size`` rows.
    """
    values, vectors = np.zeros(size), np.eye(size)
    for block in rows:
        for added in np.linalg.qr(block, mode="r"):
            values, vectors = rank_one_update(values, vectors, added)
    return (vectors * np.sqrt(np.maximum(values, 0))).T


def complete(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    return vectors.where((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))


def _centred(lists: pa.Array, n: int, sums: list) -> np.ndarray:
    """Vectors minus their mean.  The mean's whole part goes first, so a large one costs no digits."""
    whole, rest = np.array([divmod(s, n) for s in sums], dtype=float).T
    return lists.flatten().to_numpy().reshape(-1, len(sums)).astype(float) - whole - rest / n


def _gathered(vectors: DataFrame, n: int, sums: list,
              folded: Callable[[Iterator[np.ndarray]], np.ndarray],
              combined: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """One matrix made of all centred vectors: ``folded`` in each partition, then ``combined``."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[np.ndarray]:
            held, rows = [], 0
            for batch in batches:
                held.append(_centred(batch.column(0), n, sums))
                rows += len(held[-1])
                if rows >= BLOCK:
                    yield np.concatenate(held)
                    held, rows = [], 0
            if rows:
                yield np.concatenate(held)

        yield one_row(folded(blocks()))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield one_row(combined(np.array(row).reshape(-1, width) for batch in batches
                               for row in batch.column(0).to_pylist()))

    def one_row(matrix: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"m": pa.array([matrix.ravel()], pa.list_(pa.float64()))})

    width = len(folded(iter(())).T)
    found = vectors.mapInArrow(parts, "m array<double>")
    for tasks in (COMBINERS, 1):
        found = found.repartition(tasks).mapInArrow(joined, "m array<double>")
    return np.array(found.first()[0]).reshape(-1, width)


def _scatter(vectors: DataFrame, n: int, sums: list, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' projections on some directions."""
    size = directions.shape[1]

    def products(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return sum(((p := block @ directions).T @ p for block in blocks), np.zeros((size, size)))

    return _gathered(vectors, n, sums, products, lambda parts: sum(parts, np.zeros((size, size)))) / n


def fit(vectors: DataFrame, column: str = "embedding", most: int = 32) -> Whitening:
    """Fit a whitening to the principal components, at most ``most`` of them.

    ``column`` holds arrays of numbers as ``complete`` leaves them, all of one length;
    anything else is an error.  Repeated vectors count each time.  Components without
    variance are left out, so equal vectors, a single one or an empty table give none.
    Each component points so that its largest entry is positive.
    """
    held = vectors.select(F.col(column).alias("v"))
    totals = (held.select(F.posexplode("v")).groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("s"))
              .orderBy("pos").collect())
    if not totals:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = totals[0]["n"], [row["s"] for row in totals]
    if totals[-1]["n"] != n:
        raise ValueError("the vectors differ in length")
    size = len(sums)
    found = _gathered(held, n, sums, lambda blocks: spectrum(blocks, size), lambda parts: spectrum(parts, size))
    lengths = np.linalg.norm(found, axis=1)
    # A direction without length can't be scaled; the complement of the others takes its place.
    basis = np.linalg.qr(found[np.argsort(-lengths)].T)[0]
    covariance = _scatter(held, n, sums, basis)
    variances, turned = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    kept = [i for i in range(size)[::-1] if variances[i] > size * EPS * variances[-1]][:most]
    components = basis @ turned[:, kept]
    largest = np.abs(components).argmax(axis=0)
    return Whitening(n, sums, components * np.sign(components[largest, range(len(kept))]), variances[kept], total)


def whitened(column: str | Column, fitted: Whitening) -> Column:
    """A vector's place along each component, in standard deviations, as ``array<double>``."""
    scaled = fitted.components / np.sqrt(fitted.variances)
    n, sums = fitted.n, fitted.sums

    @F.arrow_udf("array<double>")
    def placed(lists: pa.Array) -> pa.Array:
        places = _centred(lists, n, sums) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * scaled.shape[1], places.ravel())

    # Or else Spark projects anew for each use of the column.
    return placed.asNondeterministic()(column)


def identity_error(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    if not len(fitted.variances):
        return 0.0
    covariance = _scatter(vectors.select(column), fitted.n, fitted.sums, fitted.components / np.sqrt(fitted.variances))
    return float(np.abs(covariance - np.eye(len(covariance))).max())
