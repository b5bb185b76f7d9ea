"""Whitening of embeddings: uncorrelated components of equal variance.

Every task keeps the eigenvalues and eigenvectors of the vectors it has seen and
adds each further vector as a centred rank-one change, whose new eigenvalues are
the roots of the secular equation.  Directions that a change does not touch are
left alone (deflation).  The tasks' spectra are then added to each other, again
by rank-one changes.  One more pass over all vectors projects them on the found
basis and diagonalises what correlation is left, which removes rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored

_EPS = np.finfo(float).eps
_SPECTRA = "n long, mean array<double>, roots array<double>, basis array<double>"
# Spectra that one task adds up.
_MERGED = 16
# Components with a smaller share of the largest variance hold rounding errors only.
_NO_VARIANCE = 1e-12


def _secular_roots(d: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(w / (d - x))`` for rising ``d`` and positive ``w``, one
    above each ``d``; and the differences ``d[j] - root[i]`` as ``[i, j]``.

    Each root is sought as its distance from the nearer pole, so that small
    distances keep their precision.
    """
    m = len(d)
    upper = np.r_[d[1:], d[-1] + w.sum()]
    middle = (d + upper) / 2
    at_middle = 1 + (w / (d - middle[:, None])).sum(axis=1)
    origin = np.where((at_middle >= 0) | (np.arange(m) == m - 1), d, upper)
    poles = d - origin[:, None]
    low, high = np.where(at_middle >= 0, d, middle) - origin, np.where(at_middle >= 0, middle, upper) - origin
    left, right = d - origin, upper - origin
    below = np.tri(m, dtype=bool)
    x = (low + high) / 2
    for _ in range(60):
        gaps = poles - x[:, None]
        terms = w / gaps
        f = 1 + terms.sum(axis=1)
        slopes = terms / gaps
        found = np.abs(f) <= 4 * m * _EPS * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # A function with poles at both ends of the interval, fitted to value and slopes, has its root here.
        a, b = left - x, right - x
        lower_slope = (slopes * below).sum(axis=1)
        upper_slope = slopes.sum(axis=1) - lower_slope
        c = f - a * lower_slope - b * upper_slope
        p = (a + b) * f - a * b * (lower_slope + upper_slope)
        with np.errstate(all="ignore"):
            s = np.sqrt(np.maximum(p * p - 4 * a * b * f * c, 0))
            step = np.where(p <= 0, (p - s) / (2 * c), 2 * a * b * f / (p + s))
            new = x + step
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + x, poles - x[:, None]


def rank_one_change(roots: np.ndarray, basis: np.ndarray, weight: float,
                    vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after ``weight * vector vector'`` is
    added to the matrix that ``roots`` and ``basis`` describe; ``weight >= 0``."""
    z = basis.T @ vector
    size = weight * (z @ z)
    if not size > 0:
        return roots, basis
    small = 8 * _EPS * max(roots[-1], size)
    # Among equal eigenvalues, turn the basis so that the change touches one direction only.
    breaks = np.flatnonzero(np.diff(roots) > small) + 1
    if len(breaks) + 1 < len(roots):
        basis = basis.copy()
        for a, b in zip(np.r_[0, breaks], np.r_[breaks, len(roots)]):
            length = np.linalg.norm(z[a:b])
            if b - a > 1 and length:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                basis[:, a:b] -= 2 * np.outer(basis[:, a:b] @ mirror, mirror)
                z[a:b] = np.r_[np.zeros(b - a - 1), -np.copysign(length, z[b - 1])]
    moved = np.sqrt(weight * size) * np.abs(z) > small
    if not moved.any():
        return roots, basis
    d, zs = roots[moved], z[moved]
    new, gaps = _secular_roots(d, weight * zs * zs)
    # The vector for which the roots are exact keeps the eigenvectors orthogonal.
    apart = d[:, None] - d
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / apart, axis=0)))
    turn = np.copysign(exact, zs) / gaps
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    roots, basis = roots.copy(), basis.copy()
    roots[moved], basis[:, moved] = new, basis[:, moved] @ turn.T
    order = np.argsort(roots, kind="stable")
    return roots[order], basis[:, order]


@dataclass
class Spectrum:
    """Eigenvalues and eigenvectors of the summed squares around the mean of ``n`` vectors."""

    n: int
    mean: np.ndarray
    roots: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _move(self, n: int, mean: np.ndarray) -> None:
        away = mean - self.mean
        if self.n:
            self.roots, self.basis = rank_one_change(self.roots, self.basis, self.n * n / (self.n + n), away)
        self.mean = self.mean + away * (n / (self.n + n))
        self.n += n

    def add(self, vector: np.ndarray) -> None:
        self._move(1, vector)

    def merge(self, other: Spectrum) -> None:
        for root, direction in zip(other.roots, other.basis.T):
            if root > 0:
                self.roots, self.basis = rank_one_change(self.roots, self.basis, root, direction)
        self._move(other.n, other.mean)

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([self.n])] + [pa.array([x.ravel()], pa.list_(pa.float64()))
                                    for x in (self.mean, self.roots, self.basis)], ["n", "mean", "roots", "basis"])


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _spectra(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.empty(size)
    for batch in batches:
        for vector in _matrix(batch.column(0)) if batch.num_rows else ():
            found.add(vector)
    if found.n:
        yield found.batch()


def _merged(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.empty(size)
    for batch in batches:
        for n, *parts in zip(*(c.to_pylist() for c in batch.columns)):
            mean, roots, basis = map(np.array, parts)
            found.merge(Spectrum(n, mean, roots, basis.reshape(size, size)))
    if found.n:
        yield found.batch()


def products(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Mean outer product of ``(vector - mean) @ basis`` over all rows.

    Tasks send one sum per pair of columns, so what reaches the driver depends on
    the number of columns only.
    """
    k = basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                moved = (_matrix(batch.column(0)) - mean) @ basis
                n, total = n + len(moved), total + moved.T @ moved
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k * k + 1)), pa.array(np.r_[total.ravel(), n])], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value"))
    found = np.zeros(k * k + 1)
    for place, value in sums.collect():
        found[place] = value
    return found[:-1].reshape(k, k) / max(found[-1], 1)


@dataclass
class Whitening:
    """What :func:`learn_whitening` found.

    ``sums`` are the fit list's exact totals per dimension, ``directions`` the
    components as columns, ``variances`` falling, ``explained`` their shares of the
    total variance.  ``identity_error`` is the largest difference between the
    covariance of the whitened fit list and the identity.
    """

    n: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / max(self.n, 1) for s in self.sums])

    def scale(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def finite_vector(column: str) -> Column:
    """Whether ``column`` is a list without null, infinite or undefined entries."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < F.lit(float("inf")))), F.lit(False)) & (F.size(column) > 0)


def learn_whitening(vectors: DataFrame, components: int | None = None, column: str = "vector") -> Whitening:
    """Principal components of the distinct vectors in ``column`` (numbers of any type).

    Vectors that :func:`finite_vector` refuses are left out, and so are those of
    another length than most.  Each distinct vector counts once.  Components
    without variance are not returned; a table with fewer than two distinct
    vectors has none.  The driver gets matrices whose size depends on the length
    of a vector only.
    """
    spark = vectors.sparkSession
    whole = vectors.where(finite_vector(column)).select(F.col(column).alias("vector"))
    lengths = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    fit = stored(whole.where(F.size("vector") == size).distinct(), "fit-list")
    sums = [r[1] for r in fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]
    n = fit.count()
    found = Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((size, 0)))
    if n < 2:
        return found
    spectra = stored(fit.mapInArrow(lambda b: _spectra(b, size), _SPECTRA), "spectra")
    while (parts := spectra.count()) > 1:
        spectra = stored(spectra.repartition(-(-parts // _MERGED)).mapInArrow(
            lambda b: _merged(b, size), _SPECTRA), "spectra")
    basis, _ = np.linalg.qr(np.array(spectra.first()["basis"]).reshape(size, size))
    left, turn = np.linalg.eigh(products(fit, found.mean, basis))
    order = np.argsort(-left)
    order = order[left[order] > _NO_VARIANCE * max(left.max(), 0)]
    found.explained = (left[order] / np.trace(np.diag(left)))[:components]
    found.variances, found.directions = left[order][:components], (basis @ turn[:, order])[:, :components]
    if len(found.variances):
        found.identity_error = float(np.abs(products(fit, found.mean, found.scale()) - np.eye(len(found.variances))).max())
    return found


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, a list with one number per component.

    A column of that name is replaced.  Vectors that are not finite or of another
    length than the model's get null.
    """
    mean, scale = model.mean, model.scale()

    @F.arrow_udf("array<double>")
    def projected(lists: pa.Array) -> pa.Array:
        known = lists.drop_null()
        found = iter((_matrix(known) - mean) @ scale if len(known) else ())
        return pa.array([next(found) if there else None for there in lists.is_valid().to_pylist()],
                        pa.list_(pa.float64()))

    fits = finite_vector(column) & (F.size(column) == len(model.sums))
    return vectors.withColumn("whitened", projected(F.when(fits, F.col(column))))
