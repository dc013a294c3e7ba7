"""Whitening of embeddings along their leading principal components.

Tasks add up the distinct vectors and their centred products, so only sums of
the size of one covariance matrix reach the driver. Its leading eigenvectors come
from contour integration: shifted systems solved at complex points around an
interval of eigenvalues project random vectors onto its eigenspace, a
Rayleigh-Ritz step separates them, and the inertia of the shifted matrix tells how
many there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import stored

COMPONENTS = 16
# Entries become whole steps of 1/64, shifted to be positive. Sums of them are exact, so they
# don't depend on the order in which tasks finish.
STEPS = 64
SHIFT = 1_000_000
NODES = 12
MAX_ROUNDS = 60
INTERVAL_RATIO = 4
# Eigenvalues under this share of the largest count as none.
RANK_TOLERANCE = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by its inertia.

    Elimination keeps the signs of the eigenvalues of ``matrix - shift`` as the
    signs of its pivots.
    """
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    above = 0
    while len(rest):
        at = int(np.argmax(np.abs(np.diagonal(rest))))
        pivot = rest[at, at] if abs(rest[at, at]) > tiny else -tiny
        above += int(pivot > 0)
        others = np.arange(len(rest)) != at
        column = rest[others, at]
        rest = rest[np.ix_(others, others)] - np.outer(column, column) / pivot
    return above


def nth_eigenvalue(matrix: np.ndarray, n: int, high: float) -> float:
    """The n-th largest eigenvalue (from 1) below ``high``, by halving with inertia counts.

    One under the rank tolerance comes as zero.
    """
    low, top = RANK_TOLERANCE, high
    if eigenvalues_above(matrix, low) < n:
        return 0.0
    while top > low * (1 + 1e-7):
        middle = float(np.sqrt(low * top))
        if eigenvalues_above(matrix, middle) >= n:
            low = middle
        else:
            top = middle
    return low


def eigenpairs_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix between two bounds, falling, and their unit vectors."""
    size = len(matrix)
    wanted = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    width = min(size, wanted + wanted // 2 + 4)
    basis = np.random.default_rng(0).normal(size=(size, width))
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (angles + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    best, before = None, np.inf
    for _ in range(MAX_ROUNDS):
        projected = sum(weight * (radius * turn * np.linalg.solve(
            (centre + radius * turn) * np.eye(size) - matrix, basis)).real
            for turn, weight in zip(turns, weights))
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        pairs = values[inside], basis[:, inside]
        if len(inside) != wanted:
            continue
        left = np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max(initial=0)
        if left >= before / 2 and before <= 1e-12 * np.abs(matrix).max():
            return best
        if left < before:
            best, before = pairs, left
    raise ArithmeticError(f"{wanted} eigenvalues between {low} and {high} were not separated")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance matrix and their unit vectors.

    Directions without variance are left out, so there may be fewer.
    """
    scale = float(np.linalg.norm(matrix))
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    unit = matrix / scale
    high = 1.01
    count = min(count, eigenvalues_above(unit, RANK_TOLERANCE))
    # Intervals end in gaps, so that equal eigenvalues are never parted, and span a small ratio,
    # so that the contour tells small eigenvalues from the next smaller ones.
    found, n, first, edge = [], 0, 0.0, high
    while n < count or first:
        n += 1
        value = nth_eigenvalue(unit, n, high)
        following = nth_eigenvalue(unit, n + 1, high) if n < len(unit) else 0.0
        first = first or value
        if value - following > 1e-4 * value and (n >= count or first > INTERVAL_RATIO * following):
            gap = (value + following) / 2
            found.append(eigenpairs_between(unit, max(gap, 0.7 * value), min(edge, 1.5 * first))[1])
            first, edge = 0.0, gap
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mix = np.linalg.eigh(basis.T @ unit @ basis)
    return values[::-1][:count] * scale, (basis @ mix)[:, ::-1][:, :count]


@dataclass
class Whitening:
    """What was learnt from the distinct vectors of a table."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded to whole steps."""
        return self.sums // max(1, self.n)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of rows of whole steps."""
        rest = (self.sums - self.n * self.centre) / max(1, self.n)
        return ((x - self.centre) - rest) @ (self.vectors / np.sqrt(self.values))


def whole_steps(vector: Column) -> Column:
    """A vector in whole steps; null if it is null or has a null or non-finite entry."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda c: F.floor(c * STEPS).cast("long") + SHIFT))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _added(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of all vectors, added up: inside each task first, then across tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = fit.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of whole numbers, in floating point where that is exact."""
    if len(rows) * float(np.abs(rows).max()) ** 2 < 2 ** 53:
        wide = rows.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    return rows.T @ rows


def fit_whitening(embeddings: DataFrame, vector: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """Learn the leading components of a table's vectors, each distinct vector once.

    Null vectors and vectors with null or non-finite entries don't count. The
    others must be equally long. A table without any gives None.
    """
    fit = stored(embeddings.select(whole_steps(F.col(vector)).alias("x")).filter("x is not null")
                 .distinct(), "distinct-vectors")
    n, shortest, size = fit.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if shortest != size or not size:
        raise ValueError(f"vectors have from {shortest} to {size} entries")
    model = Whitening(n, _added(fit, lambda x: x.sum(axis=0), "long"), 0.0, np.zeros(0),
                      np.zeros((size, 0)))
    centre = model.centre
    rest = (model.sums - n * centre) / n
    products = _added(fit, lambda x: _products(x - centre), "long").reshape(size, size)
    covariance = products / n - np.outer(rest, rest)
    model.trace = float(np.trace(covariance))
    model.values, model.vectors = leading_eigenpairs(covariance, components)
    kept = len(model.values)
    if kept:
        def moments(x: np.ndarray) -> np.ndarray:
            white = np.hstack([np.ones((len(x), 1)), model.project(x)])
            return white.T @ white

        got = _added(fit, moments, "double").reshape(kept + 1, kept + 1) / n
        spread = got[1:, 1:] - np.outer(got[0, 1:], got[0, 1:])
        model.identity_error = float(np.abs(spread - np.eye(kept)).max())
    return model


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of squares of ``n * x - sums``; None where a long cannot hold one."""
    apart = model.n * (x - model.centre) - (model.sums - model.n * model.centre)
    if x.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 < 2 ** 62:
        return (apart ** 2).sum(axis=1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in apart]
    return [total if total < 2 ** 63 else None for total in exact]


def whiten(embeddings: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``deviation`` and ``whitened`` (an array with one number per component).

    Rows whose vector is null or has a null or non-finite entry are dropped; all
    other rows and columns stay, repeated ones too. Columns of the new names are
    replaced. ``deviation`` is the exact squared distance from the mean in whole
    steps, times n squared; it is null where it exceeds a long.
    """
    usable = embeddings.filter(whole_steps(F.col(vector)).isNotNull())
    if model is None:
        return usable.withColumns({"deviation": F.lit(None).cast("long"),
                                   "whitened": F.lit(None).cast("array<double>")})

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(_deviations(x, model), pa.int64()),
                 pa.array([*model.project(x)], pa.list_(pa.float64()))], ["deviation", "whitened"])

    both = apply(whole_steps(F.col(vector)))
    names = [c for c in embeddings.columns if c.lower() not in ("deviation", "whitened")]
    return usable.select(*[F.col(f"`{c}`") for c in names], both.alias("__both")).select(
        *[F.col(f"`{c}`") for c in names], "__both.deviation", "__both.whitened")
