"""Whitened embeddings: projections on the leading principal axes, each with unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOT = (1 + 17**0.5) / 8  # least share of the largest entry at which a diagonal entry is a safe pivot
ROUNDING = 1e-13  # of the covariance's size: eigenvalues this close count as equal


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned from ``n`` vectors of ``width`` entries."""

    n: int
    width: int
    scale: int
    shift: int
    centre: np.ndarray  # the mean of each dimension, rounded
    left: np.ndarray  # n times what rounding took from it, as whole numbers
    values: np.ndarray  # variances of the components, falling
    axes: np.ndarray  # the components, unit vectors, as columns
    trace: float  # the variance of all dimensions together

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Whole entries, less ``centre``."""
        return _whole(vectors, self.width, self.scale, self.shift) - self.centre

    def project(self, centred: np.ndarray) -> np.ndarray:
        """The place on each component, in standard deviations."""
        return (centred - (self.left / self.n).astype(float)) @ (self.axes / np.sqrt(self.values))


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` lie below ``shift``.

    By Sylvester's law of inertia, that is the number of negative ones in D of the LDL'
    factorisation of ``matrix - shift * I``. D has blocks of one or two rows, so that no pivot is
    small beside what it divides.
    """
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        size = np.abs(rest)
        most = int(np.argmax(np.diagonal(size)))
        np.fill_diagonal(size, np.where(np.arange(len(rest)) == most, size[most, most], 0))
        pair = np.unravel_index(np.argmax(size), size.shape)
        if size[pair] == 0:
            break
        if size[most, most] >= PIVOT * size[pair]:
            own = [most]
            count += int(rest[most, most] < 0)
        else:
            own = list(pair)
            count += 1  # such a block has one negative and one positive eigenvalue
        columns = np.delete(rest[:, own], own, axis=0)
        block = np.linalg.inv(rest[np.ix_(own, own)])
        rest = np.delete(np.delete(rest, own, axis=0), own, axis=1) - columns @ block @ columns.T
    return count


def _polished(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """The eigenvalue near ``shift`` and its vector, square to the ``found`` ones, by Rayleigh quotient iteration."""
    vector = np.random.default_rng(found.shape[1]).normal(size=len(matrix))
    value = shift
    for step in range(30):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # until then the shift stays, so that the iteration settles on the nearest eigenvalue
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the value is exact to the last bit
            vector = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), vector)
    return value, vector / np.linalg.norm(vector)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Counts of the eigenvalues on either side of a point halve an interval until it holds the wanted
    one alone. Rayleigh quotient iteration then finds it, and counts on both sides of
    the result prove its number. Components without variance are left out. Each count takes time
    with the cube of the dimensions, however many rows there were.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    tolerance = ROUNDING * top * max(size, 10)
    values, axes = [], np.zeros((size, 0))
    for number in range(1, min(count, size) + 1) if top else []:
        low, high = 0.0, top * 1.01
        at_low, at_high = size, 0  # eigenvalues from there on
        while True:
            if at_low - at_high == 1 or high - low <= tolerance:
                value, vector = _polished(matrix, (low + high) / 2, axes, tolerance / 10)
                if (size - eigenvalues_below(matrix, value - tolerance) >= number
                        > size - eigenvalues_below(matrix, value + tolerance)) or high - low <= tolerance:
                    break
            middle = (low + high) / 2
            above = size - eigenvalues_below(matrix, middle)
            if above >= number:
                low, at_low = middle, above
            else:
                high, at_high = middle, above
        if value <= tolerance:
            break
        values.append(value)
        axes = np.column_stack([axes, vector])
    return np.array(values), axes


def _whole(vectors: pa.Array, width: int, scale: int, shift: int) -> np.ndarray:
    """floor(``scale`` * c) + ``shift`` of each entry c, a row for each vector; missing entries are 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.zeros((len(sizes), width))
    entries[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * entries).astype(np.int64) + shift


def _exact(m: np.ndarray, factor: int, rows: int = 1) -> np.ndarray:
    """``m`` as Python integers where ``rows`` products with ``factor`` could overflow 64 bits."""
    return m if int(np.abs(m).max(initial=0)) * factor * rows < 2**62 else m.astype(object)


def _products(m: np.ndarray) -> np.ndarray:
    m = _exact(m, int(np.abs(m).max(initial=0)), len(m))
    return m.T @ m


def _summed(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``part``, a matrix of fixed size: each task adds up its own, Spark the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(batch.column(0)).astype(object if kind.startswith("decimal") else float)
        if not isinstance(total, int):
            i, j = np.indices(total.shape, np.int32)
            values = pa.array(total.ravel().tolist(), pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), values], ["i", "j", "value"])

    cells = vectors.mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value")).collect()
    result = np.zeros((1 + max(c[0] for c in cells), 1 + max(c[1] for c in cells)), object)
    for i, j, value in cells:
        result[i, j] = int(value) if kind.startswith("decimal") else value
    return result


def _usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``entries`` of the vectors that hold nothing but finite numbers."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries"))
            .where(F.forall("entries", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))))


def fit(embeddings: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> Whitening | None:
    """Learn up to ``components`` principal components from all vectors of ``embeddings``; None without variance.

    Entries c count as whole numbers floor(``scale`` * c) + ``shift``, which must fit in 64 bits. So all
    sums are exact and don't depend on how Spark deals out the rows. Only matrices of
    dimensions squared reach the driver.
    """
    vectors = _usable(embeddings).select("entries")
    n, width = vectors.agg(F.count("*"), F.max(F.size("entries"))).first()
    if not n or not width:
        return None
    sums = _summed(vectors, lambda v: _whole(v, width, scale, shift).sum(axis=0)[None], "decimal(38,0)")[0]
    centre = np.array([round(s / n) for s in sums], np.int64)
    left = sums - n * centre.astype(object)
    squares = _summed(vectors, lambda v: _products(_whole(v, width, scale, shift) - centre), "decimal(38,0)")
    covariance = ((n * squares - np.outer(left, left)) / (n * n)).astype(float)
    values, axes = leading_components(covariance, components)
    return Whitening(n, width, scale, shift, centre, left, values, axes, float(np.trace(covariance))) if len(values) else None


def identity_error(embeddings: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``embeddings`` is from the identity, in its worst entry."""

    def moments(vectors: pa.Array) -> np.ndarray:
        whitened = np.column_stack([fitted.project(fitted.centred(vectors)), np.ones(len(vectors))])
        return whitened.T @ whitened

    total = _summed(_usable(embeddings).select("entries"), moments, "double").astype(float) / fitted.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(embeddings: DataFrame, fitted: Whitening | None) -> DataFrame:
    """``vec_id``, ``component`` from 1, ``deviation``, ``whitened`` and ``explained`` for each vector and component.

    ``deviation`` is the vector's squared distance from the mean times n squared, or null beyond 64
    bits; ``explained`` is the component's share of all variance. Vectors that are null or hold null or
    infinite entries or NaN are left out; shorter ones end in zeros. Repeated rows count each time.
    Components without variance have no rows: equal vectors, a single one and empty tables give none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if fitted else []:
            centred, k = fitted.centred(batch.column(1)), len(fitted.values)
            apart = _exact(centred, fitted.n) * fitted.n - fitted.left.astype(np.int64)
            apart = _exact(apart, int(np.abs(apart).max(initial=0)), fitted.width)
            deviation = pa.array([d if d < 2**63 else None for d in map(int, (apart * apart).sum(axis=1))], pa.int64())
            each = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 deviation.take(each), pa.array(fitted.project(centred).ravel()),
                 pa.array(np.tile(fitted.values / fitted.trace, len(batch)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return _usable(embeddings).mapInArrow(
        run, "vec_id long, component int, deviation long, whitened double, explained double")
