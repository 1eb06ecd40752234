"""Principal components of integer vectors, scaled to unit variance.

The covariance matrix is never formed, since squaring the data would lose half of the
digits. Instead every task reduces its centred rows to a small triangular factor, block by
block; factors are merged in a tree, and the last one has the singular values and right
singular vectors of all rows. It is brought to bidiagonal form by Householder reflections;
the differential quotient-difference algorithm with shifts (Fernando and Parlett, 1994)
finds its singular values, and twisted factorisations (Dhillon and Parlett, 2004) find the
vectors. Vectors of values that lie close together are kept orthogonal.

The statistics cover each distinct vector once, so copies don't weigh in; every row is
whitened. Rows whose vector is null, empty, holds nulls or numbers beyond 2**31, or has another length
than most vectors are left out. Directions without variance can't be whitened: there are
fewer components then, and none for fewer than two distinct vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import Scratch

#: Rows that are added to a task's triangular factor at once.
BLOCK_ROWS = 4096
#: Triangular factors that one task merges.
FAN_IN = 8
EPS = np.finfo(float).eps
#: Eigenvalues nearer to each other than this share of the largest get their vectors made orthogonal.
CLOSE = 1e-3


# ---------------------------------------------------------------- singular values and vectors of a small matrix

def reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector ``v`` for which ``x - 2 v (v . x)`` has only its first entry; zeros if ``x`` has that already."""
    v = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the orthogonal matrix that takes their right singular vectors to ``matrix``'s."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None when ``shift`` exceeds the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift if new_q[i] else q[i + 1] - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by the shifted qd algorithm."""
    floor = (EPS * EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))) ** 2
    parts = [([max(float(x) ** 2, floor) for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    found = []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= (4 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller eigenvalue of the last two rows is near the smallest of all.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            half = (a - c) / 2
            low = c - b / (half + np.copysign(np.hypot(half, np.sqrt(b)), half or 1.0))
            shift = max(0.0, float(min(low, q[-1], a + c - low)))
            while (stepped := qd_step(q, e, shift)) is None:
                shift = shift / 2 if shift > EPS * q[-1] else 0.0
            (q, e), moved = stepped, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


class Twisted:
    """``B'B - value`` factorised from both ends towards the row where the two meet with the smallest pivot."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        size, tiny = len(diagonal), EPS * EPS * max(value, np.finfo(float).tiny)
        pivots, ratios = diagonal ** 2, upper / diagonal[:-1]
        self.down, self.up = np.empty(size - 1), np.empty(size - 1)
        self.above, self.below = np.empty(size), np.empty(size)
        s, p = np.empty(size), np.empty(size)
        s[0], p[-1] = -value, pivots[-1] - value
        for i in range(size - 1):
            self.above[i] = s[i] + pivots[i] or tiny
            self.down[i] = pivots[i] * ratios[i] / self.above[i]
            s[i + 1] = self.down[i] * ratios[i] * s[i] - value
        for i in reversed(range(size - 1)):
            self.below[i + 1] = pivots[i] * ratios[i] ** 2 + p[i + 1] or tiny
            share = pivots[i] / self.below[i + 1]
            self.up[i] = ratios[i] * share
            p[i] = p[i + 1] * share - value
        meeting = s + p + value
        self.row = int(np.abs(meeting).argmin())
        self.pivot = meeting[self.row] or tiny

    def solve(self, x: np.ndarray) -> np.ndarray:
        """The unit vector along the solution for the right-hand side ``x``."""
        y, k = x.copy(), self.row
        for i in range(k):
            y[i + 1] -= self.down[i] * y[i]
        for i in reversed(range(k, len(y) - 1)):
            y[i] -= self.up[i] * y[i + 1]
        y[:k] /= self.above[:k]
        y[k + 1:] /= self.below[k + 1:]
        y[k] /= self.pivot
        for i in reversed(range(k)):
            y[i] -= self.down[i] * y[i + 1]
        for i in range(k, len(y) - 1):
            y[i + 1] -= self.up[i] * y[i]
        y /= np.abs(y).max()
        return y / np.linalg.norm(y)


def orthogonal(x: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector along what ``x`` has besides its parts along ``others``; twice, so that rounding leaves none."""
    for other in others * 2:
        x = x - other * (other @ x)
    return x / np.linalg.norm(x)


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest squared singular values of a square matrix and their right singular vectors (columns).

    Values that are zero to working precision are left out.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, upper, right = bidiagonal(matrix / scale)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > (len(matrix) * EPS) ** 2 * values[0]]
    # Rows that are not coupled at all would leave the factorisations without a pivot; rounding couples them as well.
    noise, vectors, least = np.random.default_rng(0), [], EPS * np.sqrt(values[0])
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    upper = np.where(np.abs(upper) < least, least * noise.uniform(0.5, 1, len(upper)), upper)
    for i, value in enumerate(values):
        if len(diagonal) == 1:
            vectors.append(np.ones(1))
            continue
        near = [vectors[j] for j in range(i) if values[j] - value < CLOSE * values[0]]
        factors = Twisted(diagonal, upper, value)
        found = factors.solve(noise.standard_normal(len(diagonal)) if near else np.eye(len(diagonal))[factors.row])
        for _ in range(3):
            found = orthogonal(factors.solve(orthogonal(found, near)), near)
        vectors.append(found)
    return values * scale ** 2, right @ np.array(vectors).T


# ---------------------------------------------------------------- statistics of a table

@dataclass(frozen=True)
class Whitening:
    """What was learned of ``n`` distinct vectors: their sums, and the axes by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n * vector - sums`` in exact integers."""
        return vectors * self.n - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.axes / np.sqrt(self.variances)


def matrix_of(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def total(parts: DataFrame, column: str) -> np.ndarray:
    """The entrywise sum of an array column, which is as long as one vector or a few, not as the table."""
    sums = parts.select(F.posexplode(column).alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum"))
    return np.array([row["sum"] for row in sums.orderBy("at").collect()])


def usable_vectors(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows that can be whitened, and the length of their vectors."""
    good = table.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < 1 << 31)))
    sizes = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").head()
    width = sizes["size"] if sizes else 0
    return good.where(F.size(vector) == width), width


def triangular_factor(rows: DataFrame, vector: str, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows: reduced within each task, then merged in a tree."""
    def reduce(batches):
        factor = np.zeros((0, width))
        for batch in batches:
            centred = (matrix_of(batch[vector], width) * n - sums) / n
            for i in range(0, len(centred), BLOCK_ROWS):
                factor = np.linalg.qr(np.vstack([factor, centred[i:i + BLOCK_ROWS]]), mode="r")
        yield pa.record_batch({"factor": pa.array([factor.tobytes()], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        factor = np.zeros((0, width))
        for part in table["factor"]:
            factor = np.linalg.qr(np.vstack([factor, np.frombuffer(part.as_py()).reshape(-1, width)]), mode="r")
        return pa.table({"part": table["part"][:1].cast(pa.int64()), "factor": pa.array([factor.tobytes()], pa.binary())})

    left = rows.rdd.getNumPartitions()
    factors = rows.select(vector).mapInArrow(reduce, "factor binary").select(
        F.spark_partition_id().cast("long").alias("part"), "factor")
    while left > 1:
        left = -(-left // FAN_IN)
        factors = factors.withColumn("part", F.col("part") % left).groupBy("part").applyInArrow(merge, "part long, factor binary")
    found = np.frombuffer(factors.head()["factor"]).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def fit_whitening(distinct: DataFrame, vector: str, width: int, components: int = 16) -> Whitening:
    """Learn from a table of distinct vectors, all of length ``width``."""
    def add(batches):
        n, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, sums = n + batch.num_rows, sums + matrix_of(batch[vector], width).sum(axis=0)
        yield pa.record_batch({"sums": pa.array([[n, *sums.tolist()]], pa.list_(pa.int64()))})

    n, *sums = total(distinct.select(vector).mapInArrow(add, "sums array<long>"), "sums").tolist()
    sums = np.array(sums, np.int64)
    factor = triangular_factor(distinct, vector, width, n, sums)
    values, axes = principal_axes(factor, components)
    return Whitening(n, sums, values / n, axes, float((factor * factor).sum()) / n)


def identity_error(distinct: DataFrame, vector: str, width: int, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most, measured on the rows."""
    count = len(model.variances)

    def add(batches):
        sums, products = np.zeros(count), np.zeros((count, count))
        for batch in batches:
            white = model.whitened(matrix_of(batch[vector], width))
            sums, products = sums + white.sum(axis=0), products + white.T @ white
        yield pa.record_batch({"sums": pa.array([[*sums, *products.ravel()]], pa.list_(pa.float64()))})

    found = total(distinct.select(vector).mapInArrow(add, "sums array<double>"), "sums") / model.n
    mean, products = found[:count], found[count:].reshape(count, count)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares of integer rows; null where one exceeds a 64-bit integer."""
    if not rows.size or float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0 ** 62:
        return (rows * rows).sum(axis=1).tolist()
    exact = [sum(int(x) ** 2 for x in row) for row in rows]
    return [x if x < 1 << 63 else None for x in exact]


def whiten(table: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each row's coordinates on the principal components, by falling variance and scaled to unit variance.

    ``vector`` holds integers. Returns a row per vector and component: ``key``, ``component``
    (from 1), ``n`` (distinct vectors), ``deviation`` (the squared length of ``n * vector`` minus
    the sum of all distinct vectors, exactly), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (the largest error of the whitened covariance).
    """
    schema = (f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    rows, width = usable_vectors(table.select(key, F.col(vector).cast("array<long>").alias("_vector")), "_vector")
    if not width:
        return table.sparkSession.createDataFrame([], schema)
    distinct = Scratch(table.sparkSession, "whitening").save(rows.select("_vector").distinct(), "distinct")
    model = fit_whitening(distinct, "_vector", width, components)
    count = len(model.variances)
    if not count:
        return table.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, "_vector", width, model)
    explained = model.variances / model.total_variance

    def project(batches):
        for batch in batches:
            vectors = matrix_of(batch["_vector"], width)
            size = len(vectors)
            each = np.repeat(np.arange(size), count)
            lengths = pa.array(squared_lengths(model.deviations(vectors)), pa.int64())
            yield pa.record_batch({
                key: batch[key].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                "n": pa.array(np.full(size * count, model.n)),
                "deviation": lengths.take(pa.array(each)),
                "whitened": pa.array(model.whitened(vectors).ravel()),
                "explained": pa.array(np.tile(explained, size)),
                "identity_error": pa.array(np.full(size * count, error))})

    return rows.mapInArrow(project, schema)
