"""Whitening of embedding vectors: decorrelated components of unit variance.

The covariance matrix is never formed, as that would square the condition number. Every
task reduces its centred rows to a small triangular factor (QR), factors are joined in a
tree, and the last one, as wide as a vector, is decomposed here: Householder reflections
make it bidiagonal, the differential quotient-difference algorithm with shifts (dqds)
finds its singular values, and twisted factorisations give a direction for each.

Entries are first rounded down to whole steps, so counts and sums are exact integers and
do not depend on how rows are split. Vectors that are null, hold a null or an entry that
is not finite (or of 2^40 and more), or are not as long as most are left out. Components
without variance can't be whitened and are left out too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 32
FACTORS_A_TASK = 32
EPS = float(np.finfo(float).eps)
LONGEST = (1 << 63) - 1


# --- Singular values and directions of one small matrix ---------------------------------

def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector ``v`` for which ``x - 2 v (v.x)`` keeps only its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix."""
    m, n = matrix.copy(), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k < n - 2:
            v = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _qd_sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step, and a lower bound of the squared singular values when the
    shift is 0. None if the shift was larger than the smallest of them."""
    new_q, new_e, inverse = [], [], 0.0
    d = q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / d if d else np.inf
        total = d + off
        ratio = q[k + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    inverse += 1 / d if d else np.inf
    return [*new_q, d], new_e, 1 / inverse


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, to high relative accuracy."""
    q, e, moved, found = (diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0, []
    while q:
        if not e or e[-1] <= EPS * EPS * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[:-1]
            continue
        q, e, shift = _qd_sweep(q, e, 0.0)
        while shift and (step := _qd_sweep(q, e, shift)) is None:
            shift = shift / 2 if shift > EPS * moved else 0.0
        if shift:
            q, e, moved = step[0], step[1], moved + shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Directions for one squared singular value, best first: the triangular factors from the
    top and from the bottom meet at the row where the remainder is smallest."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    pivots, steps = diagonal ** 2, upper / diagonal[:-1]
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.empty(n), np.empty(n)
    s[0], p[-1] = -value, pivots[-1] - value
    for k in range(n - 1):
        pivot = pivots[k] + s[k] or tiny
        down[k] = pivots[k] * steps[k] / pivot
        s[k + 1] = down[k] * steps[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        ratio = pivots[k] / (pivots[k] * steps[k] ** 2 + p[k + 1] or tiny)
        up[k] = steps[k] * ratio
        p[k] = p[k + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -up[k] * z[k]
        yield z / np.linalg.norm(z)


def principal_directions(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling squared singular values of a square matrix and their right singular vectors, as rows."""
    diagonal, upper, right = bidiagonalise(factor)
    size = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not size:
        return np.zeros(len(factor)), right.T
    diagonal = np.where(np.abs(diagonal) < EPS * EPS * size, EPS * EPS * size, diagonal)
    cuts = np.flatnonzero(np.abs(upper) <= EPS * EPS * size) + 1  # independent blocks
    values, vectors = [], []
    for first, end in zip([0, *cuts], [*cuts, len(diagonal)]):
        d, e, own = diagonal[first:end], upper[first:end - 1], []
        for value in squared_singular_values(d, e):
            close = [z for v, z in own if abs(v - value) <= 1e-3 * max(v, value)]
            for z in _twisted(d, e, value):
                for _ in range(2):  # neighbours of nearly equal value are kept at right angles
                    for other in close:
                        z = z - other * (other @ z)
                left = np.linalg.norm(z)
                if left > 0.1:
                    break
            own.append((value, z / left))
        for value, z in own:
            values.append(value)
            vectors.append(right[:, first:end] @ z)
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors)[order]


# --- Distributed part ------------------------------------------------------------------------

@dataclass
class Whitening:
    """Count and exact sums of the fitted vectors, and the components with variance, best first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, cells: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, as exact integers."""
        return self.n * cells - self.sums

    def project(self, cells: np.ndarray) -> np.ndarray:
        return (self.centred(cells) / self.n) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has finite entries throughout."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)


def _cells(column: pa.Array, width: int) -> np.ndarray:
    """Entries as whole steps, one row per vector."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, width) + ORIGIN


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list] = {}
    for batch in batches:
        column = batch.column(0)
        widths = column.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            cells = _cells(column.filter(pa.array(widths == width)), width)
            known = totals.setdefault(width, [0, np.zeros(width, np.int64)])
            known[0] += len(cells)
            known[1] += cells.sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t[0] for t in totals.values()], pa.int64()),
                                      pa.array([t[1] for t in totals.values()], pa.list_(pa.int64()))], names=["width", "n", "sums"])


def _stack(factors: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(factors), mode="r")


def _unpack(raw: bytes, width: int) -> np.ndarray:
    return np.frombuffer(raw).reshape(-1, width)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit up to ``components`` whitening directions to all usable vectors; None if there are none."""
    rows = usable(vectors, vector_col).select(vector_col)
    parts = rows.mapInArrow(_sums, "width int, n long, sums array<long>").select("width", "n", F.posexplode("sums").alias("k", "s"))
    totals = parts.groupBy("width", "k").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("k").collect()
    if not totals:
        return None
    n, width = max((r.n, r.width) for r in totals)
    fitted = Whitening(n, np.array([r.s for r in totals if r.width == width]), np.zeros((0, width)), np.zeros(0), 0.0)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = _stack([factor, fitted.centred(_cells(batch.column(0), width)) / n])
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([factor.tobytes()])], names=["block", "factor"])

    def join_factors(group: pd.DataFrame) -> pd.DataFrame:
        joined = _stack([_unpack(f, width) for f in group["factor"]])
        return pd.DataFrame({"block": [int(group["block"].iloc[0]) // FACTORS_A_TASK], "factor": [joined.tobytes()]})

    factors = rows.where(F.size(vector_col) == width).mapInArrow(reduce_rows, "block long, factor binary")
    for _ in range(2):
        factors = factors.groupBy(F.expr(f"block div {FACTORS_A_TASK}")).applyInPandas(join_factors, "block long, factor binary")
    last = _stack([np.zeros((width, width)), *(_unpack(r.factor, width) for r in factors.collect())])
    values, directions = principal_directions(last / np.sqrt(n))
    kept = min(components, int((values > (width * EPS) ** 2 * values[0]).sum()))
    return Whitening(n, fitted.sums, directions[:kept], values[:kept], float(values.sum()))


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over all of them."""
    k, width = len(fitted.variances), len(fitted.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            white = fitted.project(_cells(batch.column(0), width))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    rows = usable(vectors, vector_col).where(F.size(vector_col) == width).select(vector_col)
    sums = rows.mapInArrow(products, "sums array<double>").select(F.posexplode("sums").alias("k", "s")).groupBy("k").agg(F.sum("s").alias("s"))
    total = np.array([r.s for r in sums.orderBy("k").collect()]).reshape(k + 1, k) / fitted.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0))


def _deviations(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one doesn't fit into a long."""
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < LONGEST:
        return pa.array((centred * centred).sum(axis=1))
    exact = [sum(v * v for v in row) for row in centred.tolist()]
    return pa.array([v if v <= LONGEST else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``id, component`` (from 1), ``deviation`` (the vector's
    squared distance from the mean, times n squared), ``whitened`` and ``explained`` (the component's share of all variance)."""
    k, width = len(fitted.variances), len(fitted.sums)
    shares = fitted.variances / fitted.total_variance if k else fitted.variances

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(first, 2000) for first in range(0, whole.num_rows, 2000)):
                cells, rows = _cells(batch.column(1), width), pa.array(np.repeat(np.arange(batch.num_rows), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                     _deviations(fitted.centred(cells)).take(rows), pa.array(fitted.project(cells).ravel()), pa.array(np.tile(shares, batch.num_rows))],
                    names=["id", "component", "deviation", "whitened", "explained"])

    rows = usable(vectors, vector_col).where(F.size(vector_col) == width).select(F.col(id_col).cast("long").alias("id"), vector_col)
    return rows.mapInArrow(apply, "id long, component int, deviation long, whitened double, explained double")


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embeddings table and measure how far the result's covariance is from the identity."""
    return describe_whitening(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def describe_whitening(vectors: DataFrame) -> DataFrame:
    fitted = fit_whitening(vectors)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error = identity_error(vectors, fitted)
    return whiten(vectors, fitted).select(F.col("id").alias("vec_id"), "component", F.lit(fitted.n).cast("long").alias("n"), "deviation",
                                          "whitened", "explained", F.lit(error).alias("identity_error"))
