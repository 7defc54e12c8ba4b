"""Whitening of vectors: uncorrelated components of unit variance, most variance first.

Tasks reduce their centred rows, block by block, to one triangular factor each, and factors are merged in a
tree, so the covariance matrix, which would square the errors, is never formed. The last factor is as small as a vector is
wide: Householder reflections make it bidiagonal, the qd algorithm with shifts finds its singular values to
full relative accuracy, and twisted factorizations give the direction of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicio.llm.staging import staged

MERGED_AT_ONCE = 64
_TINY = 1e-290
_ZERO = 1e-36  # least squared entry of a matrix of about unit size
_NEAR = 1e-3  # relative distance of singular values whose directions are made orthogonal explicitly


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < math.inf, F.lit(False))), F.lit(False))


# ------------------------------------------------------------------ sums over all rows

def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _folded(vectors: DataFrame, width: int, add: Callable, merge: Callable, kind: str) -> np.ndarray:
    """One array from all rows: tasks `add` blocks to theirs, and `merge` joins arrays in a tree."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for block in _blocks(batches, width):
            found = add(found, block)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "part": pa.array([found.astype(kind).tobytes()], pa.binary())})

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(p, kind) for p in rows.sort_values("place")["part"]]
        return pd.DataFrame({"place": [rows["place"].iloc[0] // MERGED_AT_ONCE], "part": [merge(parts).astype(kind).tobytes()]})

    parts = staged(vectors.select("v").mapInArrow(own, "place long, part binary"), "parts")
    while parts.count() > 1:
        parts = staged(parts.groupBy(F.expr(f"place div {MERGED_AT_ONCE}")).applyInPandas(joined, "place long, part binary"), "parts")
    return np.frombuffer(parts.first()["part"], kind)


# ------------------------------------------------------------------ singular values and directions

def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries right of it, V) of B, where matrix = U B V' and U, V are orthogonal."""
    b = matrix.astype(np.float64).copy()
    n = b.shape[1]
    v = np.eye(n)
    for k in range(n):
        _reflect(b[k:, k:])
        if k < n - 2:
            mirror = _reflect(b[k:, k + 1 :].T)
            v[:, k + 1 :] -= np.outer(v[:, k + 1 :] @ mirror, 2 * mirror)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _reflect(part: np.ndarray) -> np.ndarray:
    """Reflect the rows of `part` in place, so that its first column keeps one entry; returns the unit normal."""
    normal = part[:, 0].copy()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    length = np.linalg.norm(normal)
    if length > 0:
        normal /= length
        part -= np.outer(2 * normal, normal @ part)
    return normal


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by the qd algorithm with shifts."""
    waiting = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    found: list[float] = []
    while waiting:
        q, e, shifted = waiting.pop()
        while q:
            small = [i for i, x in enumerate(e) if x <= 1e-18 * (shifted + min(q[i], q[i + 1])) or x < _TINY]
            if small:  # the matrix falls apart; go on with the lower part
                at = small[-1] + 1
                waiting.append((q[:at], e[: at - 1], shifted))
                q, e = q[at:], e[at:]
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            shift = _least_bound(q, e)
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 2 if shift > 1e-3 * min(q) else 0.0
            q, e = step
            shifted += shift
    return np.sort(np.array(found))[::-1]


def _least_bound(q: list[float], e: list[float]) -> float:
    """A value just below the smallest eigenvalue: the inverse of the sum of all inverses."""
    d = q[0]
    total = 1 / max(d, _TINY)
    for i, x in enumerate(e):
        d *= q[i + 1] / max(d + x, _TINY)
        total += 1 / max(d, _TINY)
    return 0.999999 / total if total < 1e280 else 0.0


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """The factors after one shifted step, or None if the shift was too large."""
    d = q[0] - shift
    new_q, new_e = [], []
    for i, x in enumerate(e):
        if d < 0:
            return None
        new_q.append(max(d + x, _TINY))
        ratio = q[i + 1] / new_q[-1]
        new_e.append(x * ratio)
        d = d * ratio - shift
    if d < 0 and shift > 0:
        return None
    return [*new_q, max(d, 0.0)], new_e


class _Twisted:
    """The factorization of B'B - value * I that meets at the entry where it is closest to singular."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n = len(diagonal)
        diagonal = np.where(np.abs(diagonal) < math.sqrt(_ZERO), math.sqrt(_ZERO), diagonal)
        d, ratio = diagonal**2, above / diagonal[:-1]
        least = max(value * 1e-16, _ZERO)  # equal values thus get pivots of equal size
        safe = lambda x: x if abs(x) > least else least
        self.down, self.up = np.zeros(n - 1), np.zeros(n - 1)
        top, bottom, from_top, from_bottom = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        from_top[0], from_bottom[-1] = -value, d[-1] - value
        for i in range(n - 1):
            top[i] = safe(from_top[i] + d[i])
            self.down[i] = d[i] * ratio[i] / top[i]
            from_top[i + 1] = self.down[i] * ratio[i] * from_top[i] - value
        for i in range(n - 2, -1, -1):
            from_bottom[i + 1] = safe(from_bottom[i + 1])
            bottom[i + 1] = safe(d[i] * ratio[i] ** 2 + from_bottom[i + 1])
            self.up[i] = d[i] * ratio[i] / bottom[i + 1]
            from_bottom[i] = from_bottom[i + 1] * d[i] / bottom[i + 1] - value
        middle = from_top + from_bottom + value
        self.at = k = int(np.argmin(np.abs(middle)))
        self.pivots = np.r_[top[:k], safe(middle[k]), bottom[k + 1 :]]

    def direction(self) -> np.ndarray:
        """The vector that the matrix almost maps to zero."""
        only = np.zeros(len(self.pivots))
        only[self.at] = 1
        return self._outward(only)

    def solve(self, right: np.ndarray) -> np.ndarray:
        """One step of inverse iteration."""
        x, k = right.copy(), self.at
        for i in range(1, k + 1):
            x[i] -= self.down[i - 1] * x[i - 1]
        for i in range(len(x) - 2, k - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        return self._outward(x / self.pivots)

    def _outward(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.at + 1, len(x)):
            x[i] -= self.up[i - 1] * x[i - 1]
        return x / np.linalg.norm(x)


def right_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for the largest squared singular values, given in falling order.

    Twisted factorizations give them one by one. Those of near-equal values are kept orthogonal.
    """
    scale = math.sqrt(values[0])
    diagonal, above, values = diagonal / scale, above / scale, values / values[0]
    random = np.random.default_rng(0)
    found = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        factors = _Twisted(diagonal, above, value)
        z = factors.direction()
        near = found[:, :j][:, values[:j] - value <= _NEAR * value]
        for _ in range(3 if near.shape[1] else 0):
            for _ in range(2):
                z = z - near @ (near.T @ z)
            if np.linalg.norm(z) < 1e-4:
                z = random.standard_normal(len(z))
                z -= near @ (near.T @ z)
            z = factors.solve(z / np.linalg.norm(z))
        for _ in range(2):
            z = z - near @ (near.T @ z)
        found[:, j] = z / np.linalg.norm(z)
    return found


# ------------------------------------------------------------------ the operator

@dataclass
class Whitening:
    """What turns a vector into its components; as small as a vector is wide, squared."""

    rows: int
    sums: np.ndarray  # per dimension, over all rows
    directions: np.ndarray  # unit vectors as columns
    variances: np.ndarray  # along them, falling
    explained: np.ndarray  # their shares of the whole variance

    def __call__(self, block: np.ndarray) -> np.ndarray:
        return _centred(block, self.rows, self.sums) @ self.directions / np.sqrt(self.variances)


def _centred(block: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Exact before the division for whole numbers, however far they lie from zero."""
    return (block * rows - sums) / rows


def _whole_or_double(vectors: DataFrame) -> DataFrame:
    """Rows with a usable vector `v`, as 64-bit whole numbers or doubles."""
    entry = vectors.schema["v"].dataType.elementType.simpleString()
    return vectors.where(usable("v") & (F.size("v") > 0)).withColumn(
        "v", F.col("v").cast("array<bigint>" if entry in ("bigint", "int", "smallint", "tinyint") else "array<double>"))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first components of all usable vectors `v`; fewer if the rest have no variance, None without rows.

    Vectors that are null or empty, or hold a null or non-finite entry, don't count; repeated rows count each. All
    others must have the same length.
    """
    vectors = _whole_or_double(vectors)
    shape = vectors.agg(F.count("*").alias("rows"), F.min(F.size("v")).alias("least"), F.max(F.size("v")).alias("width")).first()
    if not shape["rows"]:
        return None
    if shape["least"] != shape["width"]:
        raise ValueError(f"Vectors have between {shape['least']} and {shape['width']} entries")
    rows, width = shape["rows"], shape["width"]
    whole = vectors.schema["v"].dataType.elementType.simpleString() == "bigint"
    add = lambda found, block: block.sum(axis=0) + (0 if found is None else found)
    sums = _folded(vectors, width, add, lambda parts: np.sum(parts, axis=0), "i8" if whole else "f8")

    def factor(found: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        block = _centred(block, rows, sums)
        return np.linalg.qr(block if found is None else np.vstack([found, block]), "r")

    merge = lambda parts: np.linalg.qr(np.vstack([p.reshape(-1, width) for p in parts]), "r")
    last = _folded(vectors, width, factor, merge, "f8").reshape(-1, width)
    square = np.zeros((width, width))
    square[: len(last)] = last
    total = (square**2).sum()
    if not total > 0:
        return Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    diagonal, above, v = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    values = values[: min(components, int((values > values[0] * (width * 1e-15) ** 2 * rows).sum()))]
    return Whitening(rows, sums, v @ right_directions(diagonal, above, values), values / rows, values / total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry, sign aside, of the whitened rows' covariance minus the identity."""
    width, count = model.directions.shape

    def products(found: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(block)), model(block)])
        return white.T @ white + (0 if found is None else found)

    sums = _folded(_whole_or_double(vectors), width, products, lambda parts: np.sum(parts, axis=0), "f8").reshape(count + 1, -1)
    means = sums[0, 1:] / model.rows
    return float(np.abs(sums[1:, 1:] / model.rows - np.outer(means, means) - np.eye(count)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """id, v and whitened (one number a component) of every row that `fit` counts. Reads `id` and `v` only."""
    width, count = model.directions.shape
    rows = _whole_or_double(vectors.select("id", "v"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = [model(block) for block in _blocks([batch], width)]
            flat = pa.array(np.concatenate(white).ravel() if white else np.zeros(0), pa.float64())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.ListArray.from_arrays(ends, flat)], ["id", "v", "whitened"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(apply, f"id {kinds['id']}, v {kinds['v']}, whitened array<double>")
