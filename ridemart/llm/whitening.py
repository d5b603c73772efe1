"""Whitening of vectors: directions of greatest variance, scaled so that every component has variance one.

The covariance matrix is never formed, which would square the rounding errors. Each task reduces its centred rows,
block by block, to one triangular factor by QR; the factors of all tasks are stacked and reduced the same way in rounds.
What is left is one small matrix with the singular values and directions of all rows. Householder reflections make it
bidiagonal, shifted quotient differences (dqds) give its singular values, and a twisted factorisation for each of those
gives the direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.storage import Workspace

BLOCK_ROWS = 4096
#: Triangular factors reduced by one task, and the most that the driver takes.
FAN_IN = 32
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """`directions` has a column for each component, scaled to variance one; `explained` is its share of the variance."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal, and the orthogonal matrix that turns right singular vectors back into the input's."""
    work, size = matrix.astype(float), matrix.shape[1]
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < size - 2:
            v = reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds.

    Each step keeps the singular values up to a shift. The last quotient goes to zero and is then split off, so the
    values come out from the smallest on. A shift that is too large shows as a negative quotient and is tried again smaller.
    """
    q, e = diagonal**2, above**2
    tiny = max(q.max(initial=0), e.max(initial=0)) * EPS**2 + np.finfo(float).tiny
    found: list[float] = []
    blocks = [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        guess = 0.0
        while q:
            split = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (q[i] + shifted) + tiny), None)
            if split == len(q) - 2 or len(q) == 1:
                found.append(shifted + q.pop())
                e = e[: max(len(q) - 1, 0)]
                guess = 0.0
                continue
            if split is not None:
                blocks.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            for shift in (guess, guess / 4, 0.0):
                stepped = dqds_step(q, e, shift)
                if stepped:
                    break
            q, e, least = stepped
            shifted += shift
            guess = least * (1 - 4 * e[-1] / (q[-2] + e[-1] + tiny)) if e[-1] < q[-2] / 8 else least / 4
            guess = max(guess, 0.0)
    return np.sort(found)[::-1]


def dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step with the smallest quotient met; None if the shift exceeds the smallest squared singular value."""
    new_q, new_e = [], []
    d = least = q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, least


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """A unit vector v with B'B v = value * v, at right angles to `others`, which belong to values next to this one.

    Eliminating from the top and from the bottom meets in one row, the twist. Where the leftover pivot is smallest, the
    vector can be read off without solving for it; equal values differ in their twist.
    """
    size, tiny = len(diagonal), EPS * EPS * max(value, np.finfo(float).tiny)
    d = np.maximum(diagonal**2, tiny)
    ratio = np.divide(above, np.where(diagonal[:-1] == 0, np.sqrt(tiny), diagonal[:-1]))
    lower, upper = np.zeros(size - 1), np.zeros(size - 1)
    top, bottom = np.empty(size), np.empty(size)
    top[0], bottom[-1] = -value, d[-1] - value
    for i in range(size - 1):
        pivot = top[i] + d[i]
        lower[i] = ratio[i] * d[i] / (pivot if pivot else tiny)
        top[i + 1] = lower[i] * ratio[i] * top[i] - value
    for i in range(size - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + bottom[i + 1]
        share = d[i] / (pivot if pivot else tiny)
        upper[i] = ratio[i] * share
        bottom[i] = bottom[i + 1] * share - value
    best, least = np.zeros(size), np.inf
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        v = np.zeros(size)
        v[twist] = 1
        for i in range(twist - 1, -1, -1):
            v[i] = -lower[i] * v[i + 1]
        for i in range(twist, size - 1):
            v[i + 1] = -upper[i] * v[i]
        v /= np.linalg.norm(v)
        for _ in range(2):
            v -= others @ (others.T @ v)
        if length := np.linalg.norm(v):
            v /= length
            image = diagonal * v + np.append(above * v[1:], 0)
            error = np.linalg.norm(diagonal * image + np.append(0, above * image[:-1]) - value * v)
            if error < least:
                best, least = v, error
            if error <= 1e-12 * value:
                break
    return best


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest squared singular values of a square matrix and their right singular vectors, as columns."""
    diagonal, above, right = bidiagonal(factor)
    above[np.abs(above) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))] = 0
    values = squared_singular_values(diagonal, above)
    count = min(count, int((values > values[0] * (len(values) * EPS) ** 2).sum()))
    vectors = np.zeros((len(values), 0))
    for k in range(count):
        near = vectors[:, values[:k] - values[k] <= 1e-3 * values[k]]
        vectors = np.column_stack([vectors, twisted_vector(diagonal, above, values[k], near)])
    return values[:count], right @ vectors


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """ID and vector of the rows that have a vector with finite entries only."""
    entries = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), entries.alias("vector"))
    return rows.where(F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices in blocks, one for each length that occurs."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        same = column.filter(pa.array(lengths == length))
        for start in range(0, len(same), BLOCK_ROWS):
            yield same.slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def column_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors of the commonest length, and the sum of each of their entries, added up by task first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[int, tuple[int, np.ndarray]] = {}
        for block in (block for batch in batches for block in matrices(batch.column("vector"))):
            n, sums = added.get(block.shape[1], (0, 0))
            added[block.shape[1]] = n + len(block), sums + block.sum(axis=0)
        for size, (n, sums) in added.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "place": np.arange(size), "n": [n] * size, "total": sums})

    added = rows.select("vector").mapInArrow(add, "size bigint, place bigint, n bigint, total double")
    places = added.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = places.groupBy("size", "n").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("size")).first()
    return (found.n, np.array([place.total for place in found.sums])) if found else (0, np.zeros(0))


def triangular_factor(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of all rows less their mean."""
    size, schema = len(mean), "part bigint, vector array<double>"

    def reduced(part: int, blocks: Iterator[np.ndarray]) -> dict[str, list]:
        factor = np.zeros((0, size))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        return {"part": [part], "vector": [factor.ravel()]}

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block - mean for batch in batches for block in matrices(batch.column("vector")) if block.shape[1] == size)
        yield pa.RecordBatch.from_pydict(reduced(TaskContext.get().partitionId(), blocks))

    def stacked(key: tuple[pa.Scalar], factors: pa.Table) -> pa.Table:
        blocks = (factor.values.to_numpy().reshape(-1, size) for factor in factors.column("vector"))
        return pa.Table.from_pydict(reduced(key[0].as_py(), blocks))

    work = Workspace(rows.sparkSession, "whitening")
    factors = work.save(rows.select("vector").mapInArrow(centred, schema))
    while factors.count() > FAN_IN:
        factors = work.save(factors.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInArrow(stacked, schema))
    parts = [np.array(row.vector).reshape(-1, size) for row in factors.orderBy("part").collect()]
    return np.linalg.qr(np.vstack([*parts, np.zeros((size, size))]), mode="r")


def fit_whitening(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Fit the first `components` directions on all vectors; fewer if the vectors vary in fewer.

    Vectors that are null or hold null or non-finite entries take no part, nor do those of another length than most
    have. The driver holds a few square matrices as wide as a vector.
    """
    rows = usable(vectors, id_col, vector_col)
    n, sums = column_sums(rows)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    factor = triangular_factor(rows, sums / n) / np.sqrt(n)
    variances, directions = principal_directions(factor, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs((factor @ scaled).T @ (factor @ scaled) - np.eye(len(variances))).max(initial=0)
    return Whitening(n, sums, scaled, variances / (factor**2).sum(), float(error))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Columns: `vec_id`, `component`, `n` (vectors fitted on), `deviation` (n squared times the squared distance from the
    mean; exact for vectors of whole numbers, rounded for others, null beyond 63 bits), `whitened`, `explained` (share of
    all variance) and `identity_error` (how far the whitened covariance is from the identity). Vectors that can't be
    fitted on, see `fit_whitening`, give no rows. Vectors that are all equal have no components. Repeated rows each give
    their rows. Other columns of the input play no part.
    """
    count, size = len(fitted.explained), len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), size))
            start = 0
            for block in matrices(kept.column("vector")):
                ids = kept.column("vec_id").slice(start, len(block))
                start += len(block)
                apart = fitted.rows * block - fitted.sums
                if np.abs(apart).max() < 2**52:
                    apart = fitted.rows * np.rint(block).astype(np.int64) - fitted.sums.astype(np.int64) if (block == np.rint(block)).all() else apart
                fits = np.square(apart.astype(float)).sum(axis=1) < 2**62
                squares = np.square(np.where(fits[:, None], apart, 0)).sum(axis=1)
                columns = {
                    "vec_id": ids.take(pa.array(np.repeat(np.arange(len(block)), count))),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(block)), pa.int32()),
                    "deviation": pa.array(np.repeat(np.rint(squares).astype(np.int64), count), mask=np.repeat(~fits, count)),
                    "whitened": ((block - fitted.sums / fitted.rows) @ fitted.directions).ravel(),
                    "explained": np.tile(fitted.explained, len(block)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = usable(vectors, id_col, vector_col)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"vec_id {id_type}, component int, deviation bigint, whitened double, explained double")
    return found.select(
        "vec_id", "component", F.lit(fitted.rows).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(fitted.identity_error).alias("identity_error"),
    )
