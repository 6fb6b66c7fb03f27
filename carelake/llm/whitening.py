"""Whiten embeddings: centre them and scale their main directions to equal, uncorrelated variance.

Tasks reduce their centred rows to triangular factors (QR), which are merged in
small groups until one is left. Its size depends on the vectors' length alone, so
the rest is done at once: Householder reflections make it bidiagonal, the qd
algorithm with shifts finds its singular values, each to full relative accuracy, and
twisted factorisations give the directions.

Entries are put on a grid of whole numbers first, so that counts, sums and
deviations are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import stored

EPS = float(np.finfo(float).eps)
#: So many triangular factors are merged by one task.
MERGED = 32


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted grid vectors with their ``sums``; each column of ``directions`` whitens one component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``B``, and an orthogonal ``Q``, with ``rᵀr = Q BᵀB Qᵀ``."""
    r = r.copy()
    size = len(r)
    q = np.eye(size)

    def reflection(v: np.ndarray) -> np.ndarray:
        v = v.copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflection(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < size - 2:
            v = reflection(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diagonal(r).copy(), np.diagonal(r, 1).copy(), q


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One qd step. The last value is negative, and the others end early, if ``shift`` exceeds the least eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return new_q, new_e, d
        top = d + off
        ratio = q[k + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d


def singular_squares(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [([float(a * a) for a in diagonal], [float(b * b) for b in upper], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            if len(q) == 1:
                found.append(moved + q.pop())
                break
            split = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS * EPS * (moved + q[k]) or e[k] <= EPS * EPS * (moved + q[k + 1])), None)
            if split is not None:
                blocks.append((q[: split + 1], e[:split], moved))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            # The least eigenvalue of the last two rows is close to the least of all, and never below it.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            shift = max(0.0, (a * b - c) / ((a + b) / 2 + np.hypot((a - b) / 2, np.sqrt(c))))
            for _ in range(4):
                new_q, new_e, last = _shifted(q, e, shift)
                if last >= 0:
                    break
                shift = max(0.0, shift + last) if len(new_q) == len(q) else shift / 4
            else:
                shift = 0.0
                new_q, new_e, _ = _shifted(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``BᵀB`` for its eigenvalues ``values`` (largest first), as columns.

    ``BᵀB`` less an eigenvalue is factorised from both ends; where the two meet with
    the least remainder, the eigenvector is largest and can be read off. Vectors of
    values that are almost equal are taken from different meeting points and made
    orthogonal.
    """
    size = len(diagonal)
    if not len(values):
        return np.zeros((size, 0))
    least = EPS * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    a = np.where(np.abs(diagonal) < least, least, diagonal)
    d, low = a * a, upper / a[:-1]
    tiny = least * least

    def nonzero(x: float) -> float:
        return x if abs(x) > tiny else tiny

    out = np.zeros((size, len(values)))
    for column, value in enumerate(values):
        down, up = np.zeros(size), np.zeros(size)
        left, right = np.zeros(size - 1), np.zeros(size - 1)
        down[0], up[-1] = -value, d[-1] - value
        for k in range(size - 1):
            left[k] = d[k] * low[k] / nonzero(d[k] + down[k])
            down[k + 1] = left[k] * low[k] * down[k] - value
        for k in range(size - 2, -1, -1):
            below = nonzero(up[k + 1])
            ratio = d[k] / nonzero(d[k] * low[k] ** 2 + below)
            right[k] = low[k] * ratio
            up[k] = below * ratio - value
        near = [c for c in range(column) if values[c] - value <= 1e-6 * values[c]]
        for start in np.argsort(np.abs(down + up + value), kind="stable"):
            z = np.zeros(size)
            z[start] = 1
            for k in range(start - 1, -1, -1):
                z[k] = -left[k] * z[k + 1]
            for k in range(start, size - 1):
                z[k + 1] = -right[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2 if near else 0):
                z -= out[:, near] @ (out[:, near].T @ z)
            length = np.linalg.norm(z)
            if length > 0.1:
                break
        out[:, column] = z / length
    return out


def on_grid(vector: Column, scale: float, shift: int) -> Column:
    """Each entry as ``floor(scale * entry) + shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _per_task(rows: DataFrame, make: Callable[[np.ndarray, np.ndarray | None], np.ndarray], kind: str) -> DataFrame:
    """Fold the arrays of each task's rows into one array ``x``; tasks without rows give none."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            if len(batch):
                state = make(np.stack(batch.x), state)
        if state is not None:
            yield pd.DataFrame({"x": [state.ravel()]})

    return rows.mapInPandas(fold, f"x array<{kind}>")


def _added(tasks: DataFrame) -> np.ndarray:
    """Sum of equally long arrays, entry by entry."""
    sums = tasks.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    return np.array([r.x for r in sorted(sums.collect())])


def _triangle(rows: DataFrame, centre: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """Triangular factor of all centred rows."""

    def reduce_rows(x: np.ndarray, r: np.ndarray | None) -> np.ndarray:
        return np.linalg.qr(centre(x) if r is None else np.vstack([r, centre(x)]), mode="r")

    def merge(x: np.ndarray, r: np.ndarray | None) -> np.ndarray:
        x = x.reshape(-1, length)
        return np.linalg.qr(x if r is None else np.vstack([r, x]), mode="r")

    def whole(r: np.ndarray) -> np.ndarray:
        return np.vstack([r, np.zeros((max(0, length - len(r)), length))])

    factors = stored(_per_task(rows, lambda x, r: whole(reduce_rows(x, r)), "double"), "whitening_factors")
    while (count := factors.count()) > MERGED:
        factors = stored(_per_task(factors.repartition(-(-count // MERGED)), merge, "double"), "whitening_factors")
    return whole(np.linalg.qr(np.vstack([np.reshape(f.x, (-1, length)) for f in factors.collect()]), mode="r"))


def learn(grid: DataFrame, components: int) -> Whitening | None:
    """Fit a whitening to the different vectors of ``grid`` (column ``x``, whole numbers, one length).

    Copies count once. Directions without variance are left out, so there may be
    fewer than ``components``. None if there are no vectors.
    """
    rows = stored(grid.select("x").distinct(), "whitening_vectors")

    def add(x: np.ndarray, sums: np.ndarray | None) -> np.ndarray:
        new = np.concatenate([[len(x)], x.sum(axis=0)])
        return new if sums is None else sums + new

    counted = _added(_per_task(rows, add, "bigint"))
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:]

    def centre(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    diagonal, upper, turned = bidiagonalise(_triangle(rows, centre, len(sums)))
    squares = singular_squares(diagonal, upper)
    kept = squares[squares > (len(sums) * EPS) ** 2 * squares[0]][:components]
    directions = turned @ twisted_vectors(diagonal, upper, kept) / np.sqrt(kept / n)

    def moments(x: np.ndarray, state: np.ndarray | None) -> np.ndarray:
        white = centre(x) @ directions
        new = np.vstack([white.sum(axis=0), white.T @ white])
        return new if state is None else state.reshape(new.shape) + new

    error = 0.0
    if len(kept):
        found = _added(_per_task(rows, moments, "double")).reshape(-1, len(kept)) / n
        error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(kept))).max())
    return Whitening(n, sums, directions, kept / squares.sum() if len(kept) else kept, error)


def whiten(vectors: DataFrame, components: int, scale: float, shift: int, vector: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened`` (an array, most variance first) and ``deviation`` to each usable vector, and return the fit too.

    ``deviation`` is the squared distance from the mean times the squared number of
    fitted vectors, exact. Rows whose vector is null, empty or has a null, NaN or
    infinite entry are left out, and so are rows of another length than the most
    common one. Repeated vectors keep all their rows. Without any usable vector
    the result is empty and the fit is None.
    """
    rows = vectors.where(usable(F.col(vector)))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(vector) == (lengths.length if lengths else 0))
    grid = on_grid(F.col(vector), scale, shift)
    fit = learn(rows.select(grid.alias("x")), components)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        off = fit.n * np.stack(x) - fit.sums
        wide = off if int(np.abs(off).max()) ** 2 * off.shape[1] < 2**63 else off.astype(object)
        return pd.DataFrame({"deviation": [int(v) for v in (wide * wide).sum(axis=1)], "whitened": list(off / fit.n @ fit.directions)})

    kept = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    return rows.withColumn("__white", project(grid)).select(*kept, "__white.deviation", "__white.whitened"), fit
