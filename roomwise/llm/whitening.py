"""Embedding whitening by spectral divide and conquer of the covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import saved

SCALE = 256
COMPONENTS = 4
EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs.

    Dynamically weighted Halley steps: a QR step while the matrix may be badly
    conditioned, a cheaper linear solve afterwards.  Singular values down to
    rounding error reach 1; an exact zero stays 0.
    """
    eye = np.eye(len(a))
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(30):
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:
            q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))[0]
            step = (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        else:
            step = (wa - wb / wc) * np.linalg.solve(eye + wc * x.T @ x, x.T).T
        new = wb / wc * x + step
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def principal_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    The polar factor of the matrix less its mean eigenvalue projects on the
    eigenvectors above the mean.  Both subspaces are split again until every part
    is diagonal; parts below the wanted components are left alone.
    """
    return _split(a, most, EPS * len(a) * np.linalg.norm(a) / 8, np.random.default_rng(0))


def _split(a: np.ndarray, most: int, small: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    size, diagonal = len(a), np.diag(a)
    if np.linalg.norm(a - np.diag(diagonal)) <= small:
        order = np.argsort(-diagonal, kind="stable")[:most]
        return diagonal[order], np.eye(size)[:, order]
    eye, spread = np.eye(size), np.linalg.norm(a - np.eye(size) * diagonal.mean())
    # An eigenvalue that equals the shift has no sign; one of the next shifts equals none and splits the matrix.
    for nudge in np.linspace(0, 0.1 / size, size + 1):
        sign = polar_factor(a - (diagonal.mean() + nudge * spread) * eye)
        above = round((size + np.trace(sign)) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - eye) < 1e-8 * size:
            break
    else:
        raise ArithmeticError("the matrix has no shift that splits its eigenvalues")
    upper, lower = (eye + sign) / 2, (eye - sign) / 2
    basis = random.standard_normal((size, size))
    for _ in range(2):
        basis = np.linalg.qr(np.hstack([upper @ basis[:, :above], lower @ basis[:, above:]]))[0]
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        left = most - sum(map(len, values))
        if left > 0:
            inner = part.T @ a @ part
            found, inside = _split((inner + inner.T) / 2, left, small, random)
            values.append(found)
            vectors.append(part @ inside)
    return np.concatenate(values), np.hstack(vectors)


def whole_points(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components as ``floor(256 * c)``, of vectors that are all finite numbers."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of whole numbers; shorter lists end in zeros."""
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
    return rows


def _total(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of the array that ``part`` makes of each batch of points, flattened.

    A task sends one number per cell and Spark adds them up, so the driver gets as
    many numbers as the array has cells.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0), width)).ravel() for batch in batches)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = points.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Takes ``vec_id`` and ``embedding``.  Components become ``x = floor(256 * c)``, and
    the mean and covariance are those of the different ``x`` vectors, so copies do not
    weigh more.  Returns for each vector and component (from 1, by falling variance):
    ``n``, how many different vectors there are; ``deviation``, the exact squared
    distance of ``n * x`` from their sum; ``whitened``, the scaled projection;
    ``explained``, the component's share of all variance; and ``identity_error``, the
    largest entry by which the covariance of ``whitened`` misses the identity.

    Vectors that are null or hold a null, NaN or infinity are left out.  A shorter
    vector counts as if zeros followed, yet differs from one with the zeros written
    out.  Repeated rows stay repeated.  Components without variance are left out, so
    a table without two different vectors gives no rows.

    Only sums over the table reach the driver: as many numbers as a covariance has.
    """
    points = whole_points(vectors)
    fit = saved(points.select("x", F.size("x").alias("width")).distinct(), "different-vectors")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    total = _total(fit, lambda x: x.sum(axis=0), width, "long").astype(np.int64)
    if not len(total):
        return _described(points.limit(0), lambda x: np.zeros((len(x), 0)), total, n, np.zeros(0), 0.0)
    mean = total / n
    outer = lambda x: x.T @ x
    covariance = _total(fit, lambda x: outer(x - mean), width, "double").reshape(width, width) / n
    values, axes = principal_components((covariance + covariance.T) / 2, components)
    real = values > EPS * width * np.trace(covariance)
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    left = _total(fit, lambda x: outer((x - mean) @ scaled), width, "double") / n - np.eye(len(values)).ravel()
    return _described(points, lambda x: (x - mean) @ scaled, total, n, values / np.trace(covariance),
                      float(np.abs(left).max(initial=0)))


def _described(points: DataFrame, project: Callable[[np.ndarray], np.ndarray], total: np.ndarray, n: int,
               explained: np.ndarray, error: float) -> DataFrame:
    """A row for each point and component."""
    k, width = len(explained), len(total)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            yield pa.record_batch([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.repeat((x * x).sum(axis=1), k)),
                pa.array(np.repeat(x @ total, k))], ["vec_id", "component", "whitened", "explained", "square", "along"])

    found = points.mapInArrow(rows, "vec_id long, component int, whitened double, explained double, square long, "
                                    "along long")
    # (n * x - S)^2 summed over the dimensions, in whole numbers of any size.
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = (whole(n * n) * F.col("square") - whole(2 * n) * F.col("along")
                 + whole(sum(int(s) ** 2 for s in total)))
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"),
                        deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
                        F.lit(error).alias("identity_error"))
