"""Whiten embeddings: project them on their principal components, each scaled to variance 1.

The components come from the covariance by spectral divide and conquer: the polar factor of
the covariance, shifted by its mean eigenvalue, is 1 on the directions above the mean and -1
on those below.  That splits the space in two, and each part is split again until every
direction stands alone.  Polar factors are found by dynamically weighted Halley steps, which
need QR decompositions only (QDWH).

Sums and covariances are added up by Spark; the driver holds a matrix of the dimensions, never
rows.  Covariances are taken over distinct vectors, so repeated rows have no weight.

Vectors that are null or empty, hold a null, infinite or undefined entry, or don't have the
usual number of entries take no part.  Entries count as steps of 1/64, which makes sums exact.
Directions without any variance have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import staged

#: Entries are counted in steps of 1 / SCALE, from -OFFSET on.
SCALE, OFFSET = 64, 1_000_000

ROUNDING = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: 1 on its positive eigenvectors, -1 on its negative ones."""
    size = len(a)
    x = a / np.linalg.norm(a, 1)
    try:
        least = 1 / (np.linalg.norm(np.linalg.inv(x), 1))
    except np.linalg.LinAlgError:
        least = ROUNDING
    least = min(max(least / np.sqrt(size), ROUNDING), 1.0)
    for _ in range(30):
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        after = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        moved, x = np.linalg.norm(after - x), (after + after.T) / 2
        least = min(least * (p + q * square) / (1 + r * square), 1.0)
        if moved < np.cbrt(ROUNDING) and 1 - least < 10 * ROUNDING:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions above and below a shift near the mean eigenvalue."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / size
    # An eigenvalue may lie on the shift; then the next shift parts them.
    for shift in (0.0, 0.1, -0.1, 0.23, -0.23, 0.41, -0.41):
        projector = (polar(a - (mean + shift * spread) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-8:
            break
    above = min(max(above, 1), size - 1)
    basis = np.linalg.qr(projector @ np.random.default_rng(1).normal(size=(size, size)))[0][:, :above]
    full = np.linalg.qr(projector @ basis, mode="complete")[0]
    return full[:, :above], full[:, above:]


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and the unit eigenvectors as columns."""
    noise = np.linalg.norm(covariance) * ROUNDING
    values, vectors, parts = [], [], [np.eye(len(covariance))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        if len(inner) == 1 or np.linalg.norm(inner - np.diag(np.diag(inner))) <= noise:
            values.extend(np.diag(inner))
            vectors.extend(basis.T)
        else:
            parts.extend(basis @ part for part in _split(inner))
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors)[order].T


def _added(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(x)`` over all batches ``x`` of the vectors in ``df``, flat; empty if there are none."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                value = part(np.stack(batch["x"].to_numpy())).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    added = df.select("x").mapInPandas(parts, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return added.toPandas().sort_values("at")["value"].to_numpy()


def in_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps, of the vectors that take part."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    kept = vectors.where(fine).select("vec_id", F.transform(values, lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))
    sizes = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return kept.where(F.size("x") == (sizes[0]["size"] if sizes else 0))


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """A row per vector and component: the whitened value, and how well the components fit.

    ``n`` is the number of distinct vectors; ``deviation`` the squared distance from their mean
    times ``n`` squared (null where it is beyond a long); ``explained`` the component's share of
    the variance; ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    steps = staged(in_steps(vectors), "embedding-steps")
    distinct = staged(steps.select("x").distinct(), "distinct-embeddings")
    n = distinct.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _added(distinct, lambda x: x.sum(axis=0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _added(distinct, lambda x: centred(x).T @ centred(x), "double").reshape(len(sums), -1) / n
    values, axes = components(covariance)
    kept = min(count, int((values > values.max() * len(values) * ROUNDING).sum()))
    scaled, explained = axes[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance)
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return np.vstack([white.sum(axis=0), white.T @ white])

    found = _added(distinct, moments, "double").reshape(kept + 1, kept) / n
    error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(kept)).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            away = n * x - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pd.Series((away**2).sum(axis=1), dtype="Int64").where(fits)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(kept).to_numpy(), "component": np.tile(np.arange(1, kept + 1), len(x)), "n": n,
                "deviation": deviation.repeat(kept).array, "whitened": (centred(x) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error,
            })

    return steps.mapInPandas(project, schema)
