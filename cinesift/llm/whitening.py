"""Embeddings turned and scaled so that their components are uncorrelated and equally spread.

The vectors' sums and covariance are added up where the vectors lie. The covariance matrix, whose
size only depends on the vectors' length, is then solved in two steps: single precision gives
all eigenvectors at once, and a few matrix products in extended precision correct them
(Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition").
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

MAX_STEPS = 30


class NotRefined(ArithmeticError):
    """The corrections of the eigenvectors did not become small."""


def fixed_point(column: str, scale: int = 1024, shift: int = 100_000) -> str:
    """SQL for an embedding as whole numbers, floor(scale * entry) + shift; null if an entry is null or not finite."""
    bad = f"exists({column}, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))"
    return f"CASE WHEN NOT {bad} THEN transform({column}, c -> floor({scale} * CAST(c AS DOUBLE)) + {shift}) END"


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of a symmetric matrix, from approximate eigenvectors.

    Each step takes a few matrix products and squares the error. Eigenvalues too close to be told
    apart at a step form a cluster. The vectors of a cluster span the right space but are mixed,
    so the small problem within that space is solved by itself, after taking off the cluster's
    mean eigenvalue, which makes the differences large beside the values.
    """
    exact = np.finfo(np.longdouble).eps
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    one, norm = np.eye(len(a), dtype=np.longdouble), np.abs(a).sum(axis=1).max(initial=0)
    rounding = 16 * np.sqrt(len(a)) * exact
    for _ in range(MAX_STEPS):
        off, image = one - x.T @ x, x.T @ a @ x
        off, image = (off + off.T) / 2, (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(off))
        gaps = values[None, :] - values[:, None]
        # across a smaller gap, rounding alone would turn the vectors by more than a step may
        unsure = max(norm * np.sqrt(exact), 2 * (np.sqrt(((image - np.diag(values)) ** 2).sum()) + norm * np.sqrt((off ** 2).sum())))
        near = np.abs(gaps) <= unsure
        mixed = np.where(one == 1, 0, image + values[None, :] * off) / norm
        wrong = max(np.abs(off).max(), np.abs(np.where(near, 0, mixed)).max())
        if wrong <= rounding and np.abs(mixed).max() <= np.finfo(np.float64).eps / 8:
            return values.astype(np.float64), x.astype(np.float64)
        x = x + x @ np.where(near, off / 2, mixed * norm / np.where(near, 1, gaps))
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1):
            if len(cluster) > 1:
                inside, mean = x[:, cluster], values[cluster].mean()
                small = inside.T @ (a @ inside - mean * inside)
                _, turn = np.linalg.eigh(((small + small.T) / (2 * np.abs(small).max() or 1)).astype(np.float64))
                turn = turn.astype(np.longdouble)
                # made orthogonal beyond double precision, so that the step's gain is kept
                x[:, cluster] = inside @ (turn + turn @ (np.eye(len(turn)) - turn.T @ turn) / 2)
    raise NotRefined(f"still {wrong} off after {MAX_STEPS} steps")


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    largest = np.abs(matrix).max(initial=0)
    if not largest:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    _, rough = np.linalg.eigh((matrix / largest).astype(np.float32))
    values, vectors = refine_eigenvectors(matrix / largest, rough)
    order = np.argsort(-values, kind="stable")
    return values[order] * largest, vectors[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(vectors: DataFrame, column: str, size: int, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix, divisor ``count``, of a column of vectors with known sums."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            # whole numbers stay exact until they are centred
            centred = (_matrix(batch.column(0), size) * count - sums) / count
            total += centred.T @ centred
        yield pa.record_batch({"place": pa.array(np.arange(size * size)), "product": pa.array(total.ravel())})

    found = vectors.select(column).mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).toArrow()
    matrix = np.zeros(size * size)
    matrix[found["place"].to_numpy()] = found["product"].to_numpy()
    return matrix.reshape(size, size) / count


class Whitening(NamedTuple):
    """What turns a vector into uncorrelated components of variance one."""

    count: int
    sums: np.ndarray        # of all vectors, exact
    values: np.ndarray      # variance of each component, falling
    components: np.ndarray  # unit vectors, in columns
    trace: float            # variance of all dimensions together


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit on all rows: vectors of whole numbers, all of one length. None for an empty table.

    Components without any spread can't be scaled and are left out.
    """
    summed = vectors.select(F.posexplode(column).alias("place", "x")).groupBy("place").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    rows = sorted(summed.collect())
    if not rows:
        return None
    count, sums = rows[0]["n"], np.array([r["total"] for r in rows], dtype=np.int64)
    matrix = covariance(vectors, column, len(sums), count, sums)
    values, found = eigenvectors(matrix)
    spread = values[:components] > len(sums) * np.finfo(np.float64).eps * values[:1]
    kept = int(spread.sum())
    return Whitening(count, sums, values[:kept], found[:, :kept], float(np.trace(matrix)))


def apply_whitening(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, a list of components, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of fitted
    vectors; null if that passes 64 bits.
    """
    scale = fitted.components / np.sqrt(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(column), len(fitted.sums))
            apart = x * fitted.count - fitted.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            whitened = apart / fitted.count @ scale
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scale.shape[1], whitened.ravel())
            yield pa.record_batch([*batch.columns, lists, pa.array((apart ** 2).sum(axis=1), mask=~fits)],
                                  names=[*batch.schema.names, "whitened", "deviation"])

    schema = StructType([*vectors.schema.fields, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])
    return vectors.mapInArrow(project, schema)


def whiten(vectors: DataFrame, column: str, components: int) -> DataFrame:
    """One row per vector and component, with the columns of ``vectors`` but for ``column``.

    Added are ``component`` (from 1, by falling variance), ``n`` (vectors fitted), ``deviation``,
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``: the
    largest entry by which the whitened vectors' covariance differs from the identity.

    Rows with a null vector are left out, and those of another length than most rows' (the
    longer at a tie). Repeated rows count and come back each time. An empty table gives no rows,
    and so do vectors that are all equal.
    """
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    keep = [c for c in vectors.columns if c != column and c not in added]
    vectors = vectors.where(F.col(column).isNotNull()).select(*keep, column)
    usual = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.where(F.size(column) == (usual["size"] if usual else 0))
    fitted = fit_whitening(vectors, column, components)
    if fitted is None or not len(fitted.values):
        empty = ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in zip(added, ("INT", "LONG", "LONG", "DOUBLE", "DOUBLE", "DOUBLE"), strict=True))
        return vectors.selectExpr(*keep, empty.split(", ")[0], *empty.split(", ")[1:]).limit(0)
    whitened = apply_whitening(vectors, column, fitted)
    size = len(fitted.values)
    sums = np.zeros(size)
    error = float(np.abs(covariance(whitened, "whitened", size, fitted.count, sums) - np.eye(size)).max())
    shares = F.array(*(F.lit(float(v / fitted.trace)) for v in fitted.values))
    return (whitened.select(*keep, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(*keep, (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
                    shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))
