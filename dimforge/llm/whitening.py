"""Embeddings turned into uncorrelated components of equal variance.

The components are found by spectral divide and conquer: the polar factor of the covariance less a
shift tells the eigenvalues above the shift from those below, which splits the space into two
invariant subspaces, and so on until single directions are left. Tasks sum up the covariance, the
driver handles one matrix of the vectors' dimensions, and tasks apply the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Entries are rounded down to steps of 1 / STEPS and moved by OFFSET, so that sums of them are exact.
STEPS, OFFSET = 64, 1_000_000
#: Vectors with greater entries than this are left out, as they would not keep exact sums.
GREATEST = 2.0**40
EPSILON = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    Each step's weights fit the least singular value that can be left, so six steps are enough for any
    matrix whose condition double precision can express. Steps use QR factors, never an inverse.
    """
    n = len(a)
    x, least = a / max(np.linalg.norm(a), np.finfo(np.float64).tiny), EPSILON
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + d)
        one = p + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * p)) / 2
        two = (one - 1) ** 2 / 4
        three = one + two - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(three) * x, np.eye(n)]))
        x, before = two / three * x + (one - two / three) / np.sqrt(three) * (q[:n] @ q[n:].T), x
        least = min(1.0, least * (one + two * square) / (1 + three * square))
        if 1 - least < 10 * EPSILON and np.linalg.norm(x - before) < EPSILON ** (1 / 3):
            break
    return (x + x.T) / 2


def split_space(a: np.ndarray, size: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of a symmetric matrix; None if it is a multiple of the identity.

    Shifts that an eigenvalue is too close to don't split cleanly; then another one is tried, and the
    cleanest split of all counts.
    """
    n, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * EPSILON * size:
        return None
    best, least = None, np.inf
    for shift in [np.median(np.diag(a)), middle, *(middle + spread / n * rng.uniform(-0.5, 0.5, 10))]:
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(above)))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(above @ rng.standard_normal((n, rank)))
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        rest = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if rest < least:
            best, least = (basis[:, :rank], basis[:, rank:]), rest
        if rest <= 4 * EPSILON * n * size:
            break
    return best


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    rng, size = np.random.default_rng(11), float(np.linalg.norm(a))
    waiting, vectors = [np.eye(len(a))], []
    while waiting:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        halves = split_space((part + part.T) / 2, size, rng) if len(part) > 1 else None
        if halves:
            waiting += [basis @ half for half in halves]
        else:
            vectors.append(basis)
    vectors, _ = np.linalg.qr(np.hstack(vectors))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold `dimensions` finite entries, and these as whole numbers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dimensions)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), dimensions)
    with np.errstate(invalid="ignore"):
        fine = (np.abs(entries) < GREATEST).all(axis=1)  # false for missing entries, which come as not a number
    return rows[fine], np.floor(STEPS * entries[fine]).astype(np.int64) + OFFSET


def summed(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` over all runs of whole vectors.

    Each task adds up its own. A few tasks, the square root of the number of shuffle partitions, add up
    those, and the driver gets one small array from each.
    """
    kind = part(np.zeros((0, dimensions), np.int64))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = kind.copy()
        for batch in batches:
            total += part(whole_vectors(batch.column(0), dimensions)[1])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = kind.copy()
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_py(), kind.dtype).reshape(kind.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    few = int(np.ceil(np.sqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    totals = vectors.mapInArrow(own, "total binary").repartition(few).mapInArrow(together, "total binary")
    return sum((np.frombuffer(row["total"], kind.dtype).reshape(kind.shape) for row in totals.toLocalIterator()), kind)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components: count and sums of the vectors, and the kept components.

    weights has a column for each component: its eigenvector over the root of its variance. explained is
    each one's share of the whole variance. error is the largest entry by which the components'
    covariance differs from the identity.
    """

    count: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def components(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.count, 1)) @ self.weights

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector from the mean, times the count squared; None beyond 64 bits."""
        away = self.count * x - self.sums
        if not away.size or float(np.abs(away).max()) ** 2 * away.shape[1] < 2.0**62:
            return (away * away).sum(axis=1).tolist()
        exact = (sum(v * v for v in row) for row in away.tolist())
        return [v if v < 1 << 63 else None for v in exact]


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """Learn the `most` strongest components from a table with one column of vectors, all rows of it.

    Three passes: sums, then the covariance of centred vectors, then that of the components. Vectors of
    another length than the most frequent one are left out. Components without variance aren't kept.
    """
    lengths = vectors.toDF("v").where("v is not null").groupBy(F.size("v").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 0
    counted = summed(vectors, dimensions, lambda x: np.append(len(x), x.sum(axis=0)))
    count, sums = int(counted[0]), counted[1:]

    def products(x: np.ndarray) -> np.ndarray:
        x = x - sums / max(count, 1)
        return x.T @ x

    if not count or not dimensions:
        return Whitening(0, np.zeros(dimensions, np.int64), np.zeros((dimensions, 0)), np.zeros(0))
    covariance = summed(vectors, dimensions, products) / count
    values, directions = spectrum(covariance)
    kept = np.flatnonzero(values > dimensions * EPSILON * max(values[0], 1e-9))[:most]
    found = Whitening(count, sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance) if len(kept) else np.zeros(0))

    def moments(x: np.ndarray) -> np.ndarray:
        y = found.components(x)
        return np.vstack([y.sum(axis=0), y.T @ y])

    mean, *second = summed(vectors, dimensions, moments) / count
    error = float(np.abs(np.array(second) - np.outer(mean, mean) - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(count, sums, found.weights, found.explained, error)


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The key, deviation and whitened components of each vector that the model can read.

    Null vectors go, and so do those with a missing or infinite entry or of another length. Repeated
    rows and null keys stay. deviation is the squared distance from the mean, times the squared count.
    Other columns are ignored. Nothing is shuffled.
    """
    schema = vectors.select(F.col(key)).schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch.column(1), len(model.sums))
            found = model.components(x)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1])
            columns = [batch.column(0).take(pa.array(rows)), pa.array(model.deviations(x), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.select(F.col(key), F.col(column)).mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, a row for each, with the model's figures."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    model = fit(vectors.select("embedding"))
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.lit(model.explained.tolist() or [0.0]), F.col("at") + 1)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(model.error).alias("identity_error"))
