"""Whitening of embeddings: directions without correlation, each with variance one.

Embeddings are counted in whole steps, so that equal vectors can be told exactly and sums do not depend
on how rows are spread over tasks. Mean and covariance are taken over the different vectors, so a vector that
many rows repeat does not bend the result. Only matrices of the embedding's width reach one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.leading_eigenvectors import leading_eigenvectors
from txnrisk.llm.tables import read_table, stored

STEPS = 256
COMPONENTS = 4


def in_steps(rows: DataFrame, embedding: str = "embedding", key: str = "vec_id", steps: int = STEPS) -> DataFrame:
    """``key`` and x, the embedding in whole steps of 1 / ``steps``, rounded down. Leaves out rows whose
    embedding is null, empty, or holds a null, NaN or infinite entry."""
    entries = F.transform(rows[embedding], lambda c: c.cast("double"))
    unusable = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return rows.select(rows[key].alias(key), entries.alias("x")).where((F.size("x") > 0) & ~F.exists("x", unusable)).select(
        key, F.transform("x", lambda c: F.floor(c * steps)).alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                # Halves of 32 bits, whose sums over a batch fit 64.
                x = _matrix(batch["x"])
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"i": np.arange(x.shape[1]), "n": np.full(x.shape[1], len(x)), "high": high, "low": low})

    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    rows = vectors.mapInArrow(run, "i long, n long, high long, low long").groupBy("i").agg(
        F.sum("n").alias("n"), total("high"), total("low")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), [(int(r["high"]) << 32) + int(r["low"]) for r in rows]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n) of column x.

    Vectors are centred on the mean's nearest whole number before they are multiplied. All products are
    then whole numbers and add up exactly as long as they stay below 2**53; the rest of the mean is taken
    off at the end, in exact arithmetic."""
    centre = [(2 * s + n) // (2 * n) for s in sums]
    left = [s - n * c for s, c in zip(sums, centre)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0
        for batch in batches:
            if len(batch):
                x = (_matrix(batch["x"]) - np.array(centre)).astype(float)
                products = products + x.T @ x
        if isinstance(products, np.ndarray):
            i, j = np.triu_indices(len(products))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "product": products[i, j]})

    matrix = np.zeros((len(sums), len(sums)))
    for i, j, product in vectors.mapInArrow(run, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product")).collect():
        matrix[i, j] = matrix[j, i] = (n * int(product) - left[i] * left[j]) / n ** 2
    return matrix


def _projected(x: np.ndarray, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    """``x`` less its mean, along each row of ``axes``."""
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])
    return ((x - whole) - rest) @ axes.T


def identity_error(vectors: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = _projected(_matrix(batch["x"]), n, sums, axes)
                i, j = np.indices((len(axes), len(axes)))
                yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "product": (white.T @ white).ravel()})

    rows = vectors.mapInArrow(run, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product")).collect()
    return max(abs(product / n - (i == j)) for i, j, product in rows)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of (n * x - sums) ** 2 per row, exactly; None where it exceeds 64 bits."""
    largest = n * float(np.abs(x).max(initial=0)) + max(abs(s) for s in sums)
    if x.shape[1] * largest ** 2 < 2 ** 62:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]


def whitened(rows: DataFrame, embedding: str = "embedding", key: str = "vec_id", components: int = COMPONENTS,
             steps: int = STEPS) -> DataFrame:
    """Each usable embedding along the leading principal components, scaled to variance one.

    Returns per row and component (numbered from 1, by falling variance): ``key``, component, n (number of
    different vectors), deviation (squared distance from the mean times n squared, in steps; null where it
    exceeds 64 bits), whitened, explained (share of the variance) and identity_error (see there).

    Rows whose embedding is null, empty, or holds null or non-finite entries are left out, and so are those of
    another width than most different vectors have. Repeated rows and rows without ``key`` are all returned.
    Directions without variance have no component: an empty table, or one with a single different vector, gives
    no rows. Other columns are ignored.
    """
    points = in_steps(rows, embedding, key, steps)
    different = stored(points.select("x").distinct())
    widths = different.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    different = different.where(F.size("x") == width)

    n, sums = dimension_sums(different)
    matrix = covariance(different, n, sums) if n else np.zeros((0, 0))
    values, vectors = leading_eigenvectors(matrix, components)
    axes = vectors / np.sqrt(values)[:, None]
    explained = F.array(*[F.lit(float(value / np.trace(matrix))) for value in values]).cast("array<double>")
    error = identity_error(different, n, sums, axes) if len(values) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(axes):
                x = _matrix(batch["x"])
                yield pa.RecordBatch.from_arrays(
                    [batch[key], pa.array(_deviations(x, n, sums), pa.int64()),
                     pa.array(list(_projected(x, n, sums, axes)), pa.list_(pa.float64()))], [key, "deviation", "white"])

    key_type = dict(points.dtypes)[key]
    projected = points.where(F.size("x") == width).mapInArrow(run, f"`{key}` {key_type}, deviation long, white array<double>")
    return projected.select(key, "deviation", F.posexplode("white").alias("i", "whitened")).select(
        key, (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every embedding along the four leading components."""
    return whitened(read_table(spark, data_dir, "embeddings"))
