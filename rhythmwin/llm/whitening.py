"""Whiten embeddings with eigenvectors that are refined beyond single precision.

The covariance is summed up by tasks and has only the size of a dimension by a
dimension.  Its eigenvectors are found in float32 and then corrected by Ogita and
Aishima's iteration, which consists of matrix products in a higher precision and
about doubles the correct digits each time.  Eigenvalues that lie too close
together for a correction are solved again among themselves, in the small space
that their vectors span.

Vectors hold whole numbers, so that counts, sums and deviations are exact at any
size; :func:`quantised` makes them from floating-point embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored
from rhythmwin.session import ensure_importable

#: Corrections at most; three to four suffice from float32 on.
TURNS = 12
#: Largest component for which products of whole numbers are added up in 64 bits.
SHORT = 1 << 20


def quantised(vector: Column, levels: int = 256) -> Column:
    """Components times ``levels``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * levels).cast("long")))


def clusters(values: np.ndarray, limit: float) -> list[np.ndarray]:
    """Groups of two or more indexes whose neighbouring ``values`` differ by ``limit`` or less."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1)
    return [p for p in parts if len(p) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    wide = matrix.astype(np.longdouble)
    size = np.abs(wide).max(initial=0) or np.longdouble(1)
    wide = wide / size
    x = np.linalg.eigh(wide.astype(np.float32))[1].astype(np.longdouble)
    one, norm = np.eye(len(x), dtype=np.longdouble), np.linalg.norm(wide)
    for _ in range(TURNS):
        off = one - x.T @ x
        product = x.T @ wide @ x
        value = np.diag(product) / (1 - np.diag(off))
        limit = 2 * (np.linalg.norm(product - np.diag(value)) + norm * np.linalg.norm(off))
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > limit
        step = np.where(apart, (product + value[None, :] * off) / np.where(apart, gap, 1), off / 2)
        x = x + x @ step
        for part in clusters(value, limit):
            own = x[:, part]
            middle = value[part].mean()
            small = own.T @ (wide @ own - middle * own)
            width = np.abs(small).max() or np.longdouble(1)
            x[:, part] = own @ np.linalg.eigh((small / width).astype(np.float64))[1].astype(np.longdouble)
        if np.abs(step).max(initial=0) < 1e-17:
            break
    # Rounding between close eigenvalues can leave the vectors slightly askew.
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(0))
    value = (x * (wide @ x)).sum(0) * size
    order = np.argsort(-value, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(0), np.arange(len(x))] < 0, -1, 1) if len(x) else x
    return value[order].astype(np.float64), x.astype(np.float64)


def matrix_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, part) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of the rows of each task.

    Tasks send their matrix row by row, so that no task gets more than one row of each.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix_of(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["row", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "row int, sums array<double>"
    rows = vectors.mapInArrow(emit, schema).groupBy("row").applyInPandas(add, schema).orderBy("row").collect()
    return np.array([r.sums for r in rows])


@dataclass
class Whitening:
    """What is learnt from ``n`` different vectors: their sums, and components in falling order of variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean: whole numbers and the rest of the mean are subtracted apart, so no digit is lost."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (vectors - whole) - rest

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The sum of (n * x - sum)^2 over the dimensions, exactly."""
        short = np.abs(vectors).max(initial=0) < SHORT
        vectors = vectors if short else vectors.astype(object)
        sums = np.array(self.sums, np.int64 if short and max(map(abs, self.sums)) < 1 << 30 else object)
        squares, products = (vectors * vectors).sum(1).tolist(), (vectors @ sums).tolist()
        last = sum(s * s for s in self.sums)
        return [self.n * self.n * q - 2 * self.n * p + last for q, p in zip(squares, products, strict=True)]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from each different row of the one column of ``vectors``, whole numbers in lists of one length.

    Components without variance are left out.  None if there are no vectors.
    """
    name = vectors.columns[0]
    distinct = stored(vectors.distinct())
    totals = distinct.select(F.posexplode(name).alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    totals = totals.orderBy("at").collect()
    if not totals:
        return None
    n, size = totals[0].n, len(totals)
    fit = Whitening(n, [int(t["sum"]) for t in totals], np.empty((size, 0)), np.empty(0), np.empty(0))

    def products(rows: np.ndarray) -> np.ndarray:
        centred = fit.centred(rows)
        return centred.T @ centred

    covariance = added_up(distinct, products) / n
    variances, found = eigenvectors((covariance + covariance.T) / 2)
    some = int((variances[:components] > len(found) * np.finfo(float).eps * variances[0]).sum())
    fit.components, fit.variances, fit.explained = found[:, :some], variances[:some], variances[:some] / max(np.trace(covariance), 1e-300)
    if some:

        def moments(rows: np.ndarray) -> np.ndarray:
            white = np.column_stack([np.ones(len(rows)), fit.project(rows)])
            return white.T @ white

        total = added_up(distinct, moments) / n
        fit.identity_error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(some)).max())
    return fit


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vectors`` (vec_id, x) in the coordinates of their first ``components``, each with variance one.

    x: a list of whole numbers.  The mean and the covariance are those of the
    different x, each taken once, so copies have no weight.  Returns a row for each
    vector and component, numbered from 1 by falling variance: vec_id, component,
    n (different vectors), deviation (the sum over dimensions of the squared
    distance of n * x from the vectors' sum, exact), whitened, explained (share of
    the whole variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity, at most).  Null vectors, those with a null and
    those of another length than most have no rows; there are no components
    without variance.  Repeated rows count each.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = stored(vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where("size(x) > 0 and not exists(x, c -> c is null)"))
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    fit = None
    if sizes:
        vectors = vectors.where(F.size("x") == sizes["size"])
        fit = fit_whitening(vectors.select("x"), components)
    if fit is None:
        return spark.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix_of(batch["x"]) if batch.num_rows else np.empty((0, len(fit.sums)), np.int64)
            deviations = pa.array(fit.deviations(rows), pa.decimal128(38, 0))
            for c, white in enumerate(fit.project(rows).T):
                same = [np.full(len(rows), v) for v in (fit.explained[c], fit.identity_error)]
                columns = [batch["vec_id"], pa.array(np.full(len(rows), c + 1), pa.int32()), pa.array(np.full(len(rows), fit.n), pa.int64()), deviations, white, *same]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names=names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return vectors.mapInArrow(project, schema)
