"""Nearest neighbours by inner product from low-dimensional stable projections.

Vectors are dealt to bands by length.  One more component makes all lengths of a
band equal, and queries are scaled to that length, so that the largest inner product
is the smallest distance.  Both are projected onto a few Gaussian directions, where a
kd-tree for each band cuts vectors into cells, one group of a Spark task each.  A query
goes first to its nearest cell, then to all others within reach, and verifies a cell's
vectors exactly in the order of their projected distance.  Gaussian projections are
2-stable: the squared projected distance of a point at distance d is d**2 times a
chi-square variable.  So the search stops, with a set chance of missing a true
neighbour, once the next vector lies further than the chi-square quantile allows for
the k-th distance found so far.

How much that saves depends on the vectors: in tight clusters little is verified,
among vectors without any structure about half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored
from rhythmwin.session import ensure_importable

#: Projected dimensions, vectors of a cell, queries that share a task, and queries
#: whose projected distances are held at once.
PROJECTED, CELL, BLOCK, TOGETHER = 16, 8192, 2048, 256
#: Bands of length; each but the last spans a factor of two.
BANDS = 16
#: Bound on the cells, whose borders the driver fits on a sample of this many
#: vectors for each.
MOST_CELLS, SAMPLES_PER_CELL = 1 << 14, 32


def chi_square(p: float, freedom: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(p) * a**0.5) ** 3


@dataclass
class Projection:
    """How vectors reach the projected space, and its cells."""

    directions: np.ndarray
    longest: np.ndarray  # greatest length of each band
    roots: list[int] = field(default_factory=list)  # of each band: a cut (>= 0) or a cell (~cell)
    cuts: list[tuple[int, float, int, int]] = field(default_factory=list)  # side, value, then two cuts or cells
    low: np.ndarray = field(default_factory=lambda: np.empty((0, PROJECTED)))  # corners of the cells
    high: np.ndarray = field(default_factory=lambda: np.empty((0, PROJECTED)))
    length: np.ndarray = field(default_factory=lambda: np.empty(0))  # greatest length of each cell's band

    def points(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The band of each vector and its place in the projected space."""
        square = (vectors**2).sum(1)
        band = np.searchsorted(-self.longest, -np.sqrt(square), side="right") - 1
        band = np.maximum(band, 0)
        fill = np.sqrt(np.maximum(0, self.longest[band] ** 2 - square))
        return band, vectors @ self.directions[:-1] + fill[:, None] * self.directions[-1]

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        band, points = self.points(vectors)
        out = np.full(len(points), -1)
        open_ = [(root, np.flatnonzero(band == b)) for b, root in enumerate(self.roots)]
        while open_:
            node, part = open_.pop()
            if node < 0:
                out[part] = ~node
            elif len(part):
                side, value, below, above = self.cuts[node]
                left = points[part, side] < value
                open_ += [(below, part[left]), (above, part[~left])]
        return out

    def fit(self, band: np.ndarray, points: np.ndarray, cells: int) -> None:
        """Cut each band into its share of ``cells`` at the medians of a sample."""
        low, high, length = [], [], []

        def split(part: np.ndarray, lo: np.ndarray, hi: np.ndarray, cells: int, longest: float) -> int:
            side = int(np.argmax(np.ptp(points[part], axis=0))) if len(part) else 0
            value = float(np.median(points[part, side])) if len(part) else 0.0
            left = points[part, side] < value
            if cells < 2 or not left.any():
                low.append(lo)
                high.append(hi)
                length.append(longest)
                return ~(len(low) - 1)
            at = len(self.cuts)
            self.cuts.append((side, value, 0, 0))
            middle_hi, middle_lo = hi.copy(), lo.copy()
            middle_hi[side] = middle_lo[side] = value
            below = split(part[left], lo, middle_hi, cells // 2, longest)
            above = split(part[~left], middle_lo, hi, cells - cells // 2, longest)
            self.cuts[at] = (side, value, below, above)
            return at

        ends = np.full(PROJECTED, np.inf)
        for b, longest in enumerate(self.longest):
            part = np.flatnonzero(band == b)
            self.roots.append(split(part, -ends, ends, -(-cells * len(part) // max(1, len(points))), longest))
        self.low, self.high, self.length = np.array(low), np.array(high), np.array(length)

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """About the largest inner product that each query may find in each cell, in its own lengths."""
        away = gaps(self.directed(queries), self.low, self.high, self.length)
        return self.length - away / (2 * PROJECTED * self.length)

    def directed(self, queries: np.ndarray) -> np.ndarray:
        """Projections of the queries at length one."""
        return queries @ self.directions[:-1] / np.linalg.norm(queries, axis=1)[:, None]


def bands(longest: float) -> np.ndarray:
    return longest / 2.0 ** np.arange(BANDS)


def fitted(longest: float, dimensions: int, seed: int = 5) -> Projection:
    """A projection without cells for vectors up to the length ``longest``."""
    return Projection(np.random.default_rng(seed).standard_normal((dimensions + 1, PROJECTED)), bands(longest))


def gaps(directed: np.ndarray, low: np.ndarray, high: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Squared distances to boxes of queries that are scaled to each box's length."""
    out = np.zeros((len(directed), len(low)))
    for j in range(directed.shape[1]):
        q = directed[:, j, None] * length
        out += np.maximum(0, np.maximum(low[:, j] - q, q - high[:, j])) ** 2
    return out


def within(kth: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Squared distance at which a vector scores ``kth`` (for a query of length one); below 0 none can."""
    return 2 * length * (length - kth) + 1e-9 * length**2


def search(
    projection: Projection, cell: int, vectors: np.ndarray, ids: list[np.ndarray], queries: pd.DataFrame, k: int, reach: float
) -> Iterator[tuple[int, int | None, float | None, int]]:
    """(query, id, score, 0) of the ``k`` best of a cell for each query, and (query, null, null, vectors verified).

    reach: the stopping quantile.
    """
    _, points = projection.points(vectors)
    length, square = projection.length[cell], (points**2).sum(1)
    asked = np.array(queries["embedding"].tolist(), np.float64)
    norms, places = np.linalg.norm(asked, axis=1), projection.directed(asked) * length
    names, bounds = queries["query_id"].tolist(), queries["kth"].tolist()
    for i in range(len(asked)):
        if i % TOGETHER == 0:
            some = places[i : i + TOGETHER]
            apart = (some**2).sum(1)[:, None] + square - 2 * some @ points.T
        gap, known = apart[i % TOGETHER], bounds[i]
        near = np.flatnonzero(gap <= reach * within(known / norms[i], length))
        near = near[np.argsort(gap[near])]
        at, scores, done, step = np.empty(0, np.int64), np.empty(0), 0, 4 * k
        while done < len(near):
            new = near[done : done + step]
            at = np.concatenate([at, new])
            scores = np.concatenate([scores, vectors[new] @ asked[i]])
            done, step = done + len(new), 2 * step
            # One vector may be the query's own, so the next one counts.
            if len(scores) > k + 1:
                best = np.argpartition(-scores, k)
                kth = max(known, scores[best[k]])
                stay = scores >= scores[best[k]]
                at, scores = at[stay], scores[stay]
                end = np.searchsorted(gap[near[done:]], reach * within(kth / norms[i], length), side="right")
                near = near[: done + end]
        found = [(-s, x) for a, s in zip(at, scores, strict=True) for x in ids[a] if x != names[i]]
        for s, x in sorted(found)[:k]:
            yield names[i], x, -s, 0
        yield names[i], None, None, done


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each different vector once, with the smallest ``k + 1`` of its ids.

    Equal vectors score alike, and ties go to smaller ids, so no others can be
    among the ``k`` nearest.  Spark applies the limit before it shuffles.
    """
    number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("_number", number).where(F.col("_number") <= k + 1)
    return few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that have a direction."""
    value = F.col("embedding").cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(value, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & ~odd & some).select("vec_id", value.alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, chance: float = 0.9) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each query.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id, score
    and verified, the number of different vectors that the query was compared with;
    ties go to the smaller vec_id, and a query's own row is no candidate.
    chance: of finding a true neighbour at the edge; nearer ones are found more
    often.  Vectors that are null, zero, of another length than most, or hold null
    or non-finite components take no part.  Of queries that share a vec_id one is
    answered; rows of ``vectors`` that share one are candidates each.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    columns = "query_id long, vec_id long, score double, verified long"
    sizes = usable(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, verified long")
    fits = F.size("embedding") == sizes["size"]
    unique = stored(distinct_vectors(usable(vectors).where(fits), k))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = unique.agg(F.count("*"), F.max(square)).first()
    projection = fitted(longest**0.5, sizes["size"])
    reach = chi_square(chance, PROJECTED)

    def matrix(vectors: pd.Series) -> np.ndarray:
        return np.array(vectors.tolist(), np.float64).reshape(len(vectors), sizes["size"])

    @F.pandas_udf("binary")
    def sampled(vectors: pd.Series) -> pd.Series:
        band, points = projection.points(matrix(vectors))
        return pd.Series([p.tobytes() for p in np.column_stack([band, points])], dtype=object)

    cells = max(1, min(MOST_CELLS, -(-n // CELL)))
    part = min(1.0, cells * SAMPLES_PER_CELL / n)
    drawn = unique.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) <= F.lit(part * (1 << 30)))
    sample = np.frombuffer(b"".join(r[0] for r in drawn.select(sampled("embedding")).collect())).reshape(-1, PROJECTED + 1)
    projection.fit(sample[:, 0].astype(np.int64), sample[:, 1:], cells)

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(projection.cell(matrix(vectors)), dtype="int32")

    @F.pandas_udf("int")
    def nearest_cell(vectors: pd.Series) -> pd.Series:
        q = matrix(vectors)
        return pd.Series([c for i in range(0, len(q), TOGETHER) for c in projection.promise(q[i : i + TOGETHER]).argmax(1)], dtype="int32")

    @F.pandas_udf("array<int>")
    def further_cells(vectors: pd.Series, kth: pd.Series, done: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(vectors), TOGETHER):
            q = matrix(vectors.iloc[i : i + TOGETHER])
            known = kth.to_numpy()[i : i + TOGETHER] / np.linalg.norm(q, axis=1)
            near = gaps(projection.directed(q), projection.low, projection.high, projection.length)
            near = near <= reach * within(known[:, None], projection.length)
            near[np.arange(len(q)), done.to_numpy()[i : i + TOGETHER]] = False
            out += [np.flatnonzero(x).astype(np.int32) for x in near]
        return pd.Series(out, dtype=object)

    placed = stored(unique.withColumn("cell", home("embedding")))

    def answered(asked: DataFrame) -> DataFrame:
        """asked: query_id, embedding, kth (a known bound), cell."""
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        asked = asked.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        met = placed.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

        def of_cell(points: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
            found: list = []
            if len(points) and len(questions):
                cell = int(points["cell"].iloc[0])
                found = list(search(projection, cell, matrix(points["embedding"]), points["ids"].tolist(), questions, k, reach))
            out = pd.DataFrame(found, columns=["query_id", "vec_id", "score", "verified"])
            return out.astype({"vec_id": "Int64"})

        pairs = met.groupBy("cell", "block").cogroup(asked.drop("blocks").groupBy("cell", "block"))
        return stored(pairs.applyInPandas(of_cell, columns))

    asked = usable(queries).where(fits).select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])
    asked = stored(asked.withColumn("cell", nearest_cell("embedding")))
    near = answered(asked.withColumn("kth", F.lit(float("-inf"))))
    bounds = near.groupBy("query_id").agg(F.when(F.count("vec_id") >= k, F.min("score")).alias("kth"))
    further = asked.join(bounds, "query_id", "left").withColumn("kth", F.coalesce("kth", F.lit(float("-inf"))))
    far = answered(
        further.select("query_id", "embedding", "kth", F.explode(further_cells("embedding", "kth", "cell")).alias("cell"))
    )
    query = Window.partitionBy("query_id")
    ranked = near.union(far).select(
        "query_id",
        F.row_number().over(query.orderBy(F.desc_nulls_last("score"), "vec_id")).alias("rank"),
        "vec_id",
        "score",
        F.sum("verified").over(query).alias("verified"),
    )
    return ranked.where((F.col("rank") <= k) & F.col("vec_id").isNotNull())
