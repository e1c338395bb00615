"""Balanced shards by sampled splitters over a range-partitioned key.

The key of a document is the hash of its text, so equal texts are neighbours.
A sample that favours large documents gives quantile boundaries of the key;
ranges that turn out overfull are subdivided, and a text so common that it
overfills a range alone gets ranges of its own, so that no task numbers all its
copies.  Ranges are then dealt to the shards, largest first, each to the emptiest
shard; those of one common text go together while half a shard holds them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored
from rhythmwin.session import ensure_importable

#: Ranges per shard at least, bytes of text per range at most, and the bound on
#: the number of ranges, which the driver holds.
RANGES_PER_SHARD, RANGE_BYTES, MOST_RANGES = 64, 256 << 20, 1 << 16
#: Expected sample size for each range.
SAMPLES_PER_RANGE = 32


@dataclass
class Splitters:
    """Upper-open key boundaries, and the keys that have ranges of their own."""

    boundaries: np.ndarray
    heavy: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pieces: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    whole: np.ndarray = field(default_factory=lambda: np.empty(0, bool))

    def first_pieces(self) -> np.ndarray:
        """The first range of each heavy key."""
        return len(self.boundaries) + 1 + np.cumsum(self.pieces) - self.pieces

    def ranges(self, keys: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The range of each key; ``spread`` deals the rows of a heavy key to its pieces."""
        out = np.searchsorted(self.boundaries, keys, side="right").astype(np.int64)
        if len(self.heavy):
            at = np.minimum(np.searchsorted(self.heavy, keys), len(self.heavy) - 1)
            own = self.heavy[at] == keys
            out[own] = self.first_pieces()[at[own]] + spread[own].astype(np.uint64) % self.pieces[at[own]].astype(np.uint64)
        return out

    def units(self, ranges: np.ndarray) -> np.ndarray:
        """What is dealt as one: a range, or all ranges of a text that stays whole, named by the first."""
        if not len(self.heavy):
            return ranges
        first = self.first_pieces()
        at = np.maximum(np.searchsorted(first, ranges, side="right") - 1, 0)
        return np.where((ranges >= first[0]) & self.whole[at], first[at], ranges)


def text_size(text: Column) -> Column:
    """Bytes in UTF-8 (null: none) and one more for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sampled_boundaries(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of the key, weighted by size, from a sample of bounded size.

    A row enters with a probability in proportion to its size, so the sample has
    about ``ranges * SAMPLES_PER_RANGE`` rows whatever the input.
    """
    unit = total / (ranges * SAMPLES_PER_RANGE)
    draw = F.pmod(F.xxhash64("spread", "key"), F.lit(1 << 30)) / float(1 << 30)
    sample = keyed.where(draw < F.col("size") / unit).select("key", "size").toPandas().sort_values("key")
    weight = np.maximum(sample["size"].to_numpy(np.float64), unit).cumsum()
    if not len(weight):
        return np.empty(0, np.int64)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample["key"].to_numpy(np.int64)[at])


def with_range(keyed: DataFrame, splitters: Splitters) -> DataFrame:
    @F.pandas_udf("long")
    def range_of(keys: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series(splitters.ranges(keys.to_numpy(np.int64), spread.to_numpy(np.int64)))

    return keyed.withColumn("range", range_of("key", "spread"))


def subdivided(keyed: DataFrame, boundaries: np.ndarray, total: int, shards: int, ranges: int) -> Splitters:
    """Splitters under which no range holds much more than its share."""
    share = max(1.0, total / ranges)
    ranged = with_range(keyed, Splitters(boundaries))
    overfull = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 1.5 * share).toPandas()
    if not len(overfull):
        return Splitters(boundaries)
    # At most total / (share / 2) = 2 * ranges keys are that heavy.
    heavy = (
        keyed.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share / 2).toPandas().sort_values("key")
    )
    size = heavy["bytes"].to_numpy(np.float64)
    pieces, whole = np.ceil(size / share).astype(np.int64), size <= total / shards / 2
    splitters = Splitters(boundaries, heavy["key"].to_numpy(np.int64), pieces, whole)
    inside = heavy.assign(range=np.searchsorted(boundaries, heavy["key"], side="right")).groupby("range")["bytes"].sum()
    ends = [-(1 << 63), *boundaries.tolist(), (1 << 63) - 1]
    more = [boundaries]
    for r, size in zip(overfull["range"], overfull["bytes"], strict=True):
        parts = int(np.ceil((size - inside.get(r, 0)) / share))
        more.append(np.array([ends[r] + (ends[r + 1] - ends[r]) * i // parts for i in range(1, parts)], np.int64))
    splitters.boundaries = np.unique(np.concatenate(more))  # keys are hashes: even steps hold even shares
    return splitters


def deal(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each range: the largest first, each to the emptiest shard."""
    out = np.zeros(len(sizes), np.int64)
    load = [(0, s) for s in range(shards)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        used, shard = heapq.heappop(load)
        out[i] = shard
        heapq.heappush(load, (used + int(sizes[i]), shard))
    return out


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, range, shard, slot.

    docs: doc_id, text.  Shards hold near equal numbers of bytes; slots number a
    shard's rows without gaps from 0.  Equal texts share a shard unless they
    fill over half of one.  Null texts count as empty; repeated rows keep a slot each.
    """
    ensure_importable(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = stored(
        docs.select(
            "doc_id",
            text_size(F.col("text")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64("doc_id").alias("spread"),
        )
    )
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = min(MOST_RANGES, max(shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES)))
    splitters = subdivided(keyed, sampled_boundaries(keyed, max(total, 1), ranges), total, shards, ranges)
    ranged = with_range(keyed, splitters)
    found = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas().sort_values("range")
    found["unit"] = splitters.units(found["range"].to_numpy(np.int64))
    units = found.groupby("unit")["bytes"].sum()
    found["shard"] = found["unit"].map(dict(zip(units.index, deal(units.to_numpy(np.int64), shards), strict=True)))
    found["first"] = found.groupby("shard")["rows"].cumsum() - found["rows"]
    dealt = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in found[["range", "shard", "first"]].itertuples(index=False)],
        "range long, shard int, first long",
    )
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    return ranged.join(F.broadcast(dealt), "range").select(
        "doc_id", "size", "text_crc32", "range", "shard", (F.col("first") + F.row_number().over(inside) - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` as Parquet with one folder per shard (``shard=0``, ...), in the columns of ``docs``."""
    places = assign_shards(docs, shards).select(F.col("doc_id").alias("_doc"), "text_crc32", "shard").distinct()
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    placed = docs.join(places, F.col("doc_id").eqNullSafe(F.col("_doc")) & (crc == F.col("text_crc32")))
    placed.select(*[docs[c] for c in docs.columns], "shard").write.partitionBy("shard").parquet(path)
