"""Jaccard join of documents on word shingles by token-combination prefixes.

Shingles are ordered from rare to frequent.  Two similar sets differ in few
shingles, so they agree within a prefix of that order.  Rare shingles of the
prefix are indexed one by one.  Frequent ones are dealt to small classes, the
prefix is extended by one shingle for each class that it meets, and pairs of
shingles of one class are indexed: a longer prefix, but far fewer accidental
candidates.  Candidates are then verified on their whole sets.

Groups of near copies may be large, so their pairs are never listed.  Each index
entry compares its members with one leader.  Where that connects them all,
nothing is left to find; the other families are compared in blocks, and a block
reports one link for each two components that it connects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored, with_text_hash, without_rows
from rhythmwin.llm.components import components
from rhythmwin.llm.key_facts import text_bytes, with_key_facts
from rhythmwin.session import ensure_importable

#: Words of a shingle.
WORDS = 5
#: Frequency class up to which a shingle is rare: fewer than 16 documents.
RARE = 4
#: Frequent shingles of a set for each class that they are dealt to.
CLASS_SHINGLES = 8
#: Sets and shingles of a block, and shingles that are compared at once.
BLOCK_SETS, BLOCK_SHINGLES, COLUMNS = 1024, 1 << 20, 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their number.

    A text with fewer words than a shingle has one, the whole; one without words none.
    """
    if len(_HASHES) > 500_000:
        _HASHES.clear()
    out = []
    for text in rows["text"]:
        words = (text or "").encode().translate(LOWER).split()
        hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
        width = min(WORDS, len(words))
        found = np.full(len(words) - width + 1 if words else 0, width, np.uint64)
        for k in range(width):
            found = mixed(found + hashes[k : k + len(found)])
        out.append(np.unique(found))
    return np.concatenate([np.empty(0, np.uint64), *out]), np.array([len(x) for x in out], np.int64)


def candidate_sets(rows: pd.DataFrame, keys: np.ndarray, number: np.ndarray, classes: np.ndarray) -> pd.DataFrame:
    """Each document's set: its size and fingerprint; if it may have links, also the shingles from rare to frequent.

    Further columns of ``rows`` are kept.
    """
    out = []
    ends = np.cumsum(number)
    for doc, end, n in zip(rows["doc_id"], ends, number, strict=True):
        found, often = keys[end - n : end], classes[end - n : end]
        mark = xxhash.xxh3_64_digest(found.tobytes())
        linked = n > 1 and 4 * int((often > 1).sum()) >= 3 * n
        order = np.argsort(often, kind="stable") if linked else None
        out.append(
            (
                doc,
                n,
                int.from_bytes(mark, "little", signed=True) if n else None,
                int((often <= RARE).sum()),
                found[order].tobytes() if linked else None,
            )
        )
    return pd.DataFrame(out, columns=["doc_id", "n", "key", "rare", "tokens"]).join(rows.drop(columns=["doc_id", "text", "chunk"]))


def entries(tokens: np.ndarray, rare: int) -> np.ndarray:
    """The index entries of one set: rare shingles, and pairs of frequent ones, of its prefix.

    A similar set lacks at most a quarter of this one's shingles.  Sizes of
    similar sets lie within a factor of 4/3, so a set is indexed for its own
    size level and for the next, which fix the number of classes.
    """
    n = len(tokens)
    need = n // 4 + 1
    if rare >= need:
        return tokens[:need]
    found = [tokens[:rare]]
    often = tokens[rare:]
    level = int(np.log(n) / np.log(4 / 3))
    for at in (level, level + 1):
        groups = mixed(often) % np.uint64(max(1, int((4 / 3) ** at / CLASS_SHINGLES)))
        order = np.argsort(groups, kind="stable")
        again = np.zeros(len(often), np.int64)  # whether the class has an earlier shingle
        again[order[1:]] = np.diff(groups[order]) == 0
        length = int(np.searchsorted(np.cumsum(again), need - rare)) + 1
        inside = order[order < length]
        for gap in range(1, len(inside)):
            same = np.flatnonzero(groups[inside[gap:]] == groups[inside[:-gap]])
            if not len(same):
                break
            found.append(mixed(mixed(often[inside[same]] + np.uint64(at)) + often[inside[same + gap]]))
    return np.concatenate(found)


def index(sets: DataFrame) -> DataFrame:
    """entry, key and n for every index entry of ``sets``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                key, n, rare, tokens = (c.to_pylist() for c in batch.slice(first, 200).columns)
                found = [entries(np.frombuffer(t, np.uint64), r) for t, r in zip(tokens, rare, strict=True)]
                times = [len(x) for x in found]
                columns = [np.concatenate(found).view(np.int64), np.repeat(key, times), np.repeat(n, times)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["entry", "key", "n"])

    return sets.select("key", "n", "rare", "tokens").mapInArrow(emit, "entry long, key long, n long")


def shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes na, nb of their sets and the number of shingles they share."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = batch.columns
            common, last, one = [], None, np.empty(0, np.uint64)
            for name, left, right in zip(a.to_pylist(), x, y, strict=True):
                if name != last:
                    last, one = name, np.sort(np.frombuffer(left.as_buffer(), np.uint64))
                two = np.frombuffer(right.as_buffer(), np.uint64)
                at = np.searchsorted(one, two)
                common.append(int((one[np.minimum(at, len(one) - 1)] == two).sum()))
            sizes = [pa.array([len(v.as_buffer()) // 8 for v in c], pa.int64()) for c in (x, y)]
            yield pa.RecordBatch.from_arrays([a, b, *sizes, pa.array(common, pa.int64())], names=["a", "b", "na", "nb", "common"])

    left = sets.select(F.col("key").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("tokens").alias("y"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a long, b long, na long, nb long, common long")


def links(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent).select("a", "b")


def linked(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A link (a, b) for each two components of ``rows`` that have one."""
    tokens = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
    size = np.array([len(t) for t in tokens])
    _, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    several = count > 1
    column, owner = np.where(several, np.cumsum(several) - 1, -1)[column], np.repeat(np.arange(len(size)), size)
    common = np.zeros((len(size), len(size)), np.float32)
    for first in range(0, int(several.sum()), COLUMNS):
        at = (column >= first) & (column < first + COLUMNS)
        has = np.zeros((len(size), COLUMNS), np.float32)
        has[owner[at], column[at] - first] = 1
        common += has @ has.T
    i, j = np.nonzero(np.triu(common * 100 >= percent * (size[:, None] + size - common), 1))
    key, part = rows["key"].to_numpy(), rows["component"].to_numpy()
    found = pd.DataFrame({"a": key[i], "b": key[j], "low": np.minimum(part[i], part[j]), "high": np.maximum(part[i], part[j])})
    return found[found["low"] < found["high"]].drop_duplicates(["low", "high"])[["a", "b"]]


def family_links(compared: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of different components that share a leader.

    A family is cut into blocks of bounded size, and each two blocks meet in one task.
    """
    members = compared.select(F.col("a").alias("lead"), F.col("b").alias("key"), F.col("nb").alias("n"))
    members = members.join(joined, F.col("key") == F.col("node"), "left").select("lead", "key", "n", F.coalesce("component", "key").alias("component"))
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")
    open_ = members.groupBy("lead").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks).where("low < high")
    block, other = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(open_.select("lead", "blocks"), "lead").join(sets.select("key", "tokens"), "key")
    met = placed.select("lead", "key", "component", "tokens", block.alias("block"), other.alias("other"))
    met = met.select("lead", "key", "component", "tokens", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return met.groupBy("lead", "one", "two").applyInPandas(lambda rows: linked(rows, percent), "a long, b long")


def near_duplicates(docs: DataFrame, *more: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents link when their sets of distinct five-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that links
    reach.  Words are separated by white space and compared without the case of
    A to Z.  Null, empty and blank texts have no shingles and no links.  more:
    columns of ``docs``, whole numbers, that are returned too.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    percent = 75
    schema = ", ".join(["doc_id long, n long, key long, rare int, tokens binary", *(f"{c} long" for c in more)])
    found = stored(with_key_facts(docs.select("doc_id", "text", *more), text_bytes(docs), shingles, candidate_sets, schema))
    # Equal sets are one from here on; their key is a hash, so its order is random.
    sets = stored(
        found.where("tokens is not null").groupBy("key").agg(F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("tokens").alias("tokens"))
    )
    indexed = index(sets)
    leaders = indexed.groupBy("entry").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last")
    pairs = indexed.join(leaders, "entry").where("key <> a").select("a", F.col("key").alias("b")).distinct()
    compared = stored(shared(pairs, sets))
    joined = components(links(compared, percent))
    named = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    joined = components(named.union(family_links(compared, joined, sets, percent)))

    # Every set names its smallest document, every component its smallest set's.
    named = found.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least")).join(joined, F.col("key") == F.col("node"), "left")
    named = stored(named.select("key", "least", F.coalesce("component", "key").alias("component")))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_key = named.join(ids, "component").select("key", "component_id")
    return found.drop("tokens").join(by_key, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), *more
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each group of near duplicates; same columns."""
    return without_rows(docs, near_duplicates(with_text_hash(docs), "text_hash").where("doc_id <> component_id"))
