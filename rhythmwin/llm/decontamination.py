"""Find benchmark passages in documents by winnowed fingerprints.

Every window of ten words is named by the least hash of the five-word strings in
it.  Neighbouring windows mostly share it, so a text has few such fingerprints,
yet two equal windows always have the same one: no shared passage of a window's
length is missed.  Documents are scanned for fingerprints of the benchmark; the
windows around a hit are then compared as a whole.  Benchmark items shorter than
a window are looked up by the hash of all their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored, text_slices
from rhythmwin.llm.shingle_join import WordHashes, mixed
from rhythmwin.session import ensure_importable, join_small

#: Words of a window, and of the strings in it that are hashed.
WINDOW, GRAM = 10, 5
#: Fingerprints that are sent to every task at once, eight bytes each; a larger
#: benchmark is looked up in several scans.
BLOCK = 4 << 20
#: Letters, digits and all characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = "array<struct<start: int, size: int, window: binary>>"

_HASHES = WordHashes()


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on; places near the end take fewer."""
    known = 1
    while known < width:
        by = min(known, width - known)
        values = np.minimum(values, np.concatenate([values[by:], np.full(min(by, len(values)), np.iinfo(np.uint64).max, np.uint64)]))
        known += by
    return values


class Words:
    """The words of several texts in a row."""

    def __init__(self, texts: list[str | None]):
        found = [WORD.findall((t or "").encode().lower()) for t in texts]
        self.words = [w for text in found for w in text]
        self.ends = np.cumsum([len(text) for text in found], dtype=np.int64)
        self.sizes = np.diff(self.ends, prepend=0)
        if len(_HASHES) > 500_000:
            _HASHES.clear()
        self.hashes = np.fromiter(map(_HASHES.__getitem__, self.words), np.uint64, len(self.words))

    def starts(self, size: int) -> np.ndarray:
        """Places from which ``size`` words lie within one text."""
        last = np.repeat(self.ends, self.sizes) - size
        return np.flatnonzero(np.arange(len(last)) <= last)

    def grams(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each place on."""
        out = np.full(len(self.hashes), size, np.uint64)
        for k in range(min(size, len(out))):
            out[: len(out) - k] = mixed(out[: len(out) - k] + self.hashes[k:])
        return out

    def fingerprints(self, size: int) -> np.ndarray:
        """What names the ``size`` words from each place on: the least string's hash, or all words' for short windows."""
        return least_of(self.grams(GRAM), WINDOW - GRAM + 1) if size == WINDOW else self.grams(size)

    def window(self, start: int, size: int) -> bytes:
        return xxhash.xxh3_128_digest(b" ".join(self.words[start : start + size]))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, size, fingerprint and window (a digest) for every window of ``benchmark`` (item_id, text)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, texts = (c.to_pylist() for c in batch.columns)
            rows = []
            for name, text in zip(names, texts, strict=True):
                words = Words([text])
                size = min(WINDOW, len(words.words))
                if size:
                    prints = words.fingerprints(size).view(np.int64)
                    rows += [(name, size, int(prints[at]), words.window(at, size)) for at in words.starts(size)]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            types = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["item_id", "size", "fingerprint", "window"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(emit, "item_id string, size int, fingerprint long, window binary")


def scan(docs: DataFrame, fingerprints: pa.Table) -> DataFrame:
    """doc_id, text_hash, n_words and the windows of each document whose fingerprint is among ``fingerprints``."""
    known = {}
    sizes, hashes = (fingerprints[c].to_numpy() for c in ("size", "fingerprint"))
    for size in np.unique(sizes).tolist():
        known[size] = np.sort(hashes[sizes == size].view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch["text"].to_pylist())
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for size, hashes in shared.value.items():
                starts = words.starts(size)
                prints = words.fingerprints(size)[starts]
                starts = starts[hashes[np.minimum(np.searchsorted(hashes, prints), len(hashes) - 1)] == prints]
                text = np.searchsorted(words.ends, starts, side="right")
                for at, row, begin in zip(starts.tolist(), text.tolist(), (words.ends - words.sizes)[text].tolist(), strict=True):
                    found[row].append({"start": at - begin, "size": size, "window": words.window(at, size)})
            type_ = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("window", pa.binary())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(words.sizes, pa.int64()), pa.array(found, type_)],
                names=["doc_id", "text_hash", "n_words", "found"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(look, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, found {FOUND}")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, items.

    Words are runs of letters, digits and characters beyond ASCII, without the
    case of A to Z.  An item (item_id, text) has a window for each ten words in a
    row, or one of all its words if it has fewer.  ``n_hit`` counts the document's
    words that lie in any occurrence of a window; ``items`` lists the item_ids, as
    text in sorted order, of which a window occurs.  Texts are read whole, however
    long.  Null, empty and wordless texts and items have no windows.  An item_id
    that repeats is one item; a null one counts for n_hit only.
    """
    ensure_importable(docs.sparkSession)
    windows = stored(benchmark_windows(benchmark))
    prints = stored(windows.select("size", "fingerprint").distinct())
    blocks = prints.count() // BLOCK + 1
    scans = [stored(scan(docs, prints.where(F.pmod("fingerprint", F.lit(blocks)) == b).toArrow())) for b in range(blocks)]

    # A document's windows are compared with those of the benchmark, each with its list of items.
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    seen = reduce(DataFrame.union, scans).select("doc_id", "text_hash", F.inline("found"))
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    hits = join_small(seen, stored(items), "window").groupBy("doc_id", "text_hash").agg(spans.alias("spans"), F.collect_set("items").alias("items"))
    zero = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda so, s: F.struct(
            (so["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], so["reach"]))).alias("hit"),
            F.greatest(so["reach"], s["end"]).alias("reach"),
        ),
    )["hit"]
    hits = hits.select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"), covered.cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text"))
    return scans[0].join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
