"""Remove long repeated substrings by suffix arrays.

Documents are cut into shards in the order of doc_id.  A first pass settles most
strings in bulk.  Every string of ``length`` bytes has a least hash of the shorter
strings in it, which neighbouring strings mostly share.  So each text falls into
runs of strings with one least hash.  A run that an earlier document has just so
is repeated as a whole, and a run whose least hash no other document has is not
repeated at all.  What is left are runs that agree in a part only, mostly where
passages begin and end.

For those, each shard sorts the suffixes by Larsson and Sadakane's refinement:
sorted by their first bytes, groups that are still equal are sorted again by the
rank of what follows, at twice the depth each time.  Kasai's rule gives the common
prefixes of neighbours, and so the strings that a shard has.  Shards are merged
through sorted digests of these strings, in which each shard's are found by
binary search: what an earlier shard or an earlier document has is removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored, with_running_total
from rhythmwin.llm.key_facts import CHUNK_BYTES, with_key_facts
from rhythmwin.session import ensure_importable

#: Bytes of a repeated string, and of the strings within it whose hashes are compared.
LENGTH, PART = 50, 26
MIX = np.uint64(0x9E3779B97F4A7C15)


def shifted(x: np.ndarray, by: int) -> np.ndarray:
    """``x`` from place ``by`` on, with zeros at the end."""
    return np.concatenate([x[by:], np.zeros(min(by, len(x)), x.dtype)])


def words_at(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number."""
    out, bits = raw.astype(np.uint64), 8
    while bits < 64:
        out = out << np.uint64(bits) | shifted(out, bits // 8)
        bits *= 2
    return out


def digests(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on."""
    out = np.full(len(words), length, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ shifted(words, at)) * MIX
        out ^= out >> np.uint64(31)
    return out


def digests_at(words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """:func:`digests` of some places only."""
    out = np.full(len(places), length, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ words[places + at]) * MIX
        out ^= out >> np.uint64(31)
    return out


def raw_texts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text ends."""
    texts = [(t or "").encode() for t in rows["text"]]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def owners(rows: pd.DataFrame) -> np.ndarray:
    """A number for each row that rises with doc_id; rows of one doc_id share it."""
    return rows["doc_id"].rank(method="dense").to_numpy(np.int64)


def grouped(keys: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """An order in which equal keys (of 32 bits) lie together, and in them equal digests, each as they came.

    Only the upper half of a digest is sorted by.  Two that agree in it may mix;
    then a run looks new once more and its strings are compared one by one.
    """
    return np.argsort(keys.astype(np.uint64) << np.uint64(32) | digests >> np.uint64(32), kind="stable")


def runs(rows: pd.DataFrame) -> tuple[np.ndarray, dict]:
    """The different runs of strings in a shard, and where they lie.

    A run's digest is made of its first and last string and its length, which
    fix all bytes between as long as the two overlap.
    """
    raw, ends = raw_texts(rows)
    words = words_at(raw)
    least = digests(words, PART)
    for by in (1, 2, 4, 8, LENGTH - PART + 1 - 16):  # the least of 2, 4, 8, 16 and at last all parts
        least = np.minimum(least, shifted(least, by))
    text = np.diff(ends, prepend=0)
    strings = np.maximum(text - LENGTH + 1, 0)
    start, row = places_of(np.stack([ends - text, ends - text + strings], 1)), np.repeat(np.arange(len(ends)), strings)
    fresh = np.append(True, (np.diff(least[start]) != 0) | (np.diff(row) != 0))[: len(start)]
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(start)))
    if size.max(initial=0) > LENGTH:  # only in periodic text
        fresh |= (np.arange(len(start)) - np.repeat(first, size)) % LENGTH == 0
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(start)))
    first, row = start[first], row[first]
    key = least[first] * MIX  # least hashes are small numbers; this deals them evenly to ranges
    digest = (digests_at(words, first, LENGTH) ^ size.astype(np.uint64)) * MIX ^ digests_at(words, first + size - 1, LENGTH)
    owner = owners(rows)[row]

    # Keys count as equal by their upper half.
    order = grouped(key >> np.uint64(32), digest)
    key_, digest_, owner_ = key[order], digest[order], owner[order]
    new_key = np.append(True, np.diff(key_ >> np.uint64(32)) != 0)[: len(order)]
    new = new_key | np.append(True, np.diff(digest_) != 0)[: len(order)]
    at = np.cumsum(new) - 1
    # Whether an earlier document of the shard has the run, and whether several have its key in different runs.
    earlier = owner_ > owner_[new][at]
    group = np.cumsum(new_key) - 1
    heads = np.flatnonzero(new_key)
    if len(heads):
        several = (np.maximum.reduceat(owner_, heads) > np.minimum.reduceat(owner_, heads)) & (np.add.reduceat(new.astype(np.int64), heads) > 1)
    else:
        several = np.empty(0, bool)
    found = np.empty(int(new.sum()), [("key", "u8"), ("run", "u8")])
    found["key"], found["run"] = key_[new], digest_[new]
    return found, {"first": first[order], "size": size[order], "run": at, "earlier": earlier, "mixed": several[group], "ends": ends, "raw": raw}


#: What shards send of a run: digits of its least hash, and its digest.
RUN = np.dtype([("key", "<u4"), ("run", "<u8")])
KNOWN, MIXED = 1, 2


def compare_runs(shards: list[np.ndarray]) -> np.ndarray:
    """For each shard's runs in turn: KNOWN if an earlier shard has the run, MIXED if another shard has its key and runs with it differ."""
    size = [len(x) for x in shards]
    found = np.concatenate([np.empty(0, RUN), *shards])
    shard = np.repeat(np.arange(len(shards)), size)
    order = grouped(found["key"], found["run"])
    found, shard = found[order], shard[order]
    new_key = np.append(True, np.diff(found["key"]) != 0)[: len(order)]
    new = new_key | np.append(True, np.diff(found["run"]) != 0)[: len(order)]
    facts = np.where(new, 0, KNOWN).astype(np.uint8)
    heads = np.flatnonzero(new_key)
    if len(heads):
        mixed = (np.maximum.reduceat(shard, heads) > np.minimum.reduceat(shard, heads)) & (np.add.reduceat(new.astype(np.int64), heads) > 1)
        facts |= np.where(mixed, MIXED, 0).astype(np.uint8)[np.cumsum(new_key) - 1]
    out = np.empty(len(order), np.uint8)
    out[order] = facts
    return out


def as_spans(places: np.ndarray) -> np.ndarray:
    """Runs of consecutive numbers as rows of (first, past the last)."""
    cut = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)] + 1], 1) if len(places) else np.empty((0, 2), np.int64)


def places_of(spans: np.ndarray) -> np.ndarray:
    size = spans[:, 1] - spans[:, 0]
    return np.arange(size.sum()) + np.repeat(spans[:, 0] - np.cumsum(size) + size, size)


def covered(begins: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a string that begins at one of the places."""
    ends = np.bincount(begins + LENGTH, minlength=size + LENGTH + 1)
    return np.cumsum(np.bincount(begins, minlength=size + LENGTH + 1) - ends)[:size] > 0


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"


def result(doc_id: int, text: np.ndarray, gone: np.ndarray) -> tuple:
    """A document without the bytes that are ``gone``, in the columns of RESULT."""
    kept, spans = text[~gone].tobytes(), as_spans(np.flatnonzero(gone))
    return doc_id, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), spans.ravel().tolist()


def settle(rows: pd.DataFrame, found: np.ndarray, where: dict, facts: np.ndarray) -> pd.DataFrame:
    """Each document's result, or, if some of its strings must still be compared, its text with the places of these and of repeated ones."""
    facts = facts[where["run"]]
    known = (facts & KNOWN > 0) | where["earlier"]
    open_ = ~known & ((facts & MIXED > 0) | where["mixed"])
    ends, raw = where["ends"], where["raw"]
    spans = np.stack([where["first"], where["first"] + where["size"]], 1)
    places = [np.sort(places_of(spans[some])) for some in (known, open_)]
    sure, rest = (np.split(p, np.searchsorted(p, ends)[:-1]) for p in places)
    out = []
    for doc, text, end, size, known, some in zip(rows["doc_id"], rows["text"], ends, np.diff(ends, prepend=0), sure, rest, strict=True):
        base = end - size
        if len(some):
            out.append((doc, *[None] * 5, text, as_spans(known - base).tobytes(), as_spans(some - base).tobytes()))
        else:
            out.append((*result(doc, raw[base:end], covered(known - base, size)), None, None, None))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "text", "known", "open"])


def suffix_array(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the first ``depth`` bytes from there on, at least.

    Ranks are kept for all places of the text that a refinement may look up.
    """
    order = places[np.argsort(words[places], kind="stable")]
    rank = np.zeros(len(words) + depth, np.int64)
    new = np.append(True, np.diff(words[order]) != 0)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, len(order) + 1), 0))
    known = 8
    while known < depth:
        again = np.flatnonzero(~(new & np.append(new[1:], True)))  # members of groups that are still equal
        if not len(again):
            break
        part = order[again]
        follows = rank[part + known]
        sort = np.lexsort((follows, rank[part]))
        order[again] = part = part[sort]
        follows = follows[sort]
        group = rank[part]
        new[again] = np.append(True, (np.diff(group) != 0) | (np.diff(follows) != 0))
        rank[part] = np.maximum.accumulate(np.where(new[again], again + 1, 0))
        known *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, exact below ``most``.

    Kasai's rule: if this place and its neighbour have the same byte, and the
    neighbour of the next place is the place after this one's neighbour, this one
    shares one byte more.  So only the last place of such a run is compared.
    """
    before = np.full(len(words) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.sort(order[1:])
    last = np.append((np.diff(at) != 1) | (np.diff(before[at]) != 1), True)[: len(at)]
    last |= (words[at] ^ words[before[at]]) >> np.uint64(56) != 0
    ends = at[last]
    shared, open_ = np.zeros(len(ends), np.int64), np.arange(len(ends))
    for known in range(0, most, 8):
        i, j = ends[open_] + known, before[ends[open_]] + known
        inside = np.maximum(i, j) < len(words)
        open_, i, j = open_[inside], i[inside], j[inside]
        differ = words[i] ^ words[j]
        same = np.full(len(open_), 8)
        for k in range(8):
            same[(differ >> np.uint64(56 - 8 * k) & np.uint64(255) != 0) & (same == 8)] = k
        shared[open_] += same
        open_ = open_[same == 8]
    run = np.searchsorted(ends, at)
    length = np.zeros(len(words), np.int64)
    length[at] = shared[run] + ends[run] - at
    return length[order]


def shard_strings(rows: pd.DataFrame) -> tuple[np.ndarray, tuple]:
    """Digests of the different strings of a shard that are still open, with their places and the number of each place's string."""
    raw, ends = raw_texts(rows)
    base = ends - np.diff(ends, prepend=0)
    spans, known = (np.concatenate([np.frombuffer(s, np.int64).reshape(-1, 2) + b for s, b in zip(rows[c], base, strict=True)]) for c in ("open", "known"))
    # Only the bytes of open strings are sorted: they are put in a row, each span followed by the rest of its last string.
    size = np.diff(spans)[:, 0]
    place = places_of(spans + [0, LENGTH - 1])
    first = np.cumsum(size + LENGTH - 1) - size - LENGTH + 1
    starts = places_of(np.stack([first, first + size], 1))
    part = raw[place]
    # Refinements look up what follows a start, so those places are sorted too.
    needed = np.zeros(len(part), bool)
    for by in range(0, LENGTH, 8) if len(starts) else ():
        needed[np.minimum(starts + by, len(part) - 1)] = True
    words = words_at(part)
    order = suffix_array(words, np.flatnonzero(needed), LENGTH)
    length = common_prefixes(words, order, LENGTH + 8)
    begins = np.zeros(len(part), bool)
    begins[starts] = True
    group = np.cumsum(length < LENGTH)
    own = begins[order]
    order, group = order[own], group[own]
    new = np.append(True, np.diff(group) != 0)[: len(order)]
    return digests_at(words, order[new], LENGTH), (place[order], np.cumsum(new) - 1, raw, ends, places_of(known))


def earlier_shard_has(shards: list[np.ndarray]) -> np.ndarray:
    """Whether an earlier shard has a digest, for those of each shard in turn.

    What earlier shards have is kept in sorted runs, each at least twice as long
    as the next, so there are few to search and each digest is merged few times.
    """
    runs: list[np.ndarray] = []
    out = [np.empty(0, np.uint8)]
    for found in shards:
        order = np.argsort(found)
        fresh = found[order]
        for run in runs:
            at = np.searchsorted(run, fresh)
            new = run[np.minimum(at, len(run) - 1)] != fresh
            fresh, order = fresh[new], order[new]
        known = np.ones(len(found), np.uint8)
        known[order] = 0
        out.append(known)
        while runs and len(runs[-1]) < 2 * len(fresh):
            fresh = np.sort(np.concatenate([runs.pop(), fresh]), kind="stable")
        if len(fresh):
            runs.append(fresh)
    return np.concatenate(out)


def without_repeats(rows: pd.DataFrame, keys: np.ndarray, where: tuple, earlier: np.ndarray) -> pd.DataFrame:
    """The documents of a shard without the strings that an earlier document has."""
    order, string, raw, ends, known = where
    owner = owners(rows)[np.searchsorted(ends, order, side="right")]
    first = np.full(len(keys), len(rows) + 1)
    np.minimum.at(first, string, owner)
    gone = covered(np.append(known, order[(earlier[string] > 0) | (owner > first[string])]), len(raw))
    out = [result(doc, raw[end - size : end], gone[end - size : end]) for doc, end, size in zip(rows["doc_id"], ends, np.diff(ends, prepend=0), strict=True)]
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def shards(docs: DataFrame) -> tuple[int, Column]:
    """Bytes of all texts of ``docs``, and the shard of a row: an even share of them in the order of doc_id."""
    sizes = docs.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    before = with_running_total(sizes, [F.col("doc_id")], "size", "before")
    number = F.floor(F.col("before") / CHUNK_BYTES).alias("shard")
    found = before.groupBy(number).agg(F.min("doc_id").alias("first"), F.sum("size").alias("size")).orderBy("first").toPandas()
    edges = found["first"].to_numpy(np.int64)[1:]

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(np.int64), side="right").astype(np.int32))

    return int(found["size"].sum()), shard("doc_id")


def repeated_substrings(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) what repeats of earlier documents take away.

    Removed is every byte of a string of 50 bytes (UTF-8) that also begins in a
    document with a smaller doc_id.  Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept_sha256 (of the rest) and spans (begin and end
    of each run, in turn).  Null texts are empty; a very long text is compared
    whole, in one task; rows with the same doc_id do not count as earlier than
    each other; a null doc_id comes before all others.
    """
    ensure_importable(docs.sparkSession)
    least = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"), "text")
    size, shard = shards(docs)
    found = stored(with_key_facts(docs, size, runs, settle, RESULT + ", text string, known binary, open binary", compare_runs, shard, RUN))
    open_ = found.where("open is not null").select("doc_id", "text", "known", "open")
    size, shard = shards(open_)
    cut = with_key_facts(open_, size, shard_strings, without_repeats, RESULT, earlier_shard_has, shard, "<u8")
    done = found.where("open is null").drop("text", "known", "open")
    return done.union(cut).withColumn("doc_id", F.when(F.col("doc_id") > least, F.col("doc_id")))
