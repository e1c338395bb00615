"""Facts about hashed keys, such as shingles, over the whole corpus, for every key of every text.

Texts are dealt to chunks.  Each chunk sends its keys, packed as short numbers,
to the tasks that own their ranges; these look at all texts' keys and send back
one byte for each key, in the order in which they came.  So a shingle costs
about five bytes of shuffle, and the texts themselves are shuffled once.

A chunk sends a packet to each of FAN_OUT ranges at most.  A larger corpus has more
ranges than that; there, packets of neighbouring chunks meet at relays, which deal
their keys on to narrower ranges.  So the number of packets grows with the corpus,
not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text of a chunk, and of the texts whose keys one range holds.
CHUNK_BYTES, RANGE_BYTES = 2 << 20, 32 << 20
#: Bits of a key that one step deals by: 1024 ranges, which suffice for 32 GB of text.
FAN_OUT_BITS = 10
PACKET = "sender long, part long, chunks array<int>, sizes array<int>, keys binary"
FACTS = "sender long, part long, facts binary"


def frequency_class(chunks: list[np.ndarray]) -> np.ndarray:
    """Binary digits of each key's count: 1 for one text, 2 for two or three, 3 for four to seven, and so on."""
    keys = np.concatenate(chunks)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    times = np.diff(np.append(first, len(keys)))
    facts = np.empty(len(keys), np.uint8)
    facts[order] = np.repeat(np.frexp(times.astype(np.float64))[1].astype(np.uint8), times)
    return facts


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sorted_texts(texts: pd.DataFrame) -> pd.DataFrame:
    """A chunk's rows in an order that does not depend on how they arrived."""
    return texts.sort_values(["doc_id", "text"], na_position="first", ignore_index=True)


def leading(found: np.ndarray, skip: int, bits: int) -> np.ndarray:
    """``bits`` bits of each key after the first ``skip``."""
    found = found["key"] if found.dtype.names else found
    return (found << np.uint64(skip) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)


def dealt(found: np.ndarray, skip: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys' places in the order of their ranges, and where each range ends."""
    own = leading(found, skip, bits)
    return np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=1 << bits))


def shortened(found: np.ndarray, bits: int, digits: np.dtype) -> np.ndarray:
    """Keys of one range without the bits that they share, in the type ``digits``."""
    if found.dtype.names:
        out = np.empty(len(found), digits)
        for name in found.dtype.names:
            out[name] = found[name]
        out["key"] = found["key"] << np.uint64(bits) >> np.uint64(32)
        return out
    return (found if digits.itemsize == 8 else found << np.uint64(bits) >> np.uint64(32)).astype(digits)


def relayed(packets: DataFrame, bits: int, done: int, whole: np.dtype, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The facts for each of ``packets``, whose parts are ranges by ``done`` of ``bits`` bits."""
    if done == bits:
        return judge(packets)
    more = min(FAN_OUT_BITS, bits - done)

    def content(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        rows = rows.sort_values("sender")
        return rows, np.frombuffer(b"".join(rows["keys"]), whole)

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = content(rows)
        chunk = np.repeat(np.concatenate(rows["chunks"].to_list()), np.concatenate(rows["sizes"].to_list()))
        order, ends = dealt(found, done, more)
        out = []
        for part, some in enumerate(np.split(order, ends[:-1])):
            if len(some):
                chunks, sizes = np.unique(chunk[some], return_counts=True)
                out.append((rows["relay"].iloc[0], (rows["part"].iloc[0] << more) + part, chunks, sizes, found[some].tobytes()))
        return pd.DataFrame(out, columns=["sender", "part", "chunks", "sizes", "keys"])

    def give_back(rows: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        rows, found = content(rows)
        facts = np.empty(len(found), np.uint8)
        facts[dealt(found, done, more)[0]] = np.frombuffer(b"".join(judged.sort_values("part")["facts"]), np.uint8)
        cuts = np.cumsum([len(k) // whole.itemsize for k in rows["keys"]])[:-1]
        return pd.DataFrame({"sender": rows["sender"], "part": rows["part"], "facts": [f.tobytes() for f in np.split(facts, cuts)]})

    # A relay gets as many packets as it sends.
    met = packets.withColumn("relay", F.shiftright("sender", FAN_OUT_BITS))
    narrow = met.groupBy("part", "relay").applyInPandas(deal, PACKET)
    judged = relayed(narrow, bits, done + more, whole, judge).withColumn("wide", F.shiftright("part", more))
    return met.groupBy("part", "relay").cogroup(judged.groupBy("wide", "sender")).applyInPandas(give_back, FACTS)


def with_key_facts(
    docs: DataFrame,
    size: int,
    keys: Callable[[pd.DataFrame], tuple[np.ndarray, Any]],
    use: Callable[[pd.DataFrame, np.ndarray, Any, np.ndarray], pd.DataFrame],
    schema: str,
    fact: Callable[[list[np.ndarray]], np.ndarray] = frequency_class,
    chunk: Column | None = None,
    digits: str | np.dtype = "<u4",
) -> DataFrame:
    """Apply ``use`` to chunks of ``docs`` (doc_id, text, ...) with a fact about each key.

    size: bytes of all texts.  keys: the 64-bit keys of a chunk, and anything else
    that ``use`` needs again; keys may have further fields, which are sent as they
    are if ``digits`` has them too.  fact: gets the keys of a range from each chunk
    in turn; returns a byte for each key, in the same order.  chunk: a number for
    each row, by default dealt at random.  digits: with four bytes, two keys that
    agree in their leading bits count as one, which happens to one key in many
    thousands; with eight, keys are whole.
    """
    bits = max(0, int(size // RANGE_BYTES).bit_length())
    first, digits = min(bits, FAN_OUT_BITS), np.dtype(digits)
    number = F.pmod(F.xxhash64("doc_id"), F.lit(size // CHUNK_BYTES + 1)).cast("int") if chunk is None else chunk
    texts = docs.withColumn("chunk", number)
    # Relays must see whole keys.
    whole = digits if first == bits else np.dtype([(n, "<u8") for n in digits.names] if digits.names else "<u8")
    short = lambda found: shortened(found, bits, digits)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        found, _ = keys(sorted_texts(rows))
        order, ends = dealt(found, 0, first)
        packed = short(found[order]) if first == bits else found[order].astype(whole)
        parts = np.split(packed, ends[:-1])
        own = int(rows["chunk"].iloc[0])
        out = [(own, part, [own], [len(p)], p.tobytes()) for part, p in enumerate(parts) if len(p)]
        return pd.DataFrame(out, columns=["sender", "part", "chunks", "sizes", "keys"])

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        """Facts about a range's keys, which are looked at chunk by chunk."""
        pieces = []
        for packet, (chunks, sizes, content) in enumerate(zip(rows["chunks"], rows["sizes"], rows["keys"], strict=True)):
            found = np.frombuffer(content, whole)
            pieces += zip(chunks, [packet] * len(chunks), np.split(found if first == bits else short(found), np.cumsum(sizes)[:-1]), strict=True)
        pieces.sort(key=lambda p: p[0])
        facts = np.split(fact([p for _, _, p in pieces]), np.cumsum([len(p) for _, _, p in pieces])[:-1])
        out: list[list[bytes]] = [[] for _ in range(len(rows))]
        for (_, packet, _), found in zip(pieces, facts, strict=True):
            out[packet].append(found.tobytes())
        return pd.DataFrame({"sender": rows["sender"], "part": rows["part"], "facts": [b"".join(o) for o in out]})

    def join(rows: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        rows = sorted_texts(rows)
        found, other = keys(rows)
        facts = np.empty(len(found), np.uint8)
        facts[dealt(found, 0, first)[0]] = np.frombuffer(b"".join(judged.sort_values("part")["facts"]), np.uint8)
        return use(rows, found, other, facts)

    sent = texts.groupBy("chunk").applyInPandas(send, PACKET)
    judged = relayed(sent, bits, first, whole, lambda packets: packets.groupBy("part").applyInPandas(judge, FACTS))
    return texts.groupBy("chunk").cogroup(judged.withColumn("chunk", F.col("sender").cast("int")).groupBy("chunk")).applyInPandas(join, schema)
