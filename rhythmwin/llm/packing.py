"""Pack tokenised documents into sequences of fixed length: concatenate and cut.

A first pass tokenises each partition and counts its tokens from the
partition's start.  Prefix sums over the partition totals give every document
its place in one endless row of tokens, which is cut at every multiple of the
sequence length.  Only the last sequence has room left.  Token ids never pass
through a shuffle except for the boundary records, the pieces of sequences that
begin in one partition and end in another.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored, text_slices
from rhythmwin.session import ensure_importable

#: Parts of words, or whole words, whose ids a Python worker remembers.
REMEMBERED = 400_000
#: Words of printable characters that are, in lower case too, below this code point
#: are split here; others go to the tokenizer whole.
LATIN_END = 0x250
PLAIN = [c for c in range(0x21, LATIN_END) if not 0x7F <= c <= 0xA0 and ord(max(chr(c).lower())) < LATIN_END]
#: Finds words with any other character or with a special token.
NOT_PLAIN = "[^" + "".join(f"\\x{{{c:X}}}" for c in PLAIN) + r"]|<\|"


class PartIds(dict):
    """Token ids, as bytes of ``dtype``, of the parts into which the tokenizer splits words.

    For tokenizers that lower the case, split words by a pattern and then merge
    bytes: the pattern is read from the tokenizer, whose own model does the merging.
    """

    def __init__(self, tokenizer, pattern: str, dtype: np.dtype):
        from tokenizers import pre_tokenizers

        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_letters(chr(c))[0][0] for c in PLAIN}
        self.split = regex.compile(rf"\n|{pattern}").findall
        self.merge, self.code = tokenizer.model.tokenize, dtype.char

    def __missing__(self, part: str) -> bytes:
        ids = [t.id for t in self.merge(part if part.isascii() else part.translate(self.letters))]
        found = self[part] = struct.pack(f"<{len(ids)}{self.code}", *ids)
        return found

    def of_words(self, words: list[str]) -> pa.BinaryArray:
        """Ids of each word.  All are split in one go, a line each."""
        parts = self.split("\n".join([*words, ""]).lower())
        self["\n"] = b""
        ids = pa.array([self[part] for part in parts], pa.binary())
        return joined(ids, np.flatnonzero([part == "\n" for part in parts]) + 1)

    @staticmethod
    def pattern(tokenizer_json: str) -> str | None:
        """The pattern, if the tokenizer works in these steps."""
        steps = json.loads(tokenizer_json)
        normal = (steps["normalizer"] or {}).get("normalizers", [])
        split = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [x["type"] for x in normal] != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in split] != ["Split", "ByteLevel"]:
            return None
        keeps_matches = split[0]["behavior"] == "Removed" and split[0]["invert"]
        pattern = split[0]["pattern"].get("Regex") if keeps_matches and not split[1]["use_regex"] else None
        return pattern if pattern and not regex.search(pattern, "\n") else None


def joined(values: pa.BinaryArray, ends: np.ndarray) -> pa.BinaryArray:
    """Runs of neighbouring ``values`` as one value each; ``ends`` says where each run ends."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), data])


class WordIds(dict):
    """The token ids of white-space separated words, as bytes of ``dtype``.

    Tokenizers with word ends and no white space in their tokens treat each word
    alone, so the ids of a text are those of its words in a row.  Words repeat,
    so each distinct word of many texts is tokenised once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        pattern = PartIds.pattern(tokenizer_json)
        self.parts = PartIds(self.tokenizer, pattern, self.dtype) if pattern else None

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = np.array(ids, self.dtype).tobytes()
        return found

    def of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Ids of each word."""
        if self.parts is None:
            return pa.array([self[word] for word in as_list(words)], pa.binary())
        whole = pc.match_substring_regex(words, NOT_PLAIN)
        ids = self.parts.of_words(as_list(pc.if_else(whole, "", words)))
        others = [self[word] for word in as_list(words.filter(whole))]
        return pc.replace_with_mask(ids, whole, pa.array(others, pa.binary())) if others else ids

    def of_texts(self, texts: pa.StringArray, end: int) -> pa.BinaryArray:
        """Ids of each text and then ``end``."""
        for known in (self, self.parts or {}):
            if len(known) > REMEMBERED:
                known.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        ids = self.of_words(distinct.dictionary).take(distinct.indices)
        return pc.binary_join_element_wise(joined(ids, words.offsets.to_numpy()[1:]), self.dtype.type(end).tobytes(), b"")


def as_list(values: pa.Array) -> list:
    """``values`` as Python objects, much faster than ``to_pylist`` for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


_WORDS: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """One lookup for all tasks of a Python worker."""
    key = hash(tokenizer_json)
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(tokenizer_json)
    return _WORDS[key]


def tokenised(docs: DataFrame, tokenizer_json: str, end: int) -> DataFrame:
    """doc_id, ids (little-endian bytes), wide (4 rather than 2 bytes an id), n, part, at.

    ``at`` counts the tokens of partition ``part`` before the document.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of a few MB

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, at = word_ids(shipped.value), TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids = words.of_texts(rows["text"], end)
            n = pc.binary_length(ids).to_numpy().astype(np.int64) // words.dtype.itemsize
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].cast(pa.int64()),
                    ids,
                    pa.array(np.full(len(n), words.dtype.itemsize == 4)),
                    pa.array(n),
                    pa.array(np.full(len(n), part, np.int64)),
                    pa.array(at + n.cumsum() - n),
                ],
                names=["doc_id", "ids", "wide", "n", "part", "at"],
            )
            at += int(n.sum())

    return stored(
        docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id long, ids binary, wide boolean, n long, part long, at long")
    )


def cut(place: int, ids: np.ndarray, length: int) -> Iterable[tuple[int, int, int, np.ndarray]]:
    """(start, sequence, offset, ids) of each piece of a document that begins at ``place``."""
    start = 0
    while start < len(ids):
        sequence, offset = divmod(place + start, length)
        piece = ids[start : start + length - offset]
        yield start, sequence, offset, piece
        start += len(piece)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    docs: doc_id, text.  A document is its text's ids and the id ``end``; a null
    or empty text is that id alone.  Returns a row per piece: doc_id, start (ids
    of the document before it), length, ids (array), ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset.  Every id
    lies in one piece; rows that repeat a doc_id are packed each.
    """
    ensure_importable(docs.sparkSession)
    tokens = tokenised(docs, tokenizer_json, end)
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))  # one row a partition
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(offsets), "part").select("doc_id", "ids", "wide", "n", (F.col("before") + F.col("at")).alias("place"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                out: list[tuple] = []
                for doc, raw, wide, n, place in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns), strict=True):
                    ids = np.frombuffer(raw, "<u4" if wide else "<u2").astype("<u4")
                    out += [(doc, s, len(p), p, zlib.crc32(p), n, q, o) for s, q, o, p in cut(place, ids, length)]
                doc, start, size, ids, crc, n, sequence, offset = zip(*out, strict=True)
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                numbers = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                longs = [pa.array(x, pa.int64()) for x in (doc, start, size, crc, n, sequence, offset)]
                yield pa.RecordBatch.from_arrays(
                    [*longs[:3], numbers, *longs[3:]],
                    names=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )

    return placed.mapInArrow(
        pieces,
        "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, doc_ids and ids in order.

    A group is one sequence, so it never holds more than ``length`` tokens.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("_pieces")).select(
        "sequence_id", F.col("_pieces.doc_id").alias("doc_ids"), F.flatten("_pieces.ids").alias("ids")
    )
