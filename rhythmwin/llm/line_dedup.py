"""Remove repeated passages of lines by overlapping three-line windows.

Every run of three consecutive lines is hashed.  Where a window occurs more
than once in the corpus, its first occurrence stays and the lines that later
occurrences cover are removed; overlapping windows merge, so a repeated passage
of any length from three lines on goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import spread_join, stored
from rhythmwin.session import ensure_importable


def line_windows(docs: DataFrame, lines: int) -> DataFrame:
    """One row for each window: a 128-bit hash and its place (doc_id, line)."""
    split = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.split("text", "\n").alias("_lines"))
    seeds = (1, 2)
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("_lines") - lines),
        lambda i: F.struct(*[F.xxhash64(F.lit(s), *[F.get("_lines", i + k) for k in range(lines)]) for s in seeds]),
    )
    return (
        split.where(F.size("_lines") >= lines)
        .select("doc_id", F.posexplode(hashed).alias("line", "_hash"))
        .select("doc_id", F.col("line").cast("long"), F.col("_hash.col1").alias("h1"), F.col("_hash.col2").alias("h2"))
    )


def place(doc_id: str = "doc_id", line: str = "line"):
    """The place of a window as one number that sorts by document, then line.

    A fixed-width number lets Spark combine minima before it shuffles.
    """
    return F.col(doc_id).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col(line).cast("decimal(10,0)")


def without_lines(text: str | None, starts: np.ndarray | None, lines: int) -> tuple[str | None, int]:
    if text is None or starts is None:
        return text, 0
    parts = text.split("\n")
    keep = np.ones(len(parts), bool)
    for k in range(lines):
        keep[np.asarray(starts) + k] = False
    return "\n".join(p for p, stays in zip(parts, keep, strict=True) if stays), int(len(parts) - keep.sum())


def remove_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``removed_lines`` for every row of ``docs``.

    Lines end at LF.  Documents come in the order of doc_id, so a later
    occurrence is one in a larger doc_id or further down in the same document; one
    that shares lines with the first does not count, so of six equal lines three stay.
    Texts with fewer lines than a window, null texts and rows without doc_id are
    left as they are.  Rows that share a doc_id count as one document.
    """
    ensure_importable(docs.sparkSession)
    windows = line_windows(docs, lines)
    repeated = stored(windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place()).alias("first")).where("n > 1"))
    later = spread_join(windows, repeated, ["h1", "h2"], "n").where(place() >= F.col("first") + lines)
    covered = later.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_starts"))

    @F.pandas_udf("text string, removed int")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            rows = [without_lines(t, s, lines) for t, s in zip(texts, starts, strict=True)]
            yield pd.DataFrame(rows, columns=["text", "removed"])

    return (
        docs.select("doc_id", "text")
        .join(covered, F.col("doc_id") == F.col("_doc"), "left")
        .select("doc_id", cut("text", "_starts").alias("_cut"))
        .select("doc_id", F.col("_cut.text").alias("text"), F.col("_cut.removed").alias("removed_lines"))
    )
