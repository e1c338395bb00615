"""Group spelling variants of words by permuterm rotations.

A word with an end mark has one rotation for each place.  Two words that differ
by one replaced letter have rotations that are equal up to the last letter, and
a word that lacks a letter is the whole beginning of a rotation of the longer
one.  So, in the sorted rotations, all words that differ in one edit at one place
lie side by side, in a range with a common beginning that skips the edited letter.
Scanning these ranges gives each word the number of its neighbours and the most
frequent one; pairs are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.llm.common import stored, text_slices
from rhythmwin.session import ensure_importable

#: Letters of a word: A to Z in any case, and the letters of Latin-1.
RUN = re.compile("[a-zÀ-ÿ]+")
END = "\0"
#: Code points up to which a rotation is kept as text, and words that a task counts before it sends them on.
LITERAL, COUNTED = 64, 200_000
#: A word as the shorter one of an insertion, or with one letter skipped.  Of equal
#: letters in a row only the first is skipped for deletions, so no pair counts twice.
WHOLE, SKIPPED, SKIPPED_FIRST = 0, 1, 2


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def counted_words(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of all texts of ``docs``.

    Words are runs of letters, without the case of A to Z, of at least
    ``shortest`` code points and with at least ``fewest`` occurrences.  Null and
    empty texts have none; repeated rows count each.
    """
    ensure_importable(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            rows = [(w, n) for w, n in found.items() if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], names=["word", "n"])

        for batch in text_slices(batches):
            for text in batch["text"].to_pylist():
                found.update(RUN.findall(lower_ascii(text or "")))
            if len(found) > COUNTED:
                yield counts()
                found.clear()
        yield counts()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """The beginnings under which ``word`` meets the words that are one edit away, and its part in each.

    Long words would have long rotations in great number; theirs are named by
    digests of the parts before and after the place, each built letter by letter.
    """
    size = len(word)
    if size > LITERAL:
        before, after = xxhash.xxh3_128(), xxhash.xxh3_128()
        heads, tails = [before.hexdigest()], [after.hexdigest()]
        for first, last in zip(word, reversed(word), strict=True):
            before.update(first.encode())
            after.update(last.encode())
            heads.append(before.hexdigest())
            tails.append(after.hexdigest())
        tails.reverse()
    for at in range(size + 1):
        yield (word[at:] + END + word[:at] if size <= LITERAL else tails[at] + END + heads[at]), WHOLE
        if at < size:
            skipped = word[at + 1 :] + END + word[:at] if size - 1 <= LITERAL else tails[at + 1] + END + heads[at]
            yield skipped, SKIPPED if at and word[at] == word[at - 1] else SKIPPED_FIRST


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (minus its n, its word) for each of ``words`` (word, n) that has a near one."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = [(key, w, n, kind) for w, n in zip(*(c.to_pylist() for c in part.columns), strict=True) for key, kind in rotations(w)]
                columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                types = (pa.string(), pa.string(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["key", "word", "n", "kind"])

    rotated = words.select("word", "n").mapInArrow(emit, "key string, word string, n long, kind int")
    kind, named = F.col("kind"), F.struct((-F.col("n")).alias("less"), "word")
    # Within a range, words with a skipped letter come first, the most frequent ones ahead.
    scan = Window.partitionBy("key").orderBy(kind == WHOLE, F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = rotated.select(
        "word", "kind",
        F.count(F.when(kind != WHOLE, 1)).over(scan).alias("skipped"),
        F.count(F.when(kind == SKIPPED_FIRST, 1)).over(scan).alias("longer"),
        F.min(F.when(kind == SKIPPED_FIRST, named)).over(scan).alias("best_longer"),
        F.max(F.when(kind == WHOLE, named)).over(scan).alias("shorter"),
        F.first(F.when(kind != WHOLE, named)).over(scan).alias("first"),
        F.nth_value(F.when(kind != WHOLE, named), 2).over(scan).alias("second"),
    )
    replaced = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(kind == SKIPPED_FIRST, F.col("shorter"))
    near = F.when(kind == WHOLE, F.col("longer")).otherwise(F.col("skipped") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
    best = F.when(kind == WHOLE, F.col("best_longer")).otherwise(F.least(replaced, shorter))
    return ranges.select("word", near.alias("near"), best.alias("best")).where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for ``forms`` (word, form) without circles.

    Every turn doubles the steps that a word has gone, so few turns are needed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """For each of ``words`` (word, n; each word once) the form that it is a variant of.

    Two words are near if one inserted, deleted or replaced code point makes them
    equal.  ``form`` is the near word with the largest n, the first by code point
    on ties, if that n is at least ``times`` the word's own, which must be more
    than one.  Returns word, form, root (the last of the chain of forms, or the
    word itself), n, n_near (near words) and form_n.  Words may have any length
    but hold no NUL; null words are left out.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    ensure_importable(words.sparkSession)
    words = stored(words.select("word", "n").where("word is not null"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stored(
        words.join(neighbours(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
