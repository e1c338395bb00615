"""Exact duplicates by an extendible-hash index.

The index pages, one small entry per document, are written to shared files.
Their keys are 64-bit hashes of the text without white space.  A directory
addresses buckets by the leading bits of the key; it doubles, and the overfull
buckets split, until every bucket holds its share.  One text that fills a
bucket alone cannot be split by its key, so it continues on overflow pages.
The owner task of a bucket (or overflow page) chains the entries of a key and
compares their bytes.  Everything is DataFrame functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmwin.llm.common import WHITESPACE, stored, with_text_hash, without_rows

#: The directory has 2**DIRECTORY_BITS slots at most, which bounds its size.
DIRECTORY_BITS = 16
#: Entries that a bucket holds at least before it splits.
LEAST_CAPACITY = 64
#: Above every doc_id counted from the largest one.
ABOVE_IDS = Decimal(1 << 65)


def without_space(text: Column) -> Column:
    """The compared form of a text: white space deleted, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITESPACE}]+", "")


def slot(key: Column | str) -> Column:
    """Place of a key in the fully doubled directory: its leading bits."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def standing(n_points: Column, doc_id: Column) -> Column:
    """A number that is largest for the document to keep: most code points, then smallest doc_id.

    Null doc_ids come last.  A fixed-width number lets Spark combine maxima
    before it shuffles.
    """
    top = F.lit((1 << 63) - 1).cast("decimal(20,0)")
    by_id = F.coalesce(top - doc_id.cast("decimal(20,0)") + F.lit(1).cast("decimal(1,0)"), F.lit(0).cast("decimal(21,0)"))
    return (n_points.cast("decimal(10,0)") * F.lit(ABOVE_IDS) + by_id).cast("decimal(38,0)")


def directory(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buckets by slot, and the keys that need overflow pages, with their number.

    A bucket of local depth d covers all slots that share d leading bits.  Its
    depth is the first at which it is not overfull: where doubling would stop.
    """
    capacity = max(LEAST_CAPACITY, entries.count() * 4 >> DIRECTORY_BITS)
    # At most one key in ``capacity`` entries, so no more than a quarter of the slots.
    common = entries.groupBy("key").count().where(F.col("count") > capacity)
    pages = stored(common.select("key", F.ceil(F.col("count") / capacity).cast("int").alias("pages")))
    used = entries.join(F.broadcast(pages), "key", "left_anti").groupBy(slot("key").alias("slot")).count()
    used = stored(used)
    at_depth = used.select(
        "slot", "count", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    holds = at_depth.groupBy("depth", "prefix").agg(F.sum("count").alias("held"))
    fits = (F.col("held") <= capacity) | (F.col("depth") == DIRECTORY_BITS)
    buckets = (
        at_depth.join(holds.where(fits), ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    )
    return stored(buckets), pages


def exact_duplicates(docs: DataFrame, *more: str) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    docs: doc_id, text.  Texts are equal when they are identical without white
    space; null counts as empty.  Of equal texts the row with the most code
    points stays, then the one with the smallest doc_id; rows that repeat a
    doc_id within a group are marked alike.  more: columns of ``docs`` that are
    returned too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    normal = docs.select(*more, "doc_id", F.char_length(text).cast("long").alias("n_points"), without_space(F.col("text")).alias("bytes"))
    keyed = normal.withColumn("key", F.xxhash64("bytes"))
    entries = stored(keyed.select(*more, "doc_id", "n_points", "key", F.sha2(F.col("bytes").cast("binary"), 256).alias("text_sha256")))
    buckets, pages = directory(entries)

    # Each bucket goes to one owner; the copies of a common text to one owner a page.
    page = F.when(F.col("pages").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("pages"))).otherwise(-1)
    routed = (
        keyed.join(F.broadcast(pages), "key", "left")
        .join(F.broadcast(buckets.withColumnRenamed("slot", "_slot")), slot("key") == F.col("_slot"), "left")
        .select(
            F.coalesce("depth", F.lit(-1)).alias("depth"),
            F.when(page >= 0, F.col("key")).otherwise(F.col("bucket")).alias("bucket"),
            page.alias("page"),
            "key",
            "bytes",
            standing(F.col("n_points"), F.col("doc_id")).alias("standing"),
        )
    )
    chains = (
        routed.repartition("depth", "bucket", "page")
        .groupBy("depth", "bucket", "page", "key", "bytes")
        .agg(F.count("*").alias("n"), F.max("standing").alias("standing"))
        .select(
            "key",
            F.sha2(F.col("bytes").cast("binary"), 256).alias("text_sha256"),
            F.when(F.col("page") >= 0, F.col("bytes")).alias("bytes"),
            "n",
            "standing",
        )
    )
    groups = (
        chains.groupBy("key", "text_sha256", "bytes")
        .agg(F.sum("n").alias("n"), F.max("standing").alias("standing"))
        .where("n > 1")
        .select("key", "text_sha256", "n", "standing")
    )
    best = F.coalesce(standing(F.col("n_points"), F.col("doc_id")) == F.col("standing"), F.lit(True))
    by_id = F.pmod(F.col("standing"), F.lit(ABOVE_IDS))
    winner = F.when(by_id > 0, (F.lit(Decimal(1 << 63)) - by_id).cast("long"))
    return entries.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(winner).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        best.alias("kept"),
        "text_sha256",
        *more,
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are exact duplicates of a row that stays; same columns."""
    return without_rows(docs, exact_duplicates(with_text_hash(docs), "text_hash").where(~F.col("kept")))
