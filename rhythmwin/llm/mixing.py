"""Mix sources to target weights by cutting hash-random orderings at exact budgets.

Every document gets a hash-random key.  Within its source, documents are
range-sorted by that key and given running word totals; a source's budget is
met by whole epochs over it and a last partial epoch that stops at the exact
word.  Keys depend on the documents alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.llm.common import WHITESPACE, stored, with_running_total, word_count
from rhythmwin.session import join_small


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets of the sources: ``source``, ``source_size``, ``target``, ``start``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times all sizes among them.  A target stops at ``most``
    times its source's size, and the excess is divided again by weight.  That
    ends at a level t with sum(min(t * weight, most * size)) = share * total,
    found here by trying the sources as capped in the order in which they
    reach their caps.  ``start`` is the size of all sources before this one.
    One row per source is sorted in one task; sources are few beside documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"),
        (F.sum("source_size").over(by_name) - F.col("source_size")).alias("start"),
    ).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(every) - (F.sum("cap").over(by_cap) - F.col("cap"))) / (
        F.sum("weight").over(every) - F.sum("weight").over(by_cap) + F.col("weight")
    )
    # The level that holds if every earlier source is capped and this one is not;
    # the first source that stays below its cap has the true level.
    tried = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    true_level = F.min(fits).over(every)["level"]
    return tried.select(
        "source",
        "source_size",
        "start",
        F.least("cap", F.coalesce(true_level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    docs: doc_id, text, source.  Returns one row per input row: doc_id, source,
    key, size (words), source_size, target (of its source), taken (words the mix
    takes, repeats counted), epochs (whole passes), partial (words of a last
    partial pass) and left (words that this pass still lacks when the row's turn comes).  A null source is a source; null, empty and blank texts
    have size 0 and are never taken.  Repeated rows count each.
    """
    rows = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_key(seed).alias("key"))
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most)).withColumnRenamed("source", "_source")
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    totals = with_running_total(rows, order, "size", "before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - F.col("epochs") * F.col("source_size") - (F.col("before") - F.col("start"))
    return (
        join_small(totals, targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", epochs)
        .withColumn("left", left)
        .withColumn("partial", F.greatest(F.lit(0), F.least("size", "left")).cast("long"))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("partial"))
        .select("doc_id", "source", "key", "size", "source_size", "target", "taken", "epochs", "partial", "left")
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as it is taken.

    Each source's budget cuts its ordering at one key: documents before it join
    the last pass, the one at the cut with its first words only (joined by
    blanks), later ones not.  So the texts are scanned in place and only the
    table of cuts, one row per source, is sent to them.  Repeated rows share a key;
    those at a cut are numbered and take what is left one after the other.  Keeps
    the columns of ``docs``.
    """
    cut = F.struct("key", "left")
    cuts = stored(
        mix_sources(docs, seed=seed, **settings)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max("epochs").alias("_epochs"), F.max(F.when(F.col("partial") > 0, cut)).alias("_cut"))
    )
    key, size, whole = random_key(seed), word_count(F.col("text")), F.lit(-1).cast("long")
    placed = join_small(docs, cuts, F.col("source").eqNullSafe(F.col("_source"))).where(size > 0)
    at_cut = F.coalesce(key == F.col("_cut.key"), F.lit(False))
    last = placed.where(at_cut).select("*", F.monotonically_increasing_id().alias("_row"), size.alias("_size"))
    last = with_running_total(stored(last), [F.col("_source").asc_nulls_last(), F.col("_row")], "_size", "_before")
    # Totals run over all sources; each counts from its first row at the cut.
    first = last.groupBy(F.col("_source").alias("_own")).agg(F.min("_before").alias("_first"))
    last = join_small(last, first, F.col("_source").eqNullSafe(F.col("_own")))
    words = F.least("_size", F.col("_cut.left") - F.col("_before") + F.col("_first"))
    none = F.array().cast("array<long>")
    taken = placed.where(~at_cut).withColumn("_last", F.when(key < F.col("_cut.key"), F.array(whole)).otherwise(none)).unionByName(
        last.withColumn("_last", F.when(words > 0, F.array(words)).otherwise(none)).drop("_row", "_size", "_before", "_own", "_first")
    )
    taken = taken.withColumn("_words", F.explode(F.concat(F.array_repeat(whole, F.col("_epochs").cast("int")), "_last")))
    split = F.split(F.ltrim(F.regexp_replace("text", f"[{WHITESPACE}]+", " ")), " ")
    text = F.when(F.col("_words") < 0, F.col("text")).otherwise(F.array_join(F.slice(split, F.lit(1), F.col("_words").cast("int")), " "))
    return taken.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
