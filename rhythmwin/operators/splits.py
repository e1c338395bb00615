"""Subject-level train / val / test splits without leakage.

Subjects (not records) are the unit of splitting, so windows of one person
never reach two splits.  Subjects are shuffled by a seeded hash, which gives
the same order on every run and every cluster size; the split sizes are
``round(train * n)`` and ``round(val * n)`` with halves to even on the double
product, and the rest goes to test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.settings import SplitSettings

SPLIT_COLUMNS = ("record", "subject_id", "split", "has_atr", "fs", "n_sig", "sig_len", "duration_sec")


def join_subjects(index: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join records to metadata rows on ``record``.

    Metadata rows naming no indexed record are ignored; a repeated key gives
    one row per metadata row.  ``annotated`` is 1 only for a flag of 1.
    """
    meta = metadata.select(
        "record", "subject_id", F.coalesce(F.col("annotated_flag"), F.lit(0)).alias("annotated")
    )
    return index.join(meta, "record", "left")


def orphan_records(index: DataFrame, metadata: DataFrame) -> DataFrame:
    """Indexed records named by no metadata row with a subject."""
    named = metadata.where(F.col("subject_id").isNotNull()).select("record")
    return index.join(named, "record", "left_anti").select("record", "path")


def filter_annotated(records: DataFrame, only_annotated: bool = True) -> DataFrame:
    """Keep records that have an annotation file and an annotated flag of 1."""
    if not only_annotated:
        return records
    return records.where(F.col("has_atr") & (F.col("annotated") == 1))


def split_sizes(n, settings: SplitSettings = SplitSettings()):
    """(train, val, test) sizes for ``n`` subjects as column expressions."""
    settings.check()
    n = F.col(n) if isinstance(n, str) else n
    n_train = F.bround(F.lit(float(settings.train)) * n.cast("double"), 0).cast("long")
    n_val = F.bround(F.lit(float(settings.val)) * n.cast("double"), 0).cast("long")
    return n_train, n_val, n.cast("long") - n_train - n_val


# Subjects are numbered in hash order per bucket of the hash's first hex
# digits (16**4 = 65,536 buckets), so no task orders every subject; only the
# per-bucket count table, at most 65,536 rows, is ordered as a whole.
SUBJECT_BUCKET_HEX_DIGITS = 4


def subject_split_map(subjects: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Assign every distinct ``subject_id`` to train, val or test.

    The order is ``md5(seed:subject_id)`` with the subject id as tie-break.
    Positions are counted per hash-prefix bucket: a running sum over the
    small bucket-count table gives each bucket its first position and the
    total ``n``; each bucket then numbers its own subjects.
    """
    settings.check()
    distinct = subjects.select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
    key = F.md5(F.concat(F.lit(f"{settings.seed}:"), F.col("subject_id")))
    keyed = distinct.select(
        "subject_id", key.alias("_key"), F.substring(key, 1, SUBJECT_BUCKET_HEX_DIGITS).alias("_b")
    )
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.partitionBy()).alias("n"),
    )
    in_bucket = Window.partitionBy("_b").orderBy("_key", "subject_id")
    # bases has one row per bucket, so its size is bounded by the bucket count.
    ranked = keyed.join(F.broadcast(bases), "_b").select(
        "subject_id", "n", (F.col("_base") + F.row_number().over(in_bucket)).alias("pos")
    )
    n_train, n_val, _ = split_sizes("n", settings)
    split = (
        F.when(F.col("pos") <= n_train, F.lit("train"))
        .when(F.col("pos") <= n_train + n_val, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.select("subject_id", split.alias("split"))


def join_splits(records: DataFrame, split_map: DataFrame) -> DataFrame:
    """Attach the split of each record's subject (left join; missing -> null)."""
    return records.join(split_map, "subject_id", "left")


def unassigned_subjects(records: DataFrame, split_map: DataFrame) -> DataFrame:
    """Records whose subject is absent from the split map."""
    return records.join(split_map.select("subject_id"), "subject_id", "left_anti").select(
        "record", "subject_id"
    )


def subject_leakage(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Subjects found in more than one split (per ``keys``), with the sorted splits."""
    return (
        rows.groupBy(*keys, "subject_id")
        .agg(F.sort_array(F.collect_set("split")).alias("splits"))
        .select(*keys, "subject_id", F.size("splits").cast("long").alias("n_splits"), "splits")
        .where(F.col("n_splits") > 1)
    )
