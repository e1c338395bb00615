"""Sliding window grids, interval overlap and time-weighted majority labels.

Window ``k`` of a record covers ``[k * stride, k * stride + win)`` seconds and
exists while ``k * stride <= extent - win + 1e-9``.  All overlap arithmetic is
done in sample units (``win * fs`` and ``stride * fs``), which is exact when
both are whole numbers of samples and keeps sums independent of how rows are
partitioned.

Instead of a range join between windows and segments (which Catalyst can only
run as a nested loop within a record), each segment computes the window
indexes it touches and explodes to them: ``lo = floor((a - W) / S) + 1`` and
``hi = ceil(b / S) - 1`` for segment ``[a, b)``.  The majority vote is then a
plain aggregation keyed by ``(record, k)``, which spreads even the longest
recording over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.session import cut_lineage

GRID_TOLERANCE = 1e-9
# Windows per numbering bucket when kept windows are numbered globally.
NUMBERING_BUCKET_WINDOWS = 1 << 16


def last_window_index(extent_sec, win_sec: float, stride_sec: float):
    """Largest k with ``k * stride <= extent - win + 1e-9`` (negative: no window)."""
    ext = F.col(extent_sec) if isinstance(extent_sec, str) else extent_sec
    return F.floor((ext - F.lit(win_sec) + F.lit(GRID_TOLERANCE)) / F.lit(stride_sec)).cast("long")


def window_grid(records: DataFrame, win_sec: float = 30.0, stride_sec: float | None = 5.0) -> DataFrame:
    """Every full window of every record with positive fs and sig_len, side by side without a stride.

    ``records``: record, fs, sig_len.  Output: record, k, start_sec, end_sec.
    """
    stride_sec = win_sec if stride_sec is None else stride_sec
    k_max = last_window_index(F.col("sig_len") / F.col("fs"), win_sec, stride_sec)
    return (
        records.where((F.col("fs") > 0) & (F.col("sig_len") > 0))
        .select("record", k_max.alias("k_max"))
        .where(F.col("k_max") >= 0)
        .select("record", F.explode(F.sequence(F.lit(0).cast("long"), "k_max")).alias("k"))
        .select(
            "record", "k",
            (F.col("k") * F.lit(stride_sec)).alias("start_sec"),
            (F.col("k") * F.lit(stride_sec) + F.lit(win_sec)).alias("end_sec"),
        )
    )


def touched_windows(
    segments: DataFrame,
    extent_sec,
    win_sec: float = 30.0,
    stride_sec: float = 5.0,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Explode every segment to the grid windows it overlaps.

    ``segments`` needs record, fs, start_sample, end_sample, label and the
    column or expression ``extent_sec`` (end of the grid in seconds).  Output:
    ``keys``, record, k, win_len (window length in samples), label, overlap
    (samples) and seg_start.  Touching is not overlap.
    """
    win_len = F.col("fs") * F.lit(win_sec)
    step = F.col("fs") * F.lit(stride_sec)
    a = F.col("start_sample").cast("double")
    b = F.col("end_sample").cast("double")
    lo = F.greatest(F.floor((a - win_len) / step) + 1, F.lit(0)).cast("long")
    hi = F.least(
        F.ceil(b / step) - 1, last_window_index(extent_sec, win_sec, stride_sec)
    ).cast("long")
    bounded = segments.where(F.col("fs") > 0).select(
        *keys, "record", "label", a.alias("a"), b.alias("b"),
        win_len.alias("win_len"), step.alias("step"), lo.alias("lo"), hi.alias("hi"),
    )
    # sequence(lo, hi) counts down when lo > hi, so filter first.
    exploded = bounded.where(F.col("lo") <= F.col("hi")).select(
        *keys, "record", "label", "a", "b", "win_len", "step",
        F.explode(F.sequence("lo", "hi")).alias("k"),
    )
    w0 = F.col("k") * F.col("step")
    overlap = F.least(F.col("b"), w0 + F.col("win_len")) - F.greatest(F.col("a"), w0)
    return exploded.select(
        *keys, "record", "k", "win_len", "label",
        overlap.alias("overlap"), F.col("a").alias("seg_start"),
    ).where(F.col("overlap") > 0)


def majority_labels(touched: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Best label per window: largest summed overlap, earliest segment on ties.

    Output: ``keys``, record, k, win_len, label, covered (samples), frac.
    One hash partitioning on ``(keys, record, k)`` serves both aggregation
    steps, so the exploded rows are shuffled once.
    """
    window_key = [*keys, "record", "k"]
    per_label = (
        touched.repartition(*window_key)
        .groupBy(*window_key, "win_len", "label")
        .agg(F.sum("overlap").alias("covered"), F.min("seg_start").alias("first_start"))
    )
    best = per_label.groupBy(*window_key, "win_len").agg(
        F.max_by(
            F.struct("label", "covered"),
            F.struct(F.col("covered"), (-F.col("first_start")).alias("neg_start")),
        ).alias("best")
    )
    return best.select(
        *window_key, "win_len",
        F.col("best.label").alias("label"),
        F.col("best.covered").alias("covered"),
        (F.col("best.covered") / F.col("win_len")).alias("frac"),
    )


def running_total(rows: DataFrame, order: tuple[str, ...], value: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are sorted by ranges, every range is summed, and each adds the ranges
    before it to the sums of its own rows; only one row per range is ordered in
    a single task.
    """
    # Materialised, so that both passes see the same ranges.
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(starts), "_range")  # one row per shuffle partition
        .withColumn(before, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_range", "_start")
    )


def number_rows(
    rows: DataFrame,
    partition_keys: tuple[str, ...],
    bucket_keys: tuple[str, ...],
    order_cols: tuple,
) -> DataFrame:
    """Number rows from 0 within ``partition_keys`` in (``bucket_keys``,
    ``order_cols``) order, without ordering all rows in one task.

    Rows are counted per bucket, a running sum over that count table gives each
    bucket its first number, and every bucket numbers its own rows in its own
    task.  Adds column ``i``.  Buckets are ordered in one task per value of
    ``partition_keys``, and by ranges without such keys.
    """
    counts = rows.groupBy(*partition_keys, *bucket_keys).agg(F.count(F.lit(1)).alias("_n"))
    # The join back is left to adaptive execution, which broadcasts the table of
    # buckets once its real size is known; counting it up front would run the
    # upstream twice.
    if partition_keys:
        running = Window.partitionBy(*partition_keys).orderBy(*bucket_keys).rowsBetween(Window.unboundedPreceding, -1)
        bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    else:
        bases = running_total(counts, bucket_keys, "_n", "_base").drop("_n")
    in_bucket = Window.partitionBy(*partition_keys, *bucket_keys).orderBy(*order_cols)
    return (
        rows.join(bases, [*partition_keys, *bucket_keys])
        .withColumn("i", F.col("_base") + F.row_number().over(in_bucket) - 1)
        .drop("_base")
    )


def number_windows(
    windows: DataFrame,
    order_keys: tuple[str, ...],
    within_key: str,
    bucket_windows: int = NUMBERING_BUCKET_WINDOWS,
) -> DataFrame:
    """Number rows from 0 in ``(order_keys, within_key)`` order across the table.

    ``order_keys`` must end with the key that identifies a record; the
    buckets are ``(order_keys, within_key div bucket_windows)``.
    """
    bucket = F.floor(F.col(within_key) / F.lit(bucket_windows)).cast("long")
    w = windows.withColumn("_nb", bucket)
    return number_rows(w, (), (*order_keys, "_nb"), (within_key,)).drop("_nb")
