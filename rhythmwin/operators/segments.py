"""Rhythm-change markers -> labelled, non-overlapping sample intervals.

A marker runs from its sample to the next marker's sample (the last one to
the end of the record).  Rows whose end is not after their start are dropped,
so of two markers on one sample the later in file order wins, and exact copies
of a marker vanish the same way.

The "next marker" is a ``lead`` over the markers of one record.  A window
partitioned by record alone would send a very long recording to a single task,
so markers are ordered inside sample-range buckets instead, and the first
marker of the next non-empty bucket is handed to the previous bucket as a
sentinel row.  Only the per-bucket first markers (a few rows per bucket) are
ordered per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import marker_label, samples_to_seconds, strip_unicode_space
from rhythmwin.session import join_small
from rhythmwin.settings import REPORT_DROP_LABELS

# Samples per ordering bucket (about 5.8 hours at 200 Hz).
MARKER_BUCKET_SAMPLES = 1 << 22

SEGMENT_COLUMNS = (
    "record", "subject_id", "split", "fs", "sig_len", "start_sample", "end_sample",
    "start_sec", "end_sec", "duration_sec", "label",
)


def marker_labels(
    annotations: DataFrame, dedupe: bool = True, strip: Callable[[Column], Column] = strip_unicode_space
) -> DataFrame:
    """Rows of ``annotations`` that are rhythm-change markers, with their label.

    Columns: record, ann_idx, sample, label.  Copies of one (record, ann_idx)
    count once when ``dedupe`` is set.  ``strip`` removes the white space around
    a note.
    """
    m = annotations.select(
        "record", "ann_idx", "sample", marker_label("aux_note", strip).alias("label")
    ).where(F.col("label").isNotNull())
    return m.dropDuplicates(["record", "ann_idx"]) if dedupe else m


def markers_to_segments(
    markers: DataFrame,
    records: DataFrame,
    bucket_samples: int = MARKER_BUCKET_SAMPLES,
) -> DataFrame:
    """Pair each marker with the next one of its record.

    ``markers``: record, ann_idx, sample, label.  ``records``: one row per
    record with at least ``record`` and ``sig_len`` (extra columns are carried
    to the output).  Markers of records missing from ``records`` are dropped.
    Output: the ``records`` columns plus start_sample, end_sample, label.
    """
    bucket = F.floor(F.col("sample") / F.lit(bucket_samples)).cast("long")
    wanted = records.select("record").distinct()
    m = join_small(
        markers.select("record", "ann_idx", "sample", "label", bucket.alias("bucket")),
        wanted, "record", "left_semi",
    )

    # First marker sample of every non-empty bucket, handed to the previous
    # non-empty bucket of the same record.
    firsts = m.groupBy("record", "bucket").agg(F.min("sample").alias("sample"))
    prev = Window.partitionBy("record").orderBy("bucket")
    sentinels = (
        firsts.withColumn("bucket", F.lag("bucket").over(prev))
        .where(F.col("bucket").isNotNull())
        .select(
            "record",
            F.lit(None).cast("long").alias("ann_idx"),
            "sample",
            F.lit(None).cast("string").alias("label"),
            "bucket",
            F.lit(True).alias("sentinel"),
        )
    )
    rows = m.withColumn("sentinel", F.lit(False)).unionByName(sentinels)
    order = Window.partitionBy("record", "bucket").orderBy("sample", F.col("ann_idx").asc_nulls_last())
    paired = (
        rows.withColumn("next_sample", F.lead("sample").over(order))
        .where(~F.col("sentinel"))
        .select("record", "sample", "label", "next_sample")
    )
    return (
        join_small(paired, records, "record")
        .select(
            *[F.col(c) for c in records.columns],
            F.col("sample").alias("start_sample"),
            F.coalesce("next_sample", "sig_len").alias("end_sample"),
            "label",
        )
        .where(F.col("end_sample") > F.col("start_sample"))
    )


def with_seconds(segments: DataFrame) -> DataFrame:
    """Add start_sec, end_sec and duration_sec (null unless fs is positive)."""
    return segments.withColumns(
        {
            "start_sec": samples_to_seconds("start_sample", "fs"),
            "end_sec": samples_to_seconds("end_sample", "fs"),
            "duration_sec": samples_to_seconds(F.col("end_sample") - F.col("start_sample"), "fs"),
        }
    )


def filter_labels(
    segments: DataFrame,
    keep: Iterable[str] | None = None,
    drop: Iterable[str] | None = None,
) -> DataFrame:
    """Keep-list or drop-list on segments.  Applied after pairing, so a removed
    segment leaves a gap and its neighbours do not grow."""
    out = segments
    if keep is not None:
        out = out.where(F.col("label").isin(list(keep)))
    if drop is not None:
        out = out.where(~F.col("label").isin(list(drop)))
    return out


def scheme_label(label, scheme: str):
    """Label under a scheme, or null when the scheme drops it.

    N, AFIB, AFL and AT always pass.  ``svt``: NOD and PAT become SVT;
    ``other``: any other label becomes OTHER; ``6``: NOD and PAT pass.
    """
    lab = F.col(label) if isinstance(label, str) else label
    core = lab.isin("N", "AFIB", "AFL", "AT")
    svt_like = lab.isin("NOD", "PAT")
    if scheme == "svt":
        return F.when(core, lab).when(svt_like, F.lit("SVT"))
    if scheme == "other":
        return F.when(core, lab).when(lab.isNotNull(), F.lit("OTHER"))
    if scheme == "6":
        return F.when(core | svt_like, lab)
    raise ValueError(f"unknown label scheme {scheme!r} (expected svt, other or 6)")


def remap_labels(
    segments: DataFrame,
    schemes: Iterable[str],
    drop: Iterable[str] = REPORT_DROP_LABELS,
) -> DataFrame:
    """Apply each scheme to the segments after the drop-list; one scan serves all.

    Adds a ``scheme`` column and replaces ``label``; dropped segments vanish.
    """
    schemes = list(schemes)
    for s in schemes:
        scheme_label("label", s)  # validate names before building the plan
    base = filter_labels(segments, drop=drop)
    exploded = base.withColumn("scheme", F.explode(F.array(*[F.lit(s) for s in schemes])))
    mapped = F.lit(None).cast("string")
    for s in reversed(schemes):
        mapped = F.when(F.col("scheme") == s, scheme_label("label", s)).otherwise(mapped)
    return exploded.withColumn("label", mapped).where(F.col("label").isNotNull())
