"""The data stages: record index -> subject splits -> segments -> window manifest.

Each ``build_*`` function returns a lazy DataFrame; each ``*_stage`` function
runs the stage's checks, writes its table through a :class:`StageStore` and
returns the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import encode_label, seconds_to_samples, strip_blank
from rhythmwin.operators.segments import (
    SEGMENT_COLUMNS,
    filter_labels,
    marker_labels,
    markers_to_segments,
    with_seconds,
)
from rhythmwin.operators.splits import (
    SPLIT_COLUMNS,
    filter_annotated,
    join_splits,
    join_subjects,
    orphan_records,
    subject_leakage,
    subject_split_map,
    unassigned_subjects,
)
from rhythmwin.operators.windows import majority_labels, number_windows, touched_windows
from rhythmwin.session import cut_lineage, join_small
from rhythmwin.settings import DatasetSettings, SplitSettings
from rhythmwin.sources.archive import Archive
from rhythmwin.sources.inventory import INDEX_COLUMNS, parse_headers, record_index, scan_subject_metadata
from rhythmwin.sources.params import check_params, write_params
from rhythmwin.sources.signals import known_lengths, signal_lengths
from rhythmwin.sources.stages import StageStore

log = logging.getLogger(__name__)

MANIFEST_COLUMNS = (
    "record", "subject_id", "split", "win_sec", "stride_sec", "fs", "start_sec", "end_sec",
    "start_sample", "label", "label_id", "chunk", "offset",
)


class PipelineCheckError(RuntimeError):
    """A data-quality rule of a stage failed."""


# ---------------------------------------------------------------- index


def build_index(archive: Archive) -> DataFrame:
    return record_index(archive.header_files, archive.record_files).select(*INDEX_COLUMNS)


def index_stage(archive: Archive, store: StageStore) -> DataFrame:
    index = build_index(archive)
    if index.isEmpty():  # checked first, so that an earlier table stays as it is
        raise PipelineCheckError("no header file directly in the raw folder")
    out = store.write("index", index)
    no_dat = out.where(~F.col("has_dat")).count()
    if no_dat:
        log.warning("%d indexed record(s) have no signal file", no_dat)
    return out


# ---------------------------------------------------------------- splits


def split_problems(index: DataFrame, meta: DataFrame, kept: DataFrame, mapping: DataFrame) -> DataFrame:
    """Offending rows of the three fatal split rules, tagged by rule.

    Columns: rule (orphan, unassigned, leak), name (record or subject).
    """
    orphans = orphan_records(index, meta).select(F.lit("orphan").alias("rule"), F.col("record").alias("name"))
    unassigned = unassigned_subjects(kept, mapping).select(
        F.lit("unassigned").alias("rule"), F.col("record").alias("name")
    )
    leaks = subject_leakage(join_splits(kept, mapping)).select(
        F.lit("leak").alias("rule"), F.col("subject_id").alias("name")
    )
    return orphans.unionByName(unassigned).unionByName(leaks)


def raise_split_problems(problems: DataFrame) -> None:
    """Fail on any offending row, naming the count and up to 20 examples per rule."""
    counts = {r["rule"]: r["n"] for r in problems.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return
    # Up to 20 example names per rule; the row_number limit is applied within
    # each partition before the shuffle, so no task gathers every name.
    first = Window.partitionBy("rule").orderBy("name")
    examples: dict[str, list[str]] = {}
    for r in (
        problems.select("rule", "name").distinct()
        .withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= 20)
        .orderBy("rule", "name").collect()
    ):
        examples.setdefault(r["rule"], []).append(r["name"])
    found = [{"rule": rule, "n": n, "names": examples.get(rule, [])} for rule, n in sorted(counts.items())]
    messages = {
        "orphan": "indexed record(s) have no subject",
        "unassigned": "record(s) got no split",
        "leak": "subject(s) are in more than one split",
    }
    if found:
        raise PipelineCheckError(
            "; ".join(f"{r['n']} {messages[r['rule']]}, e.g. {', '.join(r['names'])}" for r in found)
        )


def build_splits(
    index: DataFrame,
    subject_meta: DataFrame,
    settings: SplitSettings = SplitSettings(),
    split_map: DataFrame | None = None,
    check: bool = True,
) -> DataFrame:
    """Records with their subject and split.

    With ``check`` the fatal rules run first, in one job over per-record
    rows: orphan records (before the annotated filter), records without a
    split and subjects in two splits.  ``split_map`` accepts an existing
    subject -> split table.
    """
    settings.check()
    meta = scan_subject_metadata(subject_meta)
    kept = filter_annotated(join_subjects(index, meta), settings.only_annotated)
    mapping = split_map if split_map is not None else subject_split_map(kept, settings)
    if check:
        raise_split_problems(split_problems(index, meta, kept, mapping))
    return join_splits(kept, mapping).select(*SPLIT_COLUMNS)


def splits_stage(
    store: StageStore, subject_meta: DataFrame, settings: SplitSettings = SplitSettings(),
    index: DataFrame | None = None,
) -> DataFrame:
    source = index if index is not None else store.read("index")
    return store.write("splits", build_splits(source, subject_meta, settings))


# ---------------------------------------------------------------- segments


def build_segments(splits: DataFrame, annotations: DataFrame) -> DataFrame:
    """Segments of every record of ``splits``, once.

    A record that several metadata rows name has as many split rows; the one
    with the last subject in text order gives its subject and split.
    """
    last = F.max(F.struct("subject_id", "split", "fs", "sig_len")).alias("row")
    context = splits.groupBy("record").agg(last).select("record", "row.*")
    segs = markers_to_segments(marker_labels(annotations, dedupe=False, strip=strip_blank), context)
    return with_seconds(segs).select(*SEGMENT_COLUMNS)


def segments_stage(store: StageStore, annotations: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    source = splits if splits is not None else store.read("splits")
    return store.write("segments", build_segments(source, annotations))


# ---------------------------------------------------------------- manifest

WINDOW_KEYS = ("subject_id", "split", "fs")


def majority_windows(
    segments: DataFrame, settings: DatasetSettings = DatasetSettings(), keep_classes: bool = True
) -> DataFrame:
    """Grid windows over the whole record that pass the majority rule.

    Output: subject_id, split, fs, record, k, win_len, label, covered, frac,
    start_sec, end_sec, start_sample, end_sample.
    """
    settings.check()
    segs = filter_labels(segments, keep=settings.classes) if keep_classes else segments
    segs = segs.where((F.col("fs") > 0) & (F.col("sig_len") > 0))
    touched = touched_windows(
        segs, F.col("sig_len") / F.col("fs"), settings.win_sec, settings.stride_sec, WINDOW_KEYS
    )
    start_sec = F.col("k") * F.lit(settings.stride_sec)
    end_sec = start_sec + F.lit(settings.win_sec)
    return (
        majority_labels(touched, WINDOW_KEYS)
        .where(F.col("frac") >= F.lit(settings.majority_thr))
        .withColumns({"start_sec": start_sec, "end_sec": end_sec})
        .withColumns(
            {
                "start_sample": seconds_to_samples("start_sec", "fs"),
                "end_sample": seconds_to_samples("end_sec", "fs"),
            }
        )
    )


def record_signal_lengths(archive: Archive) -> DataFrame:
    """record, nbytes, have: decoded samples per channel each record's signal
    bytes hold, null where the header names a format that has no decoder."""
    return signal_lengths(archive.dat_blocks, parse_headers(archive.header_files))


def build_manifest(
    segments: DataFrame,
    lengths: DataFrame,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """The window manifest: kept windows that the signal covers, numbered into chunks."""
    kept = join_small(majority_windows(segments, settings), known_lengths(lengths), "record")
    kept = kept.where(F.col("end_sample") <= F.col("have"))
    # Numbering counts the kept windows per bucket and then numbers them, so
    # it reads them twice; they are materialised once in the shared folder so
    # the signal-length scan and the window labelling run a single time.
    kept = cut_lineage(kept)
    numbered = number_windows(kept, ("split", "subject_id", "record"), "k")
    size = F.lit(settings.chunk_size)
    return numbered.select(
        "record", "subject_id", "split",
        F.lit(float(settings.win_sec)).alias("win_sec"),
        F.lit(float(settings.stride_sec)).alias("stride_sec"),
        "fs", "start_sec", "end_sec", "start_sample", "label",
        encode_label("label", settings.classes).alias("label_id"),
        F.format_string("chunk_%05d", (F.floor(F.col("i") / size) + 1).cast("long")).alias("chunk"),
        F.pmod(F.col("i"), size).cast("long").alias("offset"),
    )


def windows_past_signal(
    segments: DataFrame, lengths: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Majority-kept windows that the record's signal does not cover."""
    kept = majority_windows(segments, settings)
    joined = join_small(kept, lengths.select("record", "nbytes", "have"), "record", "left")
    return joined.where(F.col("have").isNull() | (F.col("end_sample") > F.col("have"))).select(
        "record", "start_sample",
        F.when(F.col("nbytes").isNull(), F.lit("no_signal")).otherwise(F.lit("short_signal")).alias("reason"),
        F.coalesce(F.col("have"), F.lit(0)).cast("long").alias("have"),
    )


def manifest_stage(
    store: StageStore, archive: Archive, settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False, segments: DataFrame | None = None, lengths: DataFrame | None = None,
) -> DataFrame:
    """Write the manifest and its window parameters; refuse other parameters
    over an existing manifest unless ``overwrite``."""
    check_params(store.spark, store.path("manifest_params"), settings.as_record(), overwrite)
    source = segments if segments is not None else store.read("segments")
    manifest = build_manifest(source, lengths if lengths is not None else record_signal_lengths(archive), settings)
    out = store.write("manifest", manifest)
    write_params(store.spark, store.path("manifest_params"), settings.as_record())
    return out
