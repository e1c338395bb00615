"""Reports built on the stage tables and on training-run outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import seconds_to_samples
from rhythmwin.operators import evaluation as E
from rhythmwin.operators import runlogs as R
from rhythmwin.operators.intervals import merge_touching
from rhythmwin.operators.segments import filter_labels, remap_labels
from rhythmwin.operators.timeline import last_scored_epoch, majority_timeline
from rhythmwin.operators.splits import split_sizes
from rhythmwin.operators.windows import last_window_index, majority_labels, touched_windows
from rhythmwin.session import join_small
from rhythmwin.settings import LABEL_SCHEMES, DatasetSettings, SplitSettings
from rhythmwin.sources.inventory import listed_records
from rhythmwin.sources.signals import known_lengths

# File kinds of a record and whether each is required.
RECORD_FILES = (("hea", True), ("dat", True), ("atr", False), ("qrs", False))


# ---------------------------------------------------------------- archive


def missing_archive_files(record_lines: DataFrame, record_files: DataFrame) -> DataFrame:
    """One row per listed record and file kind that is absent or empty."""
    kinds = F.array(*[F.struct(F.lit(e).alias("ext"), F.lit(r).alias("required")) for e, r in RECORD_FILES])
    wanted = listed_records(record_lines).select("record", F.inline(kinds))
    present = record_files.where(F.col("size_bytes") > 0).select(
        F.regexp_extract("path", r"^raw/([^/]+)\.([^./]+)$", 1).alias("record"),
        F.regexp_extract("path", r"^raw/([^/]+)\.([^./]+)$", 2).alias("ext"),
    )
    return wanted.join(present, ["record", "ext"], "left_anti").select("record", "ext", "required")


def assert_archive_complete(missing: DataFrame) -> None:
    """Raise when a required file is missing, with the number of records and the first 50 names."""
    bad = missing.where("required").select("record").distinct()
    names = [r["record"] for r in bad.orderBy("record").limit(50).collect()]
    if names:
        raise RuntimeError(f"required files missing for {bad.count()} record(s): {', '.join(names)}")


# ---------------------------------------------------------------- index and splits


def annotation_summary(index: DataFrame) -> DataFrame:
    return index.groupBy(F.col("has_atr").cast("int").alias("annotated")).agg(
        F.count(F.lit(1)).alias("records")
    )


def signal_formats(index: DataFrame) -> DataFrame:
    return index.groupBy("fs", "n_sig").agg(F.count(F.lit(1)).alias("records"))


def split_summary(splits: DataFrame) -> DataFrame:
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("subject_id").alias("subjects")
    )


def subject_split_sizes(splits: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    n = splits.agg(F.count_distinct("subject_id").alias("subjects"))
    train, val, test = split_sizes("subjects", settings)
    return n.select(
        F.col("subjects").cast("long").alias("subjects"),
        train.alias("train"), val.alias("val"), test.alias("test"),
    )


# ---------------------------------------------------------------- segments


def top_labels(segments: DataFrame, n: int = 50) -> DataFrame:
    return (
        segments.groupBy("label")
        .agg(F.count(F.lit(1)).alias("segments"))
        .orderBy(F.desc("segments"), F.asc("label"))
        .limit(n)
    )


def segment_time_by_label(segments: DataFrame) -> DataFrame:
    return segments.groupingSets(
        [["split", "label"], ["label"]], "split", "label"
    ).agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum("duration_sec") / 3600.0).alias("hours"),
    )


def window_majority_labels(segments: DataFrame, settings: DatasetSettings = DatasetSettings()) -> DataFrame:
    """Best label and its share for every window any segment covers (all labels)."""
    segs = segments.where((F.col("fs") > 0) & (F.col("sig_len") > 0))
    touched = touched_windows(
        segs, F.col("sig_len") / F.col("fs"), settings.win_sec, settings.stride_sec, ("subject_id", "split")
    )
    return majority_labels(touched, ("subject_id", "split")).select(
        "record", (F.col("k") * F.lit(settings.stride_sec)).alias("start_sec"), "label", "frac"
    )


def _scheme_windows(
    segments: DataFrame, schemes: Sequence[str], settings: DatasetSettings
) -> tuple[DataFrame, DataFrame]:
    """Windows of the count report and the per-record extents, per scheme.

    The grid of a record ends at the end of its last surviving segment.
    Returns (majority windows with frac, extents).
    """
    keys = ("scheme", "subject_id", "split")
    mapped = remap_labels(segments.where(F.col("fs") > 0), schemes)
    extents = mapped.groupBy(*keys, "record").agg(
        (F.max("end_sample") / F.first("fs")).alias("extent_sec")
    )
    with_extent = join_small(mapped, extents, [*keys, "record"])
    touched = touched_windows(with_extent, F.col("extent_sec"), settings.win_sec, settings.stride_sec, keys)
    return majority_labels(touched, keys), extents


def window_count_report(
    segments: DataFrame, settings: DatasetSettings = DatasetSettings(), schemes: Sequence[str] = LABEL_SCHEMES
) -> DataFrame:
    win, _ = _scheme_windows(segments, schemes, settings)
    kept = win.where(F.col("frac") >= F.lit(settings.majority_thr))
    return kept.groupingSets(
        [["scheme", "split", "label"], ["scheme", "label"]], "scheme", "split", "label"
    ).agg(F.count(F.lit(1)).alias("windows"))


def window_yield_by_record(
    segments: DataFrame, scheme: str = "svt", settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    win, extents = _scheme_windows(segments, [scheme], settings)
    kept = (
        win.where(F.col("frac") >= F.lit(settings.majority_thr))
        .groupBy("subject_id", "split", "record")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    k_max = last_window_index("extent_sec", settings.win_sec, settings.stride_sec)
    per_record = (
        extents.select("subject_id", "split", "record", F.greatest(k_max + 1, F.lit(0)).alias("windows"))
        .join(kept, ["subject_id", "split", "record"], "left")
        .select("record", "windows", F.coalesce("kept", F.lit(0)).alias("kept"))
    )
    total = per_record.agg(  # a row even when no record has a segment left
        F.lit(None).cast("string").alias("record"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("windows", "kept")],
    )
    return per_record.union(total).withColumn("skipped", F.col("windows") - F.col("kept"))


def af_burden_by_subject(segments: DataFrame, label: str = "AFIB") -> DataFrame:
    """Share of every subject's labelled time in one rhythm, its episodes and the longest one.

    An episode is a chain of segments with the label, each starting where the one
    before ends, so a repeated marker inside it changes nothing.
    """
    segs = segments.where(F.col("fs") > 0)
    own = F.coalesce(F.sum(F.when(F.col("label") == label, F.col("duration_sec"))), F.lit(0.0))
    totals = segs.groupBy("subject_id").agg(
        F.count_distinct("record").alias("records"), F.sum("duration_sec").alias("labelled_sec"), own.alias("af_sec")
    )
    episodes = merge_touching(segs.where(F.col("label") == label), ("subject_id", "record", "fs"), "label")
    length = (F.col("end_sample") - F.col("start_sample")) / F.col("fs")
    longest = episodes.groupBy("subject_id").agg(F.count(F.lit(1)).alias("episodes"), F.max(length).alias("longest_sec"))
    return totals.join(longest, "subject_id", "left").select(
        "subject_id", "records", "labelled_sec", "af_sec",
        (F.col("af_sec") / F.col("labelled_sec")).alias("burden"),
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
        F.coalesce("longest_sec", F.lit(0.0)).alias("longest_sec"),
    )


# Window lengths and strides in seconds to choose from; None: windows side by side.
WINDOW_CHOICES = ((10.0, 5.0), (10.0, None), (30.0, 5.0), (30.0, 10.0), (30.0, None))


def compare_window_settings(
    segments: DataFrame, lengths: DataFrame,
    choices: Sequence[tuple[float, float | None]] = WINDOW_CHOICES, settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Windows per class that a dataset would have under each choice of window length and stride.

    The segments are read once for all choices; every other rule is that of the
    manifest.  One row per choice and class, also without windows.
    """
    spark = segments.sparkSession
    choices = sorted({(float(win), float(win if stride is None else stride)) for win, stride in choices})
    grids = F.array(*[F.struct(F.lit(win).alias("win_sec"), F.lit(stride).alias("stride_sec")) for win, stride in choices])
    grid = ("win_sec", "stride_sec")
    segs = filter_labels(segments, keep=settings.classes).where((F.col("fs") > 0) & (F.col("sig_len") > 0))
    segs = segs.select("record", "fs", "sig_len", "start_sample", "end_sample", "label", F.inline(grids))
    touched = touched_windows(segs, F.col("sig_len") / F.col("fs"), F.col("win_sec"), F.col("stride_sec"), (*grid, "fs"))
    end = seconds_to_samples(F.col("k") * F.col("stride_sec") + F.col("win_sec"), "fs")
    kept = majority_labels(touched, (*grid, "fs")).where(F.col("frac") >= F.lit(settings.majority_thr))
    kept = join_small(kept, known_lengths(lengths), "record").where(end <= F.col("have"))
    per_record = kept.groupBy(*grid, "label", "record").agg(F.count(F.lit(1)).alias("n"))
    counts = per_record.groupBy(*grid, "label").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("records"))
    rows = [(win, stride, label) for win, stride in choices for label in settings.classes]
    every = spark.createDataFrame(rows, "win_sec double, stride_sec double, label string")
    total = F.sum("windows").over(Window.partitionBy(*grid))
    return (
        every.join(counts, [*grid, "label"], "left")
        .withColumn("windows", F.coalesce("n", F.lit(0)).cast("long"))
        .select(
            *grid, "label", "windows", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.when(total > 0, F.col("windows") / total).otherwise(0.0).alias("share"),
        )
    )


# ---------------------------------------------------------------- manifest


def class_counts(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("split", "label", "label_id").agg(F.count(F.lit(1)).alias("windows"))


def class_weights(manifest: DataFrame, split: str = "train", classes: Sequence[str] = DatasetSettings().classes) -> DataFrame:
    """w = 1 / max(n, 1) per class, scaled so the K weights sum to K; aligned on label_id."""
    spark = manifest.sparkSession
    k = len(classes)
    cls = spark.createDataFrame(list(enumerate(classes)), "label_id long, label string")
    counts = manifest.where(F.col("split") == split).groupBy("label_id").agg(F.count(F.lit(1)).alias("n"))
    raw = cls.join(counts, "label_id", "left").select(
        "label_id", "label", F.coalesce("n", F.lit(0)).cast("long").alias("windows"),
    ).withColumn("raw", 1.0 / F.greatest(F.col("windows"), F.lit(1)))
    total = F.sum("raw").over(Window.partitionBy())
    return raw.select(
        "label_id", "label", "windows", (F.col("raw") * F.lit(k) / total).cast("float").alias("weight")
    )


def class_balance_by_subject(manifest: DataFrame) -> DataFrame:
    per = manifest.groupBy("subject_id", "label").agg(F.count(F.lit(1)).alias("windows"))
    return per.withColumn("share", F.col("windows") / F.sum("windows").over(Window.partitionBy("label")))


def record_audit(
    index: DataFrame, splits: DataFrame, segments: DataFrame, manifest: DataFrame, missing: DataFrame
) -> DataFrame:
    in_splits = splits.select("record").distinct().withColumn("in_splits", F.lit(True))
    segs = segments.groupBy("record").agg(F.count(F.lit(1)).alias("segments"))
    wins = manifest.groupBy("record").agg(F.count(F.lit(1)).alias("kept_windows"))
    sig = missing.groupBy("record").agg(
        F.max("samples").alias("signal_samples"),
        (F.sum("missing") / F.sum("samples")).alias("missing_share"),
    )
    return (
        index.select("record", "has_dat", "has_atr", "duration_sec")
        .join(in_splits, "record", "left")
        .join(segs, "record", "left")
        .join(wins, "record", "left")
        .join(sig, "record", "left")
        .select(
            "record", "has_dat", "has_atr", "duration_sec",
            F.coalesce("in_splits", F.lit(False)).alias("in_splits"),
            F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
            F.coalesce("kept_windows", F.lit(0)).cast("long").alias("kept_windows"),
            F.col("signal_samples").cast("long").alias("signal_samples"),
            "missing_share",
        )
    )


# ---------------------------------------------------------------- training runs


def confusion_text(confusion: DataFrame) -> DataFrame:
    """run_id and one line of text per epoch, split and true class: the counts by predicted class."""
    keys = ("run_id", "epoch", "split", "label_id")
    rows = confusion.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pred_id", "n"))).alias("cells"))
    counts = F.transform("cells", lambda c: c["n"].cast("string"))
    return rows.repartition("run_id").sortWithinPartitions(*keys).select(
        "run_id", F.concat_ws(" ", "epoch", "split", "label_id", F.lit(":"), F.concat_ws(" ", counts)).alias("value")
    )


def write_run_reports(confusion: DataFrame, runs: DataFrame, folder: str) -> None:
    """Per run, class metrics as JSON in ``reports/`` and the confusion matrix as text in ``confusion/``."""
    report = E.classification_report(E.class_metrics(confusion), runs)
    report.repartition("run_id").write.mode("overwrite").partitionBy("run_id").json(folder + "/reports")
    confusion_text(confusion).write.mode("overwrite").partitionBy("run_id").text(folder + "/confusion")


def evaluate_training_runs(predictions: DataFrame, train_runs: DataFrame, folder: str) -> DataFrame:
    """Summary metrics per run, epoch and split; the reports of each run go to ``folder``.

    Predictions are read once: everything else comes from the stored confusion counts.
    """
    runs = E.run_classes(train_runs)
    E.confusion_matrix(E.valid_scored(predictions, runs)).write.mode("overwrite").parquet(folder + "/counts")
    confusion = predictions.sparkSession.read.parquet(folder + "/counts")
    write_run_reports(confusion, runs, folder)
    summary = E.summary_metrics(E.class_metrics(confusion))
    best = E.best_epochs(summary).select("run_id", F.col("best_epoch"))
    return summary.join(best, "run_id", "left").select(
        "run_id", "epoch", "split", "rows", "accuracy", "macro_f1", "weighted_f1",
        F.coalesce(F.col("epoch") == F.col("best_epoch"), F.lit(False)).alias("best"),
    )


def partial_evaluation(predictions: DataFrame, train_runs: DataFrame, max_batches: int = 40) -> DataFrame:
    """Metrics on the first max_batches * batch_size val rows (0 = all) per run and epoch."""
    runs = E.run_classes(train_runs).join(train_runs.select("run_id", "batch_size"), "run_id")
    scored = E.valid_scored(predictions.where(F.col("split") == "val"), runs)
    cap = F.lit(max_batches) * F.col("batch_size")
    prefix = E.prefix_rows(scored, cap)
    keys = ("run_id", "epoch")
    metrics = E.class_metrics(E.confusion_matrix(prefix, keys), keys)
    return E.summary_metrics(metrics, keys).select("run_id", "epoch", "rows", "accuracy", "macro_f1")


def run_comparison(predictions: DataFrame, train_runs: DataFrame) -> DataFrame:
    summary = E.evaluate(predictions, train_runs)
    best = E.best_epochs(summary)
    runs = E.run_classes(train_runs)
    test = E.valid_scored(predictions.where(F.col("split") == "test"), runs)
    keys = ("run_id",)
    test_summary = E.summary_metrics(E.class_metrics(E.confusion_matrix(test, keys), keys), keys).select(
        "run_id", F.col("accuracy").alias("test_accuracy"), F.col("macro_f1").alias("test_macro_f1")
    )
    return (
        R.run_names(train_runs)
        .join(best, "run_id", "left")
        .join(test_summary, "run_id", "left")
        .select("run_id", "run_name", "best_epoch", "val_f1", "test_accuracy", "test_macro_f1")
    )


def epoch_log(step_log: DataFrame, predictions: DataFrame, train_runs: DataFrame) -> DataFrame:
    steps = R.latest_steps(step_log)
    timing = R.epoch_timing(steps)
    loss = R.epoch_loss(steps).withColumnRenamed("train_loss", "train_loss_epoch")
    rate = R.step_intervals(steps, train_runs).groupBy("run_id", "epoch").agg(
        F.avg("samples_per_sec").alias("samples_per_sec_epoch")
    )
    val = (
        E.evaluate(predictions.where(F.col("split") == "val"), train_runs)
        .select("run_id", "epoch", F.col("macro_f1").alias("val_f1_macro"), F.col("accuracy").alias("val_acc"))
    )
    return (
        timing.join(loss, ["run_id", "epoch"])
        .join(val, ["run_id", "epoch"], "left")
        .join(rate, ["run_id", "epoch"], "left")
        .select("run_id", "epoch", "epoch_duration_s", "train_loss_epoch", "val_f1_macro", "val_acc", "samples_per_sec_epoch")
    )


def predicted_rhythm_timeline(predictions: DataFrame, train_runs: DataFrame, index: DataFrame) -> DataFrame:
    """From when to when each run sees which rhythm in a recording.

    Uses the test windows of each run's last scored epoch; windows without an
    indexed record with a positive rate are left out.
    """
    runs = E.run_classes(train_runs)
    scored = last_scored_epoch(E.valid_scored(predictions, runs))
    rates = index.where(F.col("fs") > 0).select("record", "fs")
    windows = join_small(join_small(scored.drop("classes"), rates, "record"), train_runs.select("run_id", "win_sec"), "run_id").select(
        "run_id", "record", "fs", "start_sample", "pred_id",
        (F.col("start_sample") + seconds_to_samples("win_sec", "fs")).alias("end_sample"),
    )
    most = runs.agg(F.max("k")).first()[0] or 1
    found = majority_timeline(windows, ("run_id", "record", "fs"), most)
    return join_small(found, runs.select("run_id", "classes"), "run_id").select(
        "run_id", "record", "start_sample", "end_sample", F.col("pred_id").alias("label_id"),
        F.get("classes", F.col("pred_id").cast("int")).alias("label"),
        ((F.col("end_sample") - F.col("start_sample")) / F.col("fs")).alias("duration_sec"),
    )
