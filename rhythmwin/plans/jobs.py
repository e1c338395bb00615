"""Runnable jobs: each takes a SparkSession and the archive folder.

A job reads the raw tables below ``root``, runs one stage or report and
returns its result as a DataFrame.  Jobs that persist a table write it below
the session's shared folder (``spark.checkpoint.dir``), in a workspace named
after the archive, and return the table read back.  Stage tables carry a
stamp of their settings and of the raw files they were built from; reports
read a stage table whose stamp is current instead of rebuilding it.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmwin.operators import batches as B
from rhythmwin.operators import beats as BT
from rhythmwin.operators import channel_stats as CS
from rhythmwin.operators import datasets as DS
from rhythmwin.operators import evaluation as E
from rhythmwin.operators import resample as RS
from rhythmwin.operators import runlogs as R
from rhythmwin.operators import segments as S
from rhythmwin.operators import splits as SP
from rhythmwin.operators import windows as W
from rhythmwin.plans import datasets as D
from rhythmwin.plans import pipeline as P
from rhythmwin.plans import reports as RP
from rhythmwin.plans import training as TR
from rhythmwin.session import WINDOW_COMPRESSION, join_small, shared_dir
from rhythmwin.settings import DatasetSettings, SplitSettings, TrainSettings
from rhythmwin.sources import inventory as INV
from rhythmwin.sources import signals as SIG
from rhythmwin.sources import tensors as TEN
from rhythmwin.sources.archive import Archive
from rhythmwin.sources.params import read_params, write_params
from rhythmwin.sources.stages import StageStore


def workspace(spark: SparkSession, root: str) -> str:
    """Output folder of one archive below the shared folder."""
    slug = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/rhythmwin/{slug}"


def stage_store(spark: SparkSession, root: str) -> StageStore:
    return StageStore(spark, workspace(spark, root) + "/stages")


# ---------------------------------------------------------------- stage tables

# Raw tables each stage table is derived from.
STAGE_INPUTS = {
    "index": ("header_files", "record_files"),
    "splits": ("header_files", "record_files", "subject_meta"),
    "segments": ("annotations", "header_files", "record_files", "subject_meta"),
    "manifest": ("annotations", "dat_blocks", "header_files", "record_files", "subject_meta"),
    "signal_lengths": ("dat_blocks", "header_files"),
    "missing_samples": ("dat_blocks", "header_files"),
}


# Version of the stage rules; raised whenever a stage's output for the same
# input changes, so tables written under earlier rules are rebuilt.
STAGE_RULES_VERSION = 4


def _stage_stamp(spark: SparkSession, root: str, table: str, settings: dict) -> dict:
    """Settings of a stage table, the rules version and the fingerprint of the
    raw files it reads."""
    return {
        "fingerprint": Archive(spark, root).fingerprint(STAGE_INPUTS[table]),
        "rules": STAGE_RULES_VERSION,
        **settings,
    }


def _write_stage(spark: SparkSession, root: str, table: str, settings: dict, build) -> DataFrame:
    """Run ``build`` (which writes the stage table) and stamp the table.

    The stamp is taken before the build, so input that changes while the
    stage runs makes the table stale rather than wrongly current.
    """
    stamp = _stage_stamp(spark, root, table, settings)
    out = build()
    write_params(spark, stage_store(spark, root).path(table + "_source"), stamp)
    return out


def _current_stage(spark: SparkSession, root: str, table: str, settings: dict, build) -> DataFrame:
    """The stored stage table when it was built from the current raw files with
    these settings; otherwise the stage runs first.

    Reports read stage tables this way, so the raw annotations and signal
    bytes are scanned once per change of the archive, not once per report.
    """
    store = stage_store(spark, root)
    stamp = _stage_stamp(spark, root, table, settings)
    if store.exists(table) and read_params(spark, store.path(table + "_source")) == stamp:
        return store.read(table)
    return _write_stage(spark, root, table, settings, build)


def _settings(obj) -> dict:
    return json.loads(json.dumps(dataclasses.asdict(obj)))


def index_of(spark: SparkSession, root: str) -> DataFrame:
    return _current_stage(spark, root, "index", {}, lambda: build_record_index(spark, root))


def splits_of(spark: SparkSession, root: str) -> DataFrame:
    return _current_stage(
        spark, root, "splits", _settings(SplitSettings()), lambda: build_subject_splits(spark, root)
    )


def segments_of(spark: SparkSession, root: str) -> DataFrame:
    return _current_stage(spark, root, "segments", {}, lambda: build_segments(spark, root))


def manifest_of(spark: SparkSession, root: str, settings: DatasetSettings = DatasetSettings()) -> DataFrame:
    if settings == DatasetSettings():
        return _current_stage(
            spark, root, "manifest", _settings(settings), lambda: build_window_manifest(spark, root)
        )
    return P.build_manifest(segments_of(spark, root), signal_lengths_of(spark, root), settings)


def signal_lengths_of(spark: SparkSession, root: str) -> DataFrame:
    """Length of every record's signal; the signal bytes are read once per change of the archive."""
    a, store = Archive(spark, root), stage_store(spark, root)
    return _current_stage(
        spark, root, "signal_lengths", {}, lambda: store.write("signal_lengths", P.record_signal_lengths(a))
    )


def missing_samples_of(spark: SparkSession, root: str) -> DataFrame:
    """Missing samples per record and channel, decoded once per change of the archive."""
    store = stage_store(spark, root)
    return _current_stage(
        spark, root, "missing_samples", {}, lambda: store.write("missing_samples", missing_sample_share(spark, root))
    )


def stage_input(spark: SparkSession, root: str, table: str, build_missing: bool) -> DataFrame:
    """An earlier stage's table: built when absent or stale, or else read as it is,
    which fails with the name of the stage to run first."""
    build = {"index": index_of, "splits": splits_of, "segments": segments_of}[table]
    return build(spark, root) if build_missing else stage_store(spark, root).read(table)


# ---------------------------------------------------------------- stages


def build_record_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the record index of the archive and return it."""
    return _write_stage(
        spark, root, "index", {}, lambda: P.index_stage(Archive(spark, root), stage_store(spark, root))
    )


def build_subject_splits(spark: SparkSession, root: str, build_missing: bool = True) -> DataFrame:
    """Check the split rules, write the subject split table and return it."""
    a = Archive(spark, root)
    source = stage_input(spark, root, "index", build_missing)
    return _write_stage(
        spark, root, "splits", _settings(SplitSettings()),
        lambda: P.splits_stage(stage_store(spark, root), a.subject_meta, index=source),
    )


def build_segments(spark: SparkSession, root: str, build_missing: bool = True) -> DataFrame:
    """Write the segments table and return it."""
    a = Archive(spark, root)
    source = stage_input(spark, root, "splits", build_missing)
    return _write_stage(
        spark, root, "segments", {},
        lambda: P.segments_stage(stage_store(spark, root), a.annotations, splits=source),
    )


def build_window_manifest(
    spark: SparkSession, root: str, settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False, build_missing: bool = True,
) -> DataFrame:
    """Write the window manifest with its parameters and return it.

    A stored manifest of other parameters is replaced only with ``overwrite``.
    """
    a = Archive(spark, root)
    source = stage_input(spark, root, "segments", build_missing)
    return _write_stage(
        spark, root, "manifest", _settings(settings),
        lambda: P.manifest_stage(
            stage_store(spark, root), a, settings, overwrite, source, signal_lengths_of(spark, root)
        ),
    )


def run_data_stages(spark: SparkSession, root: str) -> DataFrame:
    """Run all four data stages in order, each on the table that the one before
    wrote, and report each table's row count."""
    counts = [
        ("index", "index", build_record_index(spark, root).count()),
        ("splits", "splits", build_subject_splits(spark, root, build_missing=False).count()),
        ("segments", "segments", build_segments(spark, root, build_missing=False).count()),
        ("manifest", "manifest", build_window_manifest(spark, root, build_missing=False).count()),
    ]
    return spark.createDataFrame(counts, "stage string, table_name string, rows bigint")


# Sort order of the ordered copies of the stage tables.
TABLE_ORDERS = {
    "index": ("record",),
    "splits": ("split", "subject_id", "record"),
    "segments": ("split", "subject_id", "record", "start_sample"),
    "manifest": ("split", "subject_id", "record", "start_sample"),
}


def write_ordered_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the stage tables sorted over all their files, below ``ordered/`` in the workspace.

    Readers get ordered rows file by file, and a look-up by record or subject
    opens the few files whose key range holds it.  Returns a row for each file.
    """
    store = StageStore(spark, workspace(spark, root) + "/ordered")
    tables = {"index": index_of, "splits": splits_of, "segments": segments_of, "manifest": manifest_of}
    files = [store.write_ordered(t, tables[t](spark, root), order) for t, order in TABLE_ORDERS.items()]
    return reduce(DataFrame.unionByName, files)


def windows_past_signal(spark: SparkSession, root: str) -> DataFrame:
    """Majority-kept windows left out because the signal is missing or short."""
    return P.windows_past_signal(segments_of(spark, root), signal_lengths_of(spark, root))


# ---------------------------------------------------------------- window dataset

# Raw tables a window dataset is derived from.
DATASET_INPUTS = ("annotations", "header_files", "record_files", "subject_meta", "dat_blocks")


def dataset_store(spark: SparkSession, root: str, settings: DatasetSettings = DatasetSettings()) -> D.WindowDatasetStore:
    return D.WindowDatasetStore(spark, workspace(spark, root) + "/datasets", settings)


def build_window_dataset(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Cut the manifest windows out of the decoded signals and write the dataset.

    The stored manifest is used when it is current (else the manifest stage
    runs first); the dataset goes to a
    folder named by the dataset tag, partitioned by split, with its
    parameters beside it.  Other parameters under the same tag are refused
    unless ``overwrite``.
    """
    a = Archive(spark, root)
    settings = DatasetSettings()
    manifest = manifest_of(spark, root, settings)
    windows = D.cut_windows(manifest, a.dat_blocks, INV.parse_headers(a.header_files), settings)
    return dataset_store(spark, root, settings).write(
        manifest, windows, overwrite, a.fingerprint(DATASET_INPUTS)
    )


def dataset_of(spark: SparkSession, root: str) -> D.WindowDatasetStore:
    """The stored window dataset of the archive, built first if absent or stale."""
    store = dataset_store(spark, root)
    if not store.is_current(Archive(spark, root).fingerprint(DATASET_INPUTS)):
        build_window_dataset(spark, root)
    return store


def scan_window_dataset(spark: SparkSession, root: str, split: str = "train", channels_first: bool = True) -> DataFrame:
    """One split of the window dataset as (x, label_id) rows; only that split is read."""
    return D.scan_split(dataset_of(spark, root), split, channels_first)


def select_window_channels(spark: SparkSession, root: str, channels: str = "ecg2") -> DataFrame:
    """Every dataset window with the requested channels kept."""
    return dataset_of(spark, root).read().select(
        "record", "start_sample", "label_id", DS.select_channels("x", channels).alias("x")
    )


def window_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per record and channel: windows, samples, missing share, mean and std of
    the dataset's window samples, to spot gain or lead problems before training."""
    return CS.channel_stats(dataset_of(spark, root).read())


def uniform_window_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write every dataset window as two channels at 200 Hz without missing values,
    partitioned by split, so that one network can train on all recordings."""
    store = dataset_of(spark, root)
    windows = store.read().select("record", "start_sample", "split", "label_id", "x")
    rated = join_small(windows, index_of(spark, root).select("record", "fs"), "record")
    path = store.folder + "/uniform"
    uniform = RS.uniform_windows(rated, store.settings.win_sec)
    uniform.write.mode("overwrite").partitionBy("split").parquet(path, compression=WINDOW_COMPRESSION)
    return spark.read.parquet(path).select("record", "start_sample", "split", "label_id", "missing", "x")


def dataset_shape_report(spark: SparkSession, root: str) -> DataFrame:
    """Chunks, windows and distinct (t, c) shapes of the window dataset."""
    return DS.shape_report(dataset_of(spark, root).shapes(), F.col("shape"))


def export_tensor_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Export every window of the dataset as array files, five for each chunk
    and window shape, with a manifest, and return the stored receipts."""
    store = dataset_of(spark, root)
    folder = store.folder + "/export"
    receipts = TEN.export_chunks(store.read(), folder)
    receipts.write.mode("overwrite").parquet(folder + "_receipts")
    TEN.archive_manifest(store.shapes(), F.col("shape")).write.mode("overwrite").parquet(folder + "_manifest")
    write_params(spark, folder + "_source", read_params(spark, store.source_path))
    return spark.read.parquet(folder + "_receipts")


def import_tensor_chunks(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Dataset rows of the exported array files (exporting first if there are
    none of the current dataset); archives already converted are skipped
    unless ``overwrite``."""
    store = dataset_of(spark, root)
    folder = store.folder + "/export"
    if read_params(spark, folder + "_source") != read_params(spark, store.source_path):
        export_tensor_chunks(spark, root)
    return TEN.import_chunks(spark, folder, spark.read.parquet(folder + "_manifest"), store.folder + "/imported", overwrite)


def run_folder(spark: SparkSession, root: str) -> TR.RunFolder:
    """Folder of the training run with the shipped settings."""
    name = TR.run_name(DatasetSettings(), TrainSettings())
    return TR.RunFolder(spark, f"{workspace(spark, root)}/runs/{name}")


def train_window_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the class-weighted classifier, pick the epoch on val, save it and
    return the per-class report of val and test."""
    store = dataset_of(spark, root)
    source = Archive(spark, root).fingerprint(DATASET_INPUTS)
    recorded = index_of(spark, root).join(store.manifest().select("record").distinct(), "record", "left_semi")
    n_channels = int(recorded.agg(F.max("n_sig")).first()[0] or 1)
    return TR.train_classifier(store, run_folder(spark, root), n_channels, DatasetSettings(), TrainSettings(), source)


def apply_saved_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved classifier (training it first if there is none for the
    current input) and score every val and test window."""
    store = dataset_of(spark, root)
    run = run_folder(spark, root)
    info = TR.saved_model_info(spark, run)
    if info is None or info.get("source") != Archive(spark, root).fingerprint(DATASET_INPUTS):
        train_window_classifier(spark, root)
    return TR.apply_saved(store, run)


def epoch_batches(spark: SparkSession, root: str) -> DataFrame:
    """Training step of every manifest window in every epoch (shipped training settings)."""
    t = TrainSettings()
    return B.epoch_batches(
        manifest_of(spark, root), t.batch_size, t.shuffle, t.seed, t.epochs, t.steps_per_epoch
    )


# ---------------------------------------------------------------- raw archive


def scan_record_list(spark: SparkSession, root: str) -> DataFrame:
    """Record IDs of the record list, trimmed, blank lines skipped."""
    return INV.scan_record_list(Archive(spark, root).record_lines)


def scan_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per header in raw/ with flags for its sibling files; fails without headers."""
    inv = INV.scan_file_inventory(Archive(spark, root).record_files)
    if inv.limit(1).count() == 0:
        raise P.PipelineCheckError("no header file directly in the raw folder")
    return inv


def scan_subject_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Record key, subject and annotated flag of every metadata row."""
    return INV.scan_subject_metadata(Archive(spark, root).subject_meta)


def check_raw_archive(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Missing files of listed records; required = hea or dat.

    With ``strict`` a missing required file fails the job, naming the records.
    """
    a = Archive(spark, root)
    missing = RP.missing_archive_files(a.record_lines, a.record_files)
    if strict:
        RP.assert_archive_complete(missing)
    return missing


def decode_signal_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Physical-unit sample blocks of every record's signal."""
    a = Archive(spark, root)
    return SIG.decode_signal_blocks(a.dat_blocks, INV.parse_headers(a.header_files))


def missing_sample_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing samples per record and channel."""
    a = Archive(spark, root)
    return SIG.missing_sample_share(a.dat_blocks, INV.parse_headers(a.header_files))


def verify_signal_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Every signal channel against its header's length, first value and checksum."""
    a = Archive(spark, root)
    return SIG.verify_integrity(a.dat_blocks, INV.parse_headers(a.header_files), signal_lengths_of(spark, root))


def marker_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rhythm label of every rhythm-change marker annotation."""
    return S.marker_labels(Archive(spark, root).annotations)


# ---------------------------------------------------------------- index reports


def annotation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Indexed records with and without an annotation file."""
    return RP.annotation_summary(index_of(spark, root))


def signal_formats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (fs, n_sig) pairs with their record counts."""
    return RP.signal_formats(index_of(spark, root))


def check_missing_signals(spark: SparkSession, root: str) -> DataFrame:
    """Indexed records without a signal file."""
    return index_of(spark, root).where(~F.col("has_dat")).select("record", "path")


def check_orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Indexed records that no metadata row with a subject names."""
    a = Archive(spark, root)
    return SP.orphan_records(index_of(spark, root), INV.scan_subject_metadata(a.subject_meta))


def window_grid(spark: SparkSession, root: str) -> DataFrame:
    """All full 30 s windows at a 5 s stride of every indexed record."""
    return W.window_grid(index_of(spark, root), 30.0, 5.0)


# ---------------------------------------------------------------- split reports


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct subjects per split."""
    return RP.split_summary(splits_of(spark, root))


def check_unassigned_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Kept records whose subject is missing from the split map."""
    a = Archive(spark, root)
    meta = INV.scan_subject_metadata(a.subject_meta)
    kept = SP.filter_annotated(SP.join_subjects(index_of(spark, root), meta))
    return SP.unassigned_subjects(kept, SP.subject_split_map(kept, SplitSettings()))


def subject_split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Train, val and test subject counts the split rule gives."""
    return RP.subject_split_sizes(splits_of(spark, root), SplitSettings())


# ---------------------------------------------------------------- segment reports


def remap_segment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Segments under each label scheme (svt, other, 6), AB dropped first."""
    return S.remap_labels(segments_of(spark, root), ("svt", "other", "6")).select(
        "scheme", "record", "start_sample", "end_sample", "label"
    )


def top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The 50 labels with the most segments."""
    return RP.top_labels(segments_of(spark, root), 50)


def segment_time_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Segments and labelled hours per label, over all splits and per split."""
    return RP.segment_time_by_label(segments_of(spark, root))


def segment_beat_report(spark: SparkSession, root: str) -> DataFrame:
    """Beats, ectopic beats, heart rate and beat-to-beat irregularity of every segment."""
    return BT.segment_beat_report(segments_of(spark, root), Archive(spark, root).annotations)


def af_burden_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled time in atrial fibrillation, episodes and the longest one per subject."""
    return RP.af_burden_by_subject(segments_of(spark, root))


def compare_window_settings(spark: SparkSession, root: str) -> DataFrame:
    """Kept windows per class under several window lengths and strides."""
    return RP.compare_window_settings(segments_of(spark, root), signal_lengths_of(spark, root))


def window_majority_labels(spark: SparkSession, root: str) -> DataFrame:
    """Majority label and its share for every covered grid window."""
    return RP.window_majority_labels(segments_of(spark, root), DatasetSettings())


def window_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Kept windows per scheme, split and label (split null: all splits)."""
    return RP.window_count_report(segments_of(spark, root), DatasetSettings())


def window_yield_by_record(spark: SparkSession, root: str) -> DataFrame:
    """Kept and skipped windows per record under the svt scheme, plus a total row."""
    return RP.window_yield_by_record(segments_of(spark, root), "svt", DatasetSettings())


# ---------------------------------------------------------------- manifest reports


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept windows per split and class."""
    return RP.class_counts(manifest_of(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency class weights of the train split."""
    return RP.class_weights(manifest_of(spark, root), "train", DatasetSettings().classes)


def class_balance_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """Kept windows per subject and class, with the subject's share of the class."""
    return RP.class_balance_by_subject(manifest_of(spark, root))


def record_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per indexed record."""
    return RP.record_audit(
        index_of(spark, root), splits_of(spark, root), segments_of(spark, root),
        manifest_of(spark, root), missing_samples_of(spark, root),
    )


# ---------------------------------------------------------------- evaluation


def score_windows(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class id of every prediction row."""
    return E.score(Archive(spark, root).predictions).select(
        "run_id", "epoch", "split", "record", "start_sample", "label_id", "pred_id"
    )


def _scored(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return E.valid_scored(a.predictions, E.run_classes(a.train_runs))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense K x K confusion counts per run, epoch and split."""
    return E.confusion_matrix(_scored(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support plus macro and weighted averages."""
    a = Archive(spark, root)
    runs = E.run_classes(a.train_runs)
    metrics = E.class_metrics(E.confusion_matrix(E.valid_scored(a.predictions, runs)))
    return E.classification_report(metrics, runs)


def accuracy_macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 per run, epoch and split."""
    a = Archive(spark, root)
    return E.evaluate(a.predictions, a.train_runs).select("run_id", "epoch", "split", "accuracy", "macro_f1")


def evaluate_training_runs(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro and weighted F1 per run, epoch and split, flagging the best
    epoch; each run's class metrics (JSON) and confusion matrix (text) are written
    to ``evaluation/`` in the workspace."""
    a = Archive(spark, root)
    return RP.evaluate_training_runs(a.predictions, a.train_runs, workspace(spark, root) + "/evaluation")


def select_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the epoch with the highest val macro F1 (earliest on ties)."""
    a = Archive(spark, root)
    return E.best_epochs(E.evaluate(a.predictions, a.train_runs))


def partial_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 on the first 40 batches of val windows per run and epoch."""
    a = Archive(spark, root)
    return RP.partial_evaluation(a.predictions, a.train_runs, max_batches=40)


def classifier_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted-class probability against observed accuracy in ten bins per
    run, epoch and split."""
    return E.calibration(_scored(spark, root)).select(
        "run_id", "epoch", "split", "bin", "rows", "mean_confidence", "accuracy", "gap"
    )


def weighted_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted cross-entropy per run, epoch and split."""
    return E.weighted_cross_entropy(_scored(spark, root))


def subject_jackknife(spark: SparkSession, root: str) -> DataFrame:
    """Macro F1 per run, epoch and split, with its spread when single subjects are left out."""
    return E.subject_jackknife(_scored(spark, root))


def predicted_rhythm_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each run's overlapping test predictions as one rhythm timeline per recording."""
    a = Archive(spark, root)
    return RP.predicted_rhythm_timeline(a.predictions, a.train_runs, index_of(spark, root))


def check_subject_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with evaluation windows in more than one split of a run."""
    return SP.subject_leakage(Archive(spark, root).predictions, ("run_id",))


def run_names(spark: SparkSession, root: str) -> DataFrame:
    """Dataset tag and run name of every training run."""
    return R.run_names(Archive(spark, root).train_runs)


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Name, best val epoch and F1, test accuracy and F1 of every run."""
    a = Archive(spark, root)
    return RP.run_comparison(a.predictions, a.train_runs)


# ---------------------------------------------------------------- step logs


def running_loss(spark: SparkSession, root: str) -> DataFrame:
    """Running row-weighted mean loss at every step."""
    return R.running_loss(R.latest_steps(Archive(spark, root).step_log))


def step_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Mean timings and samples/s per closed log interval."""
    a = Archive(spark, root)
    return R.step_intervals(R.latest_steps(a.step_log), a.train_runs)


def warm_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean step timings after warm-up and before the profile limit."""
    a = Archive(spark, root)
    return R.warm_profile(R.latest_steps(a.step_log), a.train_runs)


def training_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: steps, loss, timings, throughput and warm profile."""
    a = Archive(spark, root)
    return R.training_log_report(R.latest_steps(a.step_log), a.train_runs)


def epoch_log(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: duration, training loss, val metrics and throughput."""
    a = Archive(spark, root)
    return RP.epoch_log(a.step_log, a.predictions, a.train_runs)
