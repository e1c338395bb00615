"""Rules on which stages and checks must fail, and the reports of evaluated runs."""

import os

import pytest

from rhythmwin.plans import jobs
from rhythmwin.plans import pipeline as P
from rhythmwin.plans import reports as RP
from rhythmwin.settings import DatasetSettings
from rhythmwin.sources.archive import Archive
from rhythmwin.sources.params import ParameterMismatchError
from rhythmwin.sources.stages import MissingStageError, StageStore


@pytest.fixture()
def archive(data_dir, scratch):
    """The smallest archive under a path of its own, so that nothing is stored for it yet."""
    os.symlink(os.path.join(data_dir, "sf0.001"), scratch + "/archive")
    return scratch + "/archive"


def test_a_stage_without_its_input_names_the_stage_to_run_first(spark, archive):
    with pytest.raises(MissingStageError, match="'index' stage first"):
        jobs.build_subject_splits(spark, archive, build_missing=False)
    with pytest.raises(MissingStageError, match="'segments' stage first"):
        jobs.build_window_manifest(spark, archive, build_missing=False)


def test_a_manifest_of_other_parameters_is_refused_and_stays(spark, archive):
    before = jobs.build_window_manifest(spark, archive).count()
    tumbling = DatasetSettings(win_sec=10.0, stride_sec=10.0)
    with pytest.raises(ParameterMismatchError):
        jobs.build_window_manifest(spark, archive, tumbling)
    assert jobs.stage_store(spark, archive).read("manifest").count() == before
    other = jobs.build_window_manifest(spark, archive, tumbling, overwrite=True)
    assert {r.win_sec for r in other.select("win_sec").distinct().collect()} == {10.0}


def test_an_empty_raw_folder_fails_and_keeps_the_index(spark, data_dir, scratch, monkeypatch):
    source, store = Archive(spark, os.path.join(data_dir, "sf0.001")), StageStore(spark, scratch + "/stages")
    before = P.index_stage(source, store).count()
    full = P.build_index(source)
    monkeypatch.setattr(P, "build_index", lambda _: full.limit(0))
    with pytest.raises(P.PipelineCheckError, match="no header file"):
        P.index_stage(source, store)
    assert store.read("index").count() == before > 0


def test_strict_archive_check_names_records_without_required_files(spark):
    missing = spark.createDataFrame([("007", "dat", True), ("008", "qrs", False)], "record string, ext string, required boolean")
    with pytest.raises(RuntimeError, match=r"1 record\(s\): 007$"):
        RP.assert_archive_complete(missing)
    RP.assert_archive_complete(missing.where("not required"))


def test_every_evaluated_run_gets_a_report_and_a_confusion_matrix(spark, scratch):
    runs = spark.createDataFrame([("a", ["N", "AFIB"]), ("b", ["N", "AFIB"])], "run_id string, classes array<string>")
    rows = [("a", 0, "val", 0, [2.0, 1.0]), ("a", 0, "val", 1, [2.0, 1.0]), ("b", 0, "val", 1, [0.0, 1.0])]
    predictions = spark.createDataFrame(rows, "run_id string, epoch int, split string, label_id long, logits array<double>")
    summary = RP.evaluate_training_runs(predictions, runs, scratch)
    assert {(r.run_id, r.rows, r.accuracy, r.best) for r in summary.collect()} == {("a", 2, 0.5, True), ("b", 1, 1.0, True)}
    for run, lines in (("a", ["0 val 0 : 1 0", "0 val 1 : 1 0"]), ("b", ["0 val 0 : 0 0", "0 val 1 : 0 1"])):
        assert [r.value for r in spark.read.text(f"{scratch}/confusion/run_id={run}").collect()] == lines
        report = spark.read.json(f"{scratch}/reports/run_id={run}")
        assert {r.label for r in report.collect()} == {"N", "AFIB", "macro avg", "weighted avg"}


def test_windows_of_a_record_in_an_unknown_format_are_an_error_not_a_gap(spark):
    segments = spark.createDataFrame(
        [("001", "s", "train", 100.0, 6000, 0, 6000, "N")],
        "record string, subject_id string, split string, fs double, sig_len long, start_sample long, end_sample long, label string",
    )
    lengths = spark.createDataFrame([("001", 24000, None)], "record string, nbytes long, have long")
    with pytest.raises(Exception, match="record 001: unsupported signal format"):
        P.build_manifest(segments, lengths).collect()
    assert {(r.reason, r.have) for r in P.windows_past_signal(segments, lengths).collect()} == {("short_signal", 0)}
