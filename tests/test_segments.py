from rhythmwin.operators.segments import (
    filter_labels,
    marker_labels,
    markers_to_segments,
    remap_labels,
)
from rhythmwin.plans.pipeline import build_manifest, build_segments
from rhythmwin.plans.reports import window_yield_by_record

ANN = "record string, ann_idx bigint, sample bigint, symbol string, chan int, aux_note string"
REC = "record string, sig_len bigint"


def segments(spark, rows, records, bucket=1 << 22):
    ann = spark.createDataFrame(rows, ANN)
    recs = spark.createDataFrame(records, REC)
    out = markers_to_segments(marker_labels(ann, dedupe=False), recs, bucket_samples=bucket)
    return sorted((r.record, r.start_sample, r.end_sample, r.label) for r in out.collect())


def test_markers_pair_to_next_and_last_to_end(spark):
    rows = [
        ("r1", 0, 10, "+", 0, "(N"),
        ("r1", 1, 50, "N", 0, None),
        ("r1", 2, 100, "+", 0, "(AFIB"),
        ("r1", 3, 200, "+", 0, "(N"),
    ]
    assert segments(spark, rows, [("r1", 300)]) == [
        ("r1", 10, 100, "N"), ("r1", 100, 200, "AFIB"), ("r1", 200, 300, "N"),
    ]


def test_same_sample_later_in_file_wins_and_late_markers_sort_by_sample(spark):
    rows = [
        ("r1", 0, 100, "+", 0, "(N"),
        ("r1", 1, 100, "+", 0, "(AFL"),
        ("r1", 2, 400, "+", 0, "(AT"),
        ("r1", 9, 250, "+", 0, "(AFIB"),  # appended late: higher ann_idx, earlier sample
    ]
    assert segments(spark, rows, [("r1", 500)]) == [
        ("r1", 100, 250, "AFL"), ("r1", 250, 400, "AFIB"), ("r1", 400, 500, "AT"),
    ]


def test_marker_at_or_past_end_and_unknown_records_vanish(spark):
    rows = [("r1", 0, 0, "+", 0, "(N"), ("r1", 1, 300, "+", 0, "(AT"), ("zz", 0, 5, "+", 0, "(N")]
    assert segments(spark, rows, [("r1", 300)]) == [("r1", 0, 300, "N")]


def test_buckets_do_not_change_pairing(spark):
    rows = [("r1", i, s, "+", 0, f"({lab}") for i, (s, lab) in enumerate(
        [(5, "N"), (17, "AFIB"), (18, "N"), (40, "AT"), (41, "AT"), (99, "N")]
    )]
    expected = segments(spark, rows, [("r1", 120)], bucket=1 << 22)
    for bucket in (1, 4, 16, 64):
        assert segments(spark, rows, [("r1", 120)], bucket=bucket) == expected
    # equal neighbours are not merged
    assert ("r1", 40, 41, "AT") in expected and ("r1", 41, 99, "AT") in expected


def test_filter_after_pairing_leaves_gaps(spark):
    rows = [("r1", 0, 0, "+", 0, "(N"), ("r1", 1, 10, "+", 0, "(NOD"), ("r1", 2, 20, "+", 0, "(N")]
    ann = spark.createDataFrame(rows, ANN)
    segs = markers_to_segments(marker_labels(ann), spark.createDataFrame([("r1", 30)], REC))
    kept = sorted((r.start_sample, r.end_sample) for r in filter_labels(segs, keep=["N"]).collect())
    assert kept == [(0, 10), (20, 30)]


def test_label_schemes(spark):
    labels = ["N", "AFIB", "AFL", "AT", "NOD", "PAT", "AB", "VT"]
    segs = spark.createDataFrame([(lab,) for lab in labels], "label string")
    got = {}
    for r in remap_labels(segs, ("svt", "other", "6")).collect():
        got.setdefault(r.scheme, []).append(r.label)
    assert sorted(got["svt"]) == sorted(["N", "AFIB", "AFL", "AT", "SVT", "SVT"])
    assert sorted(got["other"]) == sorted(["N", "AFIB", "AFL", "AT", "OTHER", "OTHER", "OTHER"])
    assert sorted(got["6"]) == sorted(["N", "AFIB", "AFL", "AT", "NOD", "PAT"])


SPLIT = "record string, subject_id string, split string, fs double, sig_len bigint"


def test_a_record_with_two_subjects_gives_its_segments_and_windows_once(spark):
    splits = spark.createDataFrame(
        [("r1", "S1", "train", 10.0, 900), ("r1", "S2", "test", 10.0, 900), ("r1", "S2", "test", 10.0, 900), ("r2", "S1", "train", 10.0, 900)], SPLIT
    )
    notes = spark.createDataFrame([(r, i, s, "+", 0, n) for r in ("r1", "r2") for i, s, n in [(0, 0, "(N"), (1, 450, "(AFIB")]], ANN)
    found = build_segments(splits, notes)
    assert sorted((r.record, r.subject_id, r.split, r.start_sample) for r in found.collect()) == [
        ("r1", "S2", "test", 0), ("r1", "S2", "test", 450), ("r2", "S1", "train", 0), ("r2", "S1", "train", 450),
    ]
    lengths = spark.createDataFrame([("r1", 900), ("r2", 900)], "record string, have bigint")
    manifest = build_manifest(found, lengths)
    assert manifest.count() == manifest.select("record", "start_sample").distinct().count() > 0


def test_only_ascii_white_space_is_stripped_from_segment_notes(spark):
    splits = spark.createDataFrame([("r1", "S1", "train", 10.0, 900)], SPLIT)
    notes = spark.createDataFrame([("r1", 0, 0, "+", 0, "\t(N\u00a0\r\n"), ("r1", 1, 400, "+", 0, "\u00a0(AT")], ANN)
    assert [(r.start_sample, r.end_sample, r.label) for r in build_segments(splits, notes).collect()] == [(0, 900, "N\u00a0")]
    assert sorted(r.label for r in marker_labels(notes).collect()) == ["AT", "N"]


def test_yield_has_a_total_without_any_segment(spark):
    splits = spark.createDataFrame([("r1", "S1", "train", 10.0, 900)], SPLIT)
    notes = spark.createDataFrame([("r1", 0, 0, "+", 0, "(B")], ANN)
    assert [tuple(r) for r in window_yield_by_record(build_segments(splits, notes)).collect()] == [(None, 0, 0, 0)]
