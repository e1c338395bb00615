import random

from pyspark.sql import functions as F

from rhythmwin.operators.windows import majority_labels, number_windows, touched_windows, window_grid
from rhythmwin.plans.pipeline import majority_windows
from rhythmwin.settings import DatasetSettings

SEG = "record string, fs double, sig_len bigint, start_sample bigint, end_sample bigint, label string"


def brute_force(segs, fs, sig_len, win, stride):
    """Per window: label with the most covered time, earliest segment on ties."""
    out = {}
    k = 0
    while k * stride <= sig_len / fs - win + 1e-9:
        w0, w1 = k * stride * fs, (k * stride + win) * fs
        per = {}
        for a, b, lab in segs:
            ov = min(b, w1) - max(a, w0)
            if ov > 0:
                tot, first = per.get(lab, (0, a))
                per[lab] = (tot + ov, min(first, a))
        if per:
            lab, (tot, _) = max(per.items(), key=lambda kv: (kv[1][0], -kv[1][1]))
            out[k] = (lab, tot / (win * fs))
        k += 1
    return out


def test_window_grid_full_windows_only(spark):
    recs = spark.createDataFrame(
        [("a", 100.0, 3000), ("b", 100.0, 2999), ("c", 0.0, 5000), ("d", 100.0, 0), ("e", 250.0, 30 * 250 + 5 * 250)],
        "record string, fs double, sig_len bigint",
    )
    got = {r.record: r.n for r in window_grid(recs, 30.0, 5.0).groupBy("record").agg(F.count("*").alias("n")).collect()}
    assert got == {"a": 1, "e": 2}
    assert [r.start_sec for r in window_grid(recs, 10.0, None).where("record = 'a'").orderBy("k").collect()] == [0.0, 10.0, 20.0]
    assert DatasetSettings(stride_sec=None).tag() == DatasetSettings(stride_sec=30.0).tag()


def test_majority_matches_brute_force(spark):
    rng = random.Random(7)
    fs, sig_len = 10.0, 2000
    rows, expected = [], {}
    for rec in ("r1", "r2", "r3"):
        cuts = sorted(rng.sample(range(1, sig_len), 25))
        segs = []
        for a, b in zip(cuts, cuts[1:]):
            if rng.random() < 0.8:  # leave gaps
                lab = rng.choice(["N", "AFIB", "AFL"])
                segs.append((a, b, lab))
                rows.append((rec, fs, sig_len, a, b, lab))
        for k, v in brute_force(segs, fs, sig_len, 30.0, 5.0).items():
            expected[(rec, k)] = v
    df = spark.createDataFrame(rows, SEG)
    touched = touched_windows(df, F.col("sig_len") / F.col("fs"), 30.0, 5.0)
    got = {(r.record, r.k): (r.label, r.frac) for r in majority_labels(touched).collect()}
    assert got.keys() == expected.keys()
    for key, (lab, frac) in expected.items():
        assert got[key][0] == lab
        assert abs(got[key][1] - frac) < 1e-12


def test_tie_goes_to_earlier_segment_and_threshold_is_inclusive(spark):
    # Window [0, 300) at fs 10: AFIB covers 150 samples first, N the other 150.
    rows = [("r", 10.0, 300, 0, 150, "AFIB"), ("r", 10.0, 300, 150, 300, "N")]
    t = touched_windows(spark.createDataFrame(rows, SEG), F.col("sig_len") / F.col("fs"), 30.0, 5.0)
    r = majority_labels(t).first()
    assert (r.label, r.frac) == ("AFIB", 0.5)
    # 0.6 exactly is kept; the denominator is the whole window, gaps included.
    rows = [("r", 10.0, 300, 0, 180, "N"), ("r", 10.0, 300, 200, 300, "AFIB")]
    segs = spark.createDataFrame(rows, SEG).withColumn("subject_id", F.lit("s")).withColumn("split", F.lit("train"))
    kept = majority_windows(segs, DatasetSettings()).collect()
    assert [(r.label, r.frac) for r in kept] == [("N", 0.6)]


def test_separate_segments_of_one_label_add_up(spark):
    rows = [("r", 10.0, 300, 0, 100, "N"), ("r", 10.0, 300, 100, 180, "AFIB"), ("r", 10.0, 300, 180, 300, "N")]
    t = touched_windows(spark.createDataFrame(rows, SEG), F.col("sig_len") / F.col("fs"), 30.0, 5.0)
    r = majority_labels(t).first()
    assert r.label == "N" and abs(r.frac - 220 / 300) < 1e-12


def test_number_windows_is_global_and_ordered(spark):
    rows = [(s, f"r{r}", k) for s in ("val", "test", "train") for r in range(3) for k in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "split string, record string, k long")
    got = number_windows(df, ("split", "record"), "k", bucket_windows=4).orderBy("i").collect()
    assert [r.i for r in got] == list(range(len(rows)))
    assert [(r.split, r.record, r.k) for r in got] == sorted(rows)
