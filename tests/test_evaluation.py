from rhythmwin.operators import evaluation as E

PRED = "run_id string, epoch int, split string, label_id bigint, logits array<double>"
RUNS = "run_id string, classes array<string>"


def test_macro_f1_counts_absent_classes_as_zero(spark):
    # Made-up predictions for four classes, two of which never occur.
    rows = [
        ("r", 0, "val", 0, [3.0, 1.0, 0.0, 0.0]),
        ("r", 0, "val", 0, [3.0, 1.0, 0.0, 0.0]),
        ("r", 0, "val", 1, [3.0, 1.0, 0.0, 0.0]),
        ("r", 0, "val", 1, [0.0, 2.0, 0.0, 0.0]),
    ]
    preds = spark.createDataFrame(rows, PRED)
    runs = spark.createDataFrame([("r", ["N", "AFIB", "AFL", "AT"])], RUNS)
    s = E.evaluate(preds, runs).first()
    f1_n = 2 * (2 / 3) * 1.0 / (2 / 3 + 1.0)
    f1_a = 2 * 1.0 * 0.5 / 1.5
    assert abs(s.accuracy - 0.75) < 1e-12
    assert abs(s.macro_f1 - (f1_n + f1_a) / 4) < 1e-12
    cm = E.confusion_matrix(E.valid_scored(preds, E.run_classes(runs)))
    assert cm.count() == 16
    assert {(r.label_id, r.pred_id): r.n for r in cm.where("n > 0").collect()} == {(0, 0): 2, (1, 0): 1, (1, 1): 1}


def test_ties_predict_first_and_best_epoch_is_earliest(spark):
    rows = [("r", e, "val", 1, [1.0, 1.0]) for e in range(3)]
    preds = spark.createDataFrame(rows, PRED)
    runs = spark.createDataFrame([("r", ["N", "AFIB"])], RUNS)
    scored = E.score(preds).collect()
    assert {r.pred_id for r in scored} == {0}
    best = E.best_epochs(E.evaluate(preds, runs)).first()
    assert best.best_epoch == 0


def test_weighted_cross_entropy_by_hand(spark):
    import math

    rows = [("r", 0, "val", 0, [1.0, 0.0]), ("r", 0, "val", 1, [1.0, 0.0])]
    preds = spark.createDataFrame(rows, PRED)
    runs = spark.createDataFrame([("r", ["N", "AFIB"])], RUNS)
    ce = E.weighted_cross_entropy(E.valid_scored(preds, E.run_classes(runs))).first()
    lse = math.log(math.exp(1.0) + 1.0)
    # One row per class: both weights are 1.
    assert abs(ce.loss - ((lse - 1.0) + lse) / 2) < 1e-12
    rows.append(("r", 0, "val", 1, [0.0, 2.0]))
    preds = spark.createDataFrame(rows, PRED)
    ce = E.weighted_cross_entropy(E.valid_scored(preds, E.run_classes(runs))).first()
    w0, w1 = 2 * 1.0 / 1.5, 2 * 0.5 / 1.5
    lse2 = math.log(1.0 + math.exp(2.0))
    expected = (w0 * (lse - 1.0) + w1 * lse + w1 * (lse2 - 2.0)) / (w0 + 2 * w1)
    assert abs(ce.loss - expected) < 1e-12


def test_prefix_keeps_the_first_rows_in_subject_record_sample_order(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(5)
    # Made-up rows: starts spread over several numbering blocks per record.
    rows = [
        (run, epoch, f"s{rng.randint(0, 4)}", f"{rng.randint(100, 106)}", rng.randint(0, 3) * E.PREFIX_BLOCK_SAMPLES + rng.randint(0, 9999))
        for run in ("a", "b") for epoch in (0, 1) for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "run_id string, epoch int, subject_id string, record string, start_sample bigint")
    caps = {"a": 137, "b": 0}
    cap = F.when(F.col("run_id") == "a", F.lit(137)).otherwise(F.lit(0))
    got = sorted(tuple(r) for r in E.prefix_rows(df.repartition(6), cap).collect())
    expected = []
    for run in ("a", "b"):
        for epoch in (0, 1):
            group = sorted((r for r in rows if r[0] == run and r[1] == epoch), key=lambda r: (r[2], r[3], r[4]))
            expected += group[: caps[run]] if caps[run] > 0 else group
    assert got == sorted(expected)


def test_calibration_bins_match_a_loop(spark):
    import math

    # Made-up logits: a confident hit, a tie (confidence 1/2), a miss, and a
    # row whose confidence is exactly 1 up to rounding.
    rows = [
        ("r", 0, "val", 0, [4.0, 0.0, 0.0]),
        ("r", 0, "val", 1, [1.0, 1.0, 0.0 - 50]),
        ("r", 0, "val", 2, [0.0, 3.0, 0.0]),
        ("r", 0, "val", 1, [0.0, 800.0, 0.0]),
    ]
    preds = spark.createDataFrame(rows, PRED)
    runs = spark.createDataFrame([("r", ["N", "AFIB", "AFL"])], RUNS)
    got = {r.bin: r for r in E.calibration(E.valid_scored(preds, E.run_classes(runs))).collect()}
    expected = {}
    for *_, label, z in rows:
        m = max(z)
        conf = 1.0 / sum(math.exp(v - m) for v in z)
        pred = z.index(m)
        b = min(int(math.floor(conf * 10)), 9)
        expected.setdefault(b, []).append((conf, float(pred == label)))
    assert got.keys() == expected.keys()
    for b, items in expected.items():
        r = got[b]
        assert r.rows == len(items)
        assert math.isclose(r.mean_confidence, sum(c for c, _ in items) / len(items), rel_tol=1e-12)
        assert math.isclose(r.accuracy, sum(h for _, h in items) / len(items), rel_tol=1e-12)
