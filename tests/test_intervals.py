"""Operators that join intervals across blocks, against plain loops. Rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from rhythmwin.operators.evaluation import subject_jackknife
from rhythmwin.operators.timeline import majority_timeline
from rhythmwin.plans.reports import af_burden_by_subject

BLOCKS = [7, 50, 1 << 22]


def stretches(values):
    """(start, end, value) of the longest runs of equal values in a list; None is a gap."""
    out = []
    for at, v in enumerate(values):
        if v is not None and out and out[-1][1] == at and out[-1][2] == v:
            out[-1][1] = at + 1
        elif v is not None:
            out.append([at, at + 1, v])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("block", BLOCKS)
def test_timeline_is_a_vote_for_every_sample(spark, block):
    rng = random.Random(block)
    rows, want = [], []
    for record in ("r1", "r2"):
        votes = [Counter() for _ in range(500)]
        for start in [*range(0, 300, 5), *range(301, 420, 13), 460]:
            label, size = rng.randrange(3), rng.choice([0, 1, 20, 30])
            rows.append((record, start, start + size, label))
            for at in range(start, start + size):
                votes[at][label] += 1
        best = [min(v, key=lambda c: (-v[c], c)) if v else None for v in votes]
        want += [(record, label, a, b) for a, b, label in stretches(best)]
    windows = spark.createDataFrame(rows, "record string, start_sample long, end_sample long, pred_id long")
    found = majority_timeline(windows, ("record",), 3, block).select("record", "pred_id", "start_sample", "end_sample")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_repeated_marker_inside_an_episode_changes_nothing(spark):
    schema = "subject_id string, record string, fs double, start_sample long, end_sample long, duration_sec double, label string"
    rows = [("s1", "r1", 10.0, a, b, (b - a) / 10, label) for a, b, label in [(0, 50, "N"), (50, 90, "AFIB"), (90, 100, "AFL"), (100, 300, "AFIB"), (310, 320, "afib")]]
    rows += [("s2", "r2", 10.0, 0, 10, 1.0, "N"), ("s3", "r3", 0.0, 0, 10, None, "AFIB")]
    split = [r for r in rows if r[3] != 100] + [("s1", "r1", 10.0, 100, 170, 7.0, "AFIB"), ("s1", "r1", 10.0, 170, 300, 13.0, "AFIB")]
    for given in (rows, split):
        found = {r.subject_id: tuple(r)[1:] for r in af_burden_by_subject(spark.createDataFrame(given, schema)).collect()}
        assert found == {"s1": (1, 31.0, 24.0, 24 / 31, 2, 20.0), "s2": (1, 1.0, 0.0, 0.0, 0, 0.0)}


def macro_f1(rows, k):
    f1 = []
    for c in range(k):
        tp = sum(t == p == c for _, t, p in rows)
        total = sum(t == c for _, t, _ in rows) + sum(p == c for _, _, p in rows)
        f1.append(2 * tp / total if total else 0)
    return sum(f1) / k


def test_jackknife_equals_scoring_again_without_each_subject(spark):
    rng = random.Random(8)
    rows = [(f"s{rng.randrange(7)}", rng.randrange(4), rng.randrange(5)) for _ in range(120)] + [("rare", 4, 4)]
    schema = "run_id string, epoch int, split string, k long, subject_id string, label_id long, pred_id long"
    table = spark.createDataFrame([("r", 0, "val", 5, *x) for x in rows] + [("r", 1, "val", 5, "only", 0, 0)], schema)
    one, single = subject_jackknife(table).orderBy("epoch").collect()
    subjects = {s for s, _, _ in rows}
    values = [macro_f1([r for r in rows if r[0] != s], 5) for s in subjects]
    mean, n = sum(values) / len(values), len(values)
    error = math.sqrt((n - 1) / n * sum((v - mean) ** 2 for v in values))
    assert tuple(one)[3:] == pytest.approx((n, macro_f1(rows, 5), error, min(values), max(values)))
    assert tuple(single)[3:] == (1, 0.2, None, None, None)
