"""Windows of one shape. Signals are made up for the tests."""

import numpy as np
import pytest

from rhythmwin.operators.resample import uniform_windows

NAN = float("nan")


def test_windows_become_uniform(spark):
    same = np.random.default_rng(3).normal(size=(2, 400)).astype(np.float32).tolist()
    rows = [
        ("as it is", 200.0, same),
        ("one channel, gaps", 2.0, [[NAN, 1.0, NAN, 3.0]]),
        ("three channels", 1.0, [[0.0, 2.0], [NAN, NAN], [5.0, 5.0]]),
    ]
    found = {r.record: r for r in uniform_windows(spark.createDataFrame(rows, "record string, fs double, x array<array<float>>"), 2.0).collect()}
    assert found["as it is"].x == same and found["as it is"].missing == 0
    t = np.arange(400) / 200
    gaps = found["one channel, gaps"]
    assert gaps.missing == 0.5 and gaps.x[0] == gaps.x[1] == pytest.approx(np.clip(2 * t, 1, 3))
    three = found["three channels"]
    assert three.missing == pytest.approx(1 / 3) and three.x[0] == pytest.approx(np.minimum(2 * t, 2)) and set(three.x[1]) == {0.0}
