import math

import numpy as np

from rhythmwin.operators.channel_stats import channel_stats

NAN = float("nan")


def test_channel_stats_match_numpy_over_all_window_samples(spark):
    rng = np.random.default_rng(7)
    # Made-up windows: two records, two channels, a lead that is off in one
    # window, a channel with a large offset and one window with one channel.
    rows = []
    for record, offset in (("001", 0.0), ("002", 1000.0)):
        for w in range(5):
            a = rng.normal(0.5, 2.0, 40)
            b = rng.normal(offset, 0.1, 40)
            if w == 2:
                a[5:25] = np.nan
            rows.append((record, [a.tolist(), b.tolist()]))
    rows.append(("003", [[NAN, NAN, NAN]]))
    rows.append(("001", [rng.normal(0.5, 2.0, 40).tolist()]))
    df = spark.createDataFrame(rows, "record string, x array<array<float>>").repartition(3)
    got = {(r.record, r.channel): r for r in channel_stats(df).collect()}

    expected = {}
    for record, x in rows:
        for c, v in enumerate(x):
            expected.setdefault((record, c), []).append(np.asarray(v, dtype=np.float32).astype(np.float64))
    assert got.keys() == expected.keys()
    for key, parts in expected.items():
        allv = np.concatenate(parts)
        ok = allv[~np.isnan(allv)]
        r = got[key]
        assert r.windows == len(parts) and r.samples == len(allv)
        assert math.isclose(r.missing_share, 1 - len(ok) / len(allv), abs_tol=1e-12)
        if len(ok):
            assert math.isclose(r.mean, ok.mean(), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.std, ok.std(), rel_tol=1e-7)
        else:
            assert r.mean is None and r.std is None
