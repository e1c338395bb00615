"""Summary features of signal windows for classifiers.

Per channel, over the samples that are not missing: the number of beats
(local maxima two standard deviations above the mean), two measures of how
irregular the beat-to-beat intervals are (coefficient of variation and
normalised successive-difference RMS) and the missing share.  Rhythm
classes differ mainly in beat rate and interval regularity.  Every feature
is free of the recording's gain, offset and sampling rate, which differ
between records and would otherwise be learnt as if they were rhythm.

Windows arrive as Arrow batches on the executors and are processed with
numpy straight from the Arrow buffers; only the short feature vector leaves
the task.  A window with fewer channels than requested repeats its last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rhythmwin.session import ensure_importable

PER_CHANNEL = ("beats", "rr_cv", "rr_rmssd", "missing")


def channel_features(v: np.ndarray) -> list[float]:
    """The per-channel features of one channel's samples (NaN = missing)."""
    n_all = len(v)
    ok = v[~np.isnan(v)].astype(np.float64)
    if len(ok) < 3:
        return [0.0] * (len(PER_CHANNEL) - 1) + [1.0 if n_all else 0.0]
    mean, std = ok.mean(), ok.std()
    thr = mean + 2.0 * std
    mid = ok[1:-1]
    peaks = np.flatnonzero((mid > thr) & (mid >= ok[:-2]) & (mid > ok[2:])) + 1
    rr = np.diff(peaks).astype(np.float64)
    if len(rr) >= 2 and rr.mean() > 0:
        rr_cv = rr.std() / rr.mean()
        rr_rmssd = float(np.sqrt(np.mean(np.diff(rr) ** 2)) / rr.mean())
    else:
        rr_cv, rr_rmssd = 0.0, 0.0
    return [float(len(peaks)), rr_cv, rr_rmssd, 1.0 - len(ok) / n_all]


def _feature_batches(
    batches: Iterator[pa.RecordBatch], n_channels: int, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column("x")
        outer = x.offsets.to_numpy()
        channels = x.flatten()
        inner = channels.offsets.to_numpy()
        values = channels.flatten().to_numpy(zero_copy_only=False)
        feats = []
        for i in range(len(batch)):
            first, count = outer[i], outer[i + 1] - outer[i]
            row = []
            for c in range(n_channels):
                ch = first + min(c, count - 1)
                row.extend(channel_features(values[inner[ch] : inner[ch + 1]]) if count else [0.0] * len(PER_CHANNEL))
            feats.append(row)
        arr = np.asarray(feats, dtype=np.float64).reshape(len(batch), n_channels * len(PER_CHANNEL))
        flat = pa.array(arr.ravel(), pa.float64())
        offsets = pa.array(np.arange(0, arr.size + 1, arr.shape[1] or 1, dtype=np.int32)[: len(batch) + 1])
        cols = [batch.column(k) for k in keep] + [pa.ListArray.from_arrays(offsets, flat)]
        yield pa.RecordBatch.from_arrays(cols, names=[*keep, "features"])


def window_features(windows: DataFrame, n_channels: int) -> DataFrame:
    """Replace ``x`` by ``features`` (array<double>, four per channel)."""
    ensure_importable(windows.sparkSession)
    keep = [c for c in windows.columns if c != "x"]
    fields = [f for f in windows.schema.fields if f.name != "x"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = (schema + ", " if schema else "") + "features array<double>"
    return windows.mapInArrow(lambda it: _feature_batches(it, n_channels, keep), schema)
