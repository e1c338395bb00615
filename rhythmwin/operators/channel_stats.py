"""Sample statistics per record and channel of a window dataset.

A wrong gain, a swapped or missing lead shows up as a channel whose level,
spread or missing share differs from the rest before any model is trained.
Each window's channels are summarised on the executors with numpy straight
from the Arrow buffers (count, valid count, mean and sum of squared
deviations); Spark then combines the summaries per record and channel with
sums, which aggregate map-side, so a long recording adds rows, not group
size.  Windows overlap, so a sample counts once per window that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.session import ensure_importable

MOMENT_SCHEMA = "record string, channel int, n long, n_ok long, mean double, m2 double"


def _moment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = batch.column("record").to_pylist()
        x = batch.column("x")
        outer = x.offsets.to_numpy()
        channels = x.flatten()
        inner = channels.offsets.to_numpy()
        values = channels.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        rec, chan, n, n_ok, mean, m2 = [], [], [], [], [], []
        for i in range(len(batch)):
            for c in range(outer[i + 1] - outer[i]):
                ch = outer[i] + c
                v = values[inner[ch] : inner[ch + 1]]
                ok = v[~np.isnan(v)]
                mu = float(ok.mean()) if len(ok) else 0.0
                rec.append(records[i])
                chan.append(c)
                n.append(len(v))
                n_ok.append(len(ok))
                mean.append(mu)
                m2.append(float(((ok - mu) ** 2).sum()) if len(ok) else 0.0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rec, pa.string()), pa.array(chan, pa.int32()), pa.array(n, pa.int64()),
                pa.array(n_ok, pa.int64()), pa.array(mean, pa.float64()), pa.array(m2, pa.float64()),
            ],
            names=["record", "channel", "n", "n_ok", "mean", "m2"],
        )


def window_moments(windows: DataFrame) -> DataFrame:
    """One row per window and channel: n, n_ok (not missing), mean and m2 of
    the valid samples.  ``windows`` needs record and x (channel-major)."""
    ensure_importable(windows.sparkSession)
    return windows.select("record", "x").mapInArrow(_moment_batches, MOMENT_SCHEMA)


def channel_stats(windows: DataFrame) -> DataFrame:
    """Per record and channel: windows, samples, missing_share, mean, std.

    mean and std (population) are over the valid samples of all the record's
    windows, null when every sample is missing.  The per-window moments are
    merged as sum(m2) + sum(n_ok * mean^2) - N * mean^2.
    """
    m = window_moments(windows)
    agg = m.groupBy("record", "channel").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("samples"),
        F.sum("n_ok").alias("valid"),
        F.sum(F.col("n_ok") * F.col("mean")).alias("s1"),
        F.sum(F.col("m2") + F.col("n_ok") * F.col("mean") * F.col("mean")).alias("s2"),
    )
    mean = F.when(F.col("valid") > 0, F.col("s1") / F.col("valid"))
    var = F.greatest(F.col("s2") / F.col("valid") - mean * mean, F.lit(0.0))
    return agg.select(
        "record", "channel", "windows", "samples",
        F.when(F.col("samples") > 0, 1.0 - F.col("valid") / F.col("samples")).alias("missing_share"),
        mean.alias("mean"),
        F.when(F.col("valid") > 0, F.sqrt(var)).alias("std"),
    )
