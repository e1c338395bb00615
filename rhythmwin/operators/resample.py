"""Bring windows of any sampling rate and channel count to one shape without missing values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from rhythmwin.session import ensure_importable
from rhythmwin.sources.signals import nested_arrays

# Windows held at once by a task.
WINDOWS_AT_ONCE = 64


def resampled(channels: list[np.ndarray], fs: float, times: np.ndarray, wanted: int) -> np.ndarray:
    """The first ``wanted`` channels at ``times`` (seconds); the last one repeats if there are fewer.

    Values lie on the straight line between the nearest samples that are not
    missing, or equal the nearest one beyond the last.  A channel without any is 0.
    """
    out = np.zeros((wanted, len(times)), np.float32)
    for c in range(wanted):
        x = channels[min(c, len(channels) - 1)]
        known = np.flatnonzero(~np.isnan(x))
        if len(known):
            out[c] = np.interp(times, known / fs, x[known])
    return out


def uniform_windows(windows: DataFrame, win_sec: float, rate: float = 200.0, channels: int = 2) -> DataFrame:
    """``windows`` with ``x`` at one ``rate`` and channel count, and ``missing``, the share of missing values before.

    ``windows``: fs, x (channel-major, at least one channel) and any other columns.
    """
    ensure_importable(windows.sparkSession)
    times = np.arange(round(win_sec * rate)) / rate
    names = [c for c in windows.columns if c not in ("fs", "x")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOWS_AT_ONCE):
                part = batch.slice(at, WINDOWS_AT_ONCE)
                found, missing = [], []
                for fs, x in zip(part["fs"].to_pylist(), part["x"], strict=True):
                    signal = [c.values.to_numpy(zero_copy_only=False) for c in x.values]
                    values = np.concatenate(signal)
                    missing.append(float(np.isnan(values).mean()) if len(values) else 0.0)
                    found.append(resampled(signal, fs, times, channels))
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array(missing, pa.float64()), nested_arrays(found)], names=[*names, "missing", "x"])

    schema = StructType([*windows.select(*names).schema, StructField("missing", DoubleType()), windows.schema["x"]])
    return windows.mapInArrow(convert, schema)
