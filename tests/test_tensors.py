import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rhythmwin.plans import jobs

DS = "chunk string, offset bigint, record string, split string, start_sample bigint, label_id bigint, x array<array<float>>"


def dataset(spark, n=30, t=12, c=2, per_chunk=8):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        x = rng.standard_normal((c, t)).astype(np.float32)
        x[0, 3] = np.nan  # a lead-off sample
        rows.append((f"chunk_{i // per_chunk + 1:05d}", i % per_chunk, f"{i % 3:03d}", ["train", "val", "test"][i % 3],
                     100 * i, i % 4, [list(map(float, ch)) for ch in x]))
    return spark.createDataFrame(rows, DS)


def as_dict(rows):
    return {(r.chunk, r.offset): (r.record, r.start_sample, r.label_id, np.array(r.x, dtype=np.float32)) for r in rows}


def same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][:3] == b[k][:3]
        assert np.array_equal(a[k][3], b[k][3], equal_nan=True)


def test_second_import_job_converts_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = jobs.import_tensor_chunks(spark, root)
    again = jobs.import_tensor_chunks(spark, root)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
    stored = jobs.dataset_of(spark, root).read().select(*again.columns)
    assert again.count() == stored.count() and again.exceptAll(stored).isEmpty()
