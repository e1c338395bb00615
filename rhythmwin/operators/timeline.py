"""One rhythm timeline per recording from overlapping window predictions.

Every sample takes the class that most of the windows over it predict.  Windows
are cut at block borders, so each block can be swept on its own: running counts
of the open windows of each class change only where a window starts or ends.
Stretches that a border has cut are joined again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import argmax_first
from rhythmwin.operators.intervals import INTERVAL_BLOCK_SAMPLES, cut_at_blocks, merge_touching


def majority_timeline(
    windows: DataFrame, keys: tuple[str, ...], classes: int, block: int = INTERVAL_BLOCK_SAMPLES
) -> DataFrame:
    """``keys``, start_sample, end_sample and pred_id for each longest stretch with one class.

    ``windows``: ``keys``, start_sample, end_sample (exclusive) and pred_id, from 0
    to ``classes`` - 1.  Ties go to the lowest class; samples that no window
    covers give no row and end a stretch.
    """
    place = [*keys, "block"]
    change = F.explode(F.array(F.struct(F.col("lo").alias("sample"), F.lit(1).alias("by")), F.struct(F.col("hi").alias("sample"), F.lit(-1).alias("by"))))
    changes = cut_at_blocks(windows, block).select(*place, "pred_id", change.alias("change")).select(*place, "pred_id", "change.*")
    steps = changes.groupBy(*place, "sample").agg(
        *[F.sum(F.when(F.col("pred_id") == c, F.col("by")).otherwise(0)).alias(f"_{c}") for c in range(classes)]
    )
    order = Window.partitionBy(*place).orderBy("sample")
    swept = steps.select(
        *keys,
        F.col("sample").alias("start_sample"),
        F.lead("sample").over(order).alias("end_sample"),
        F.array(*[F.sum(f"_{c}").over(order) for c in range(classes)]).alias("open"),
    ).where(F.col("end_sample").isNotNull() & (F.array_max("open") > 0))
    return merge_touching(swept.withColumn("pred_id", argmax_first("open")), keys, "pred_id", block)


def last_scored_epoch(scored: DataFrame, split: str = "test") -> DataFrame:
    """Rows of ``split`` in each run's highest epoch that has any."""
    rows = scored.where(F.col("split") == split)
    last = rows.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["run_id", "epoch"], "left_semi")
