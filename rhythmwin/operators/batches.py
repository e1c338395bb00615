"""Training batches per epoch.

Train windows are reshuffled every epoch by a seeded 64-bit hash of
``(seed, epoch, record, start_sample)``, which gives the same order on every
cluster size and needs no random state; val and test keep manifest order
``(chunk, offset)``.  ``step = position div batch_size``, the last batch may
be short, and steps at or past ``steps_per_epoch`` are left out (0 = no cap).

Positions are global within an (epoch, split); they are assigned by
:func:`rhythmwin.operators.windows.number_rows`, bucketed by the top bits of
the hash (train) or by chunk (manifest order), so no task orders a whole split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.operators.windows import number_rows

# Hash buckets per (epoch, split) when numbering a shuffled split.
SHUFFLE_BUCKET_BITS = 16


def epoch_batches(
    windows: DataFrame,
    batch_size: int = 256,
    shuffle: bool = True,
    seed: int = 42,
    epochs: int = 3,
    steps_per_epoch: int = 0,
    shuffled_splits: tuple[str, ...] = ("train",),
) -> DataFrame:
    """Assign every window of every split to a step of every epoch.

    ``windows``: split, record, start_sample, chunk, offset.  Output: epoch,
    split, record, start_sample, step.
    """
    if batch_size <= 0 or epochs < 0 or steps_per_epoch < 0:
        raise ValueError("batch_size must be positive; epochs and steps_per_epoch not negative")
    if epochs == 0:
        return windows.sparkSession.createDataFrame(
            [], "epoch int, split string, record string, start_sample bigint, step bigint"
        )
    per_epoch = windows.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
        "split", "record", "start_sample", "chunk", "offset",
    )
    mixed = F.lit(shuffle) & F.col("split").isin(list(shuffled_splits))
    h = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("record"), F.col("start_sample"))
    keyed = per_epoch.select(
        F.col("epoch").cast("int").alias("epoch"), "split", "record", "start_sample",
        # Shuffled splits are bucketed by the top bits of the hash, the others
        # by chunk; each split uses one of the two and holds the other constant.
        F.when(mixed, F.shiftright(h, 64 - SHUFFLE_BUCKET_BITS)).otherwise(F.lit(0).cast("long")).alias("_hb"),
        F.when(mixed, F.lit("")).otherwise(F.col("chunk")).alias("_chunk"),
        F.when(mixed, h).otherwise(F.col("offset")).alias("_pos"),
    )
    numbered = number_rows(keyed, ("epoch", "split"), ("_hb", "_chunk"), ("_pos", "record", "start_sample"))
    out = numbered.select(
        "epoch", "split", "record", "start_sample",
        F.floor(F.col("i") / F.lit(batch_size)).cast("long").alias("step"),
    )
    return out.where(F.col("step") < steps_per_epoch) if steps_per_epoch > 0 else out
