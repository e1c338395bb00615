"""Classifier evaluation over prediction tables.

Every metric is grouped by caller-chosen keys (normally run, epoch and
split), so one job scores many runs at once.  The prediction of a row is the
first position of its largest logit.  Per-class metrics come from a dense
K x K confusion matrix, where K is the size of the run's class list, so a
class with no rows still counts (as 0) in macro averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import argmax_first
from rhythmwin.operators.windows import number_rows
from rhythmwin.session import join_small

GROUP = ("run_id", "epoch", "split")


def run_classes(train_runs: DataFrame) -> DataFrame:
    """run_id, classes, k (number of classes of the run)."""
    return train_runs.select("run_id", "classes", F.size("classes").cast("long").alias("k"))


def score(predictions: DataFrame) -> DataFrame:
    """Add pred_id: first position of the largest logit (null for null/empty)."""
    return predictions.withColumn("pred_id", argmax_first("logits"))


def valid_scored(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Scored rows whose logits array has exactly K entries, with the run's K."""
    return score(join_small(predictions, runs, "run_id")).where(
        F.col("logits").isNotNull() & (F.size("logits") == F.col("k"))
    )


def confusion_matrix(scored: DataFrame, keys=GROUP) -> DataFrame:
    """Dense counts: every (label_id, pred_id) pair of 0..K-1 for every group.

    ``scored`` needs ``keys``, k, label_id and pred_id.
    """
    counts = scored.groupBy(*keys, "label_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))
    groups = scored.groupBy(*keys).agg(F.max("k").alias("k"))
    ids = F.sequence(F.lit(0).cast("long"), F.col("k") - 1)
    grid = groups.select(*keys, F.explode(ids).alias("label_id"), ids.alias("_p")).select(
        *keys, "label_id", F.explode("_p").alias("pred_id")
    )
    return grid.join(counts, [*keys, "label_id", "pred_id"], "left").select(
        *keys, "label_id", "pred_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_metrics(confusion: DataFrame, keys=GROUP) -> DataFrame:
    """Per group and class id: tp, support, predicted, precision, recall, f1."""
    by_true = confusion.groupBy(*keys, F.col("label_id").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label_id") == F.col("pred_id"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_pred = confusion.groupBy(*keys, F.col("pred_id").alias("c")).agg(F.sum("n").alias("predicted"))
    m = by_true.join(by_pred, [*keys, "c"])
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return m.select(
        *keys, "c", "tp", "support", "predicted",
        p.alias("precision"), r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
    )


def summary_metrics(metrics: DataFrame, keys=GROUP) -> DataFrame:
    """rows, accuracy, macro_f1 (plain mean over all K classes), weighted_f1."""
    rows = F.sum("support")
    return metrics.groupBy(*keys).agg(
        rows.cast("long").alias("rows"),
        _ratio(F.sum("tp"), rows).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), rows).alias("weighted_f1"),
    )


def classification_report(metrics: DataFrame, runs: DataFrame, keys=GROUP) -> DataFrame:
    """Class rows (named by the run's classes) plus 'macro avg' and 'weighted avg'."""
    named = join_small(metrics, runs.select("run_id", "classes"), "run_id")
    class_rows = named.select(
        *keys, F.get(F.col("classes"), F.col("c").cast("int")).alias("label"),
        "precision", "recall", "f1", F.col("support").cast("long").alias("support"),
    )
    total = F.sum("support")
    macro = metrics.groupBy(*keys).agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.cast("long").alias("support"),
    )

    def wavg(c):
        return _ratio(F.sum(F.col(c) * F.col("support")), total)

    weighted = metrics.groupBy(*keys).agg(
        F.lit("weighted avg").alias("label"),
        wavg("precision").alias("precision"), wavg("recall").alias("recall"),
        wavg("f1").alias("f1"), total.cast("long").alias("support"),
    )
    return class_rows.unionByName(macro).unionByName(weighted)


def evaluate(predictions: DataFrame, train_runs: DataFrame, keys=GROUP) -> DataFrame:
    """Summary metrics per group: rows, accuracy, macro_f1, weighted_f1."""
    runs = run_classes(train_runs)
    scored = valid_scored(predictions, runs)
    return summary_metrics(class_metrics(confusion_matrix(scored, keys), keys), keys)


def best_epochs(summary: DataFrame) -> DataFrame:
    """Per run: the epoch with the highest val macro F1, the earliest on ties."""
    return (
        summary.where(F.col("split") == "val")
        .groupBy("run_id")
        .agg(
            F.max_by(
                F.struct(F.col("epoch").alias("best_epoch"), F.col("macro_f1").alias("val_f1")),
                F.struct(F.col("macro_f1"), (-F.col("epoch")).alias("neg_epoch")),
            ).alias("b")
        )
        .select("run_id", "b.best_epoch", "b.val_f1")
    )


def _f1(tp, support, predicted):
    """F1 of a class from its counts; 0 when nothing was labelled or predicted so."""
    return _ratio(2 * tp, support + predicted)


def subject_jackknife(scored: DataFrame, keys=GROUP) -> DataFrame:
    """How far a group's macro F1 hangs on single subjects.

    ``scored``: ``keys``, k, subject_id, label_id, pred_id.  Leaving a subject out
    changes only the classes that it has rows of, and their counts by
    subtraction, so one pass over the rows gives every subject's value.
    Output: ``keys``, subjects, macro_f1, std_error (jackknife), lowest and highest
    value without one subject; the last three are null for a single subject.
    """
    inside = scored.where((F.col("label_id") >= 0) & (F.col("label_id") < F.col("k")))
    cells = inside.groupBy(*keys, "k", "subject_id", "label_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))
    hit, none = F.when(F.col("label_id") == F.col("pred_id"), F.col("n")).otherwise(0), F.lit(0).cast("long")
    sides = F.inline(
        F.array(
            F.struct(F.col("label_id").alias("c"), hit.alias("tp"), F.col("n").alias("support"), none.alias("predicted")),
            F.struct(F.col("pred_id").alias("c"), none.alias("tp"), none.alias("support"), F.col("n").alias("predicted")),
        )
    )
    counts = ("tp", "support", "predicted")
    own = cells.select(*keys, "k", "subject_id", sides).groupBy(*keys, "k", "subject_id", "c").agg(*[F.sum(x).alias(x) for x in counts])
    every = own.groupBy(*keys, "k", "c").agg(*[F.sum(x).alias(f"all_{x}") for x in counts])
    f1 = _f1(*[F.col(f"all_{x}") for x in counts])
    change = _f1(*[F.col(f"all_{x}") - F.col(x) for x in counts]) - f1
    changes = own.join(every, [*keys, "k", "c"]).groupBy(*keys, "subject_id").agg(F.sum(change).alias("change"))
    total = every.groupBy(*keys, "k").agg(F.sum(f1).alias("f1"))
    left_out = changes.join(total, list(keys)).withColumn("value", (F.col("f1") + F.col("change")) / F.col("k"))
    several = lambda c: F.when(F.count(F.lit(1)) > 1, c)
    return left_out.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("subjects"),
        F.first(F.col("f1") / F.col("k")).alias("macro_f1"),
        several(F.sqrt((F.count(F.lit(1)) - 1) * F.var_pop("value"))).alias("std_error"),
        several(F.min("value")).alias("lowest"),
        several(F.max("value")).alias("highest"),
    )


# Start samples per numbering block of an evaluation prefix: rows are counted
# per (subject, record, block), so no task orders a whole split of a run.
PREFIX_BLOCK_SAMPLES = 1 << 22


def prefix_rows(scored: DataFrame, n_per_group, keys=("run_id", "epoch")) -> DataFrame:
    """The first ``n_per_group`` rows of each group in (subject_id, record,
    start_sample) order.

    ``n_per_group`` is a column (it may differ per run); a value of 0 or less
    keeps every row.  Positions come from :func:`number_rows`, bucketed by
    subject, record and a block of start samples.
    """
    block = F.floor(F.col("start_sample") / F.lit(PREFIX_BLOCK_SAMPLES)).cast("long")
    numbered = number_rows(
        scored.withColumn("_pb", block), tuple(keys), ("subject_id", "record", "_pb"), ("start_sample",)
    )
    return numbered.where((n_per_group <= 0) | (F.col("i") < n_per_group)).drop("_pb", "i")


def log_sum_exp(z):
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def weighted_cross_entropy(scored: DataFrame, keys=GROUP) -> DataFrame:
    """sum(w[y] * (logsumexp(z) - z[y])) / sum(w[y]) per group.

    Weights come from each group's own class counts: 1 / max(n, 1), scaled to
    sum to K.
    """
    counts = scored.groupBy(*keys, "label_id").agg(F.count(F.lit(1)).alias("n"))
    groups = scored.groupBy(*keys).agg(F.max("k").alias("k"))
    classes = groups.select(*keys, "k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1)).alias("label_id"))
    raw = classes.join(counts, [*keys, "label_id"], "left").withColumn(
        "raw", 1.0 / F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))
    )
    weights = raw.select(
        *keys, "label_id",
        (F.col("raw") * F.col("k") / F.sum("raw").over(Window.partitionBy(*keys))).alias("w"),
    )
    per_row = scored.select(
        *keys, "label_id",
        (log_sum_exp(F.col("logits")) - F.get(F.col("logits"), F.col("label_id").cast("int"))).alias("loss"),
    )
    return (
        per_row.join(weights, [*keys, "label_id"])
        .groupBy(*keys)
        .agg((F.sum(F.col("w") * F.col("loss")) / F.sum("w")).alias("loss"))
    )


# Equal-width confidence bins of the calibration report.
CALIBRATION_BINS = 10


def calibration(scored: DataFrame, keys=GROUP, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Confidence against accuracy per group and confidence bin.

    Confidence is the softmax probability of the predicted class,
    ``1 / sum(exp(z - max z))``; bin ``b`` holds confidences in
    ``[b / bins, (b + 1) / bins)``, the last bin including 1.  Per bin: rows,
    mean confidence, accuracy and gap = accuracy - mean confidence.
    """
    z = F.col("logits")
    top = F.array_max(z)
    conf = 1.0 / F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
    rows = scored.select(
        *keys, conf.alias("confidence"), (F.col("pred_id") == F.col("label_id")).cast("double").alias("hit")
    )
    binned = rows.withColumn(
        "bin", F.least(F.floor(F.col("confidence") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    )
    return (
        binned.groupBy(*keys, "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg("hit").alias("accuracy"),
        )
        .withColumn("gap", F.col("accuracy") - F.col("mean_confidence"))
    )

