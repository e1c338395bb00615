"""Fit, select, save and apply a window classifier.

The classifier is a class-weighted multinomial logistic regression (Spark
MLlib) over per-channel window features.  Training runs in epochs: epoch
``e`` runs the optimiser for ``iters_per_epoch * (e + 1)`` iterations, its
model is scored on val, and the epoch with the highest val macro F1 (the
earliest on ties) is kept, saved and scored once on test.

Everything the job logs is a table or file below its run folder:

* ``features/``          window features of every split (computed once)
* ``model/``             the chosen model, reloadable by :func:`apply_saved`
* ``model_info/``        classes, channel count and chosen epoch (JSON)
* ``step_metrics/``      loss at every optimiser iteration of every epoch
* ``epoch_metrics/``     train loss, val accuracy and macro F1 per epoch
* ``class_counts/``, ``class_weights/``, ``reports/``  JSON
* ``confusion/``         confusion matrices as text, one line per true class
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import argmax_first
from rhythmwin.operators import evaluation as E
from rhythmwin.operators.features import window_features
from rhythmwin.plans import reports as RP
from rhythmwin.plans.datasets import WindowDatasetStore
from rhythmwin.session import path_exists
from rhythmwin.settings import DatasetSettings, TrainSettings
from rhythmwin.sources.params import read_params, write_params

REPORT_COLUMNS = ("split", "label", "epoch", "precision", "recall", "f1", "support")
EVAL_KEYS = ("run_id", "epoch", "split")


@dataclass(frozen=True)
class RunFolder:
    spark: SparkSession
    path: str

    def sub(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"


def run_name(dataset: DatasetSettings, train: TrainSettings) -> str:
    """``{model}_{tag}_bs{b}_lr{lr}_shuffle{0|1}_seed{seed}``."""
    return (
        f"{train.model}_{dataset.tag()}_bs{train.batch_size}_lr{train.lr}"
        f"_shuffle{int(train.shuffle)}_seed{train.seed}"
    )


def labelled(df: DataFrame, k: int) -> DataFrame:
    """Add the double ``label`` with nominal metadata, so every model has K classes
    even when a class is absent from training."""
    meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": [str(i) for i in range(k)]}}
    return df.withColumn("label", F.col("label_id").cast("double").alias("label", metadata=meta))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add ``logits`` (array<double>) and ``pred_id`` (first largest logit)."""
    out = model.transform(features.withColumn("fv", array_to_vector("features")))
    return out.withColumn("logits", vector_to_array("rawPrediction")).withColumn(
        "pred_id", argmax_first("logits")
    ).drop("fv", "rawPrediction", "probability", "prediction")


def _class_runs(spark: SparkSession, run_id: str, classes) -> DataFrame:
    return spark.createDataFrame([(run_id, list(classes))], "run_id string, classes array<string>").select(
        "run_id", "classes", F.size("classes").cast("long").alias("k")
    )


def _evaluated(scored: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    confusion = E.confusion_matrix(scored.join(F.broadcast(runs.select("run_id", "k")), "run_id"), EVAL_KEYS)
    metrics = E.class_metrics(confusion, EVAL_KEYS)
    return confusion, metrics, E.summary_metrics(metrics, EVAL_KEYS)


def train_classifier(
    store: WindowDatasetStore,
    run: RunFolder,
    n_channels: int,
    dataset: DatasetSettings = DatasetSettings(),
    train: TrainSettings = TrainSettings(),
    source: str = "",
) -> DataFrame:
    """Fit on train, choose the epoch on val, save it, report on val and test.

    ``n_channels`` is the largest channel count of the recordings.
    ``source`` identifies the input the dataset was built from; it is stored
    with the model so a caller can tell whether the model is current.
    Returns one row per split (val, test) and class: split, label, epoch,
    precision, recall, f1, support.
    """
    spark = store.spark
    classes = list(dataset.classes)
    k = len(classes)
    rid = run_name(dataset, train)
    runs = _class_runs(spark, rid, classes)

    # Class counts and inverse-frequency weights of the train split (K rows).
    manifest = store.manifest()
    RP.class_counts(manifest).write.mode("overwrite").json(run.sub("class_counts"))
    weights = RP.class_weights(manifest, "train", classes)
    weights.write.mode("overwrite").json(run.sub("class_weights"))

    # Features of every window, computed once and stored: later passes read
    # a few doubles per window instead of the signal.
    feats = window_features(store.read().drop("chunk", "offset"), n_channels)
    feats.write.mode("overwrite").partitionBy("split").parquet(run.sub("features"))
    feats = spark.read.parquet(run.sub("features"))
    train_rows = labelled(
        feats.where(F.col("split") == "train").join(
            F.broadcast(weights.select("label_id", F.col("weight").cast("double"))), "label_id"
        ),
        k,
    ).withColumn("fv", array_to_vector("features")).cache()
    val_rows = feats.where(F.col("split") == "val")

    lr = LogisticRegression(
        featuresCol="fv", labelCol="label", weightCol="weight", family="multinomial",
        regParam=train.reg_param, tol=1e-12, standardization=True,
    )
    # Epoch e is the optimiser stopped after iters_per_epoch * (e + 1)
    # iterations.  The fits are independent jobs over the cached train rows, so
    # a small thread pool submits them together, as Spark's own model tuning
    # does with its parallelism setting.
    grid = [{lr.maxIter: train.iters_per_epoch * (e + 1)} for e in range(train.epochs)]
    models: list = [None] * train.epochs
    fits = lr.fitMultiple(train_rows, grid)
    with ThreadPool(max(1, min(train.fit_parallelism, train.epochs))) as pool:
        for index, model in pool.imap_unordered(lambda _: next(fits), range(train.epochs)):
            models[index] = model

    step_rows, epoch_rows = [], []
    val_scored = None
    for epoch, model in enumerate(models):
        history = model.summary.objectiveHistory
        step_rows.extend((rid, epoch, i, float(v)) for i, v in enumerate(history))
        scored = score(model, val_rows).withColumn("run_id", F.lit(rid)).withColumn("epoch", F.lit(epoch))
        val_scored = scored if val_scored is None else val_scored.unionByName(scored)
    # Val metrics of every epoch in one job: one row per epoch with val rows.
    summaries = {}
    if val_scored is not None:
        summaries = {r["epoch"]: r for r in _evaluated(val_scored, runs)[2].collect()}
    for epoch, model in enumerate(models):
        summary = summaries.get(epoch)
        epoch_rows.append(
            (rid, epoch, float(model.summary.objectiveHistory[-1]),
             float(summary["accuracy"]) if summary else 0.0, float(summary["macro_f1"]) if summary else 0.0)
        )
    train_rows.unpersist()

    spark.createDataFrame(step_rows, "run_id string, epoch int, step int, loss double").write.mode(
        "overwrite"
    ).parquet(run.sub("step_metrics"))
    epoch_df = spark.createDataFrame(
        epoch_rows, "run_id string, epoch int, train_loss double, val_accuracy double, val_macro_f1 double"
    )
    epoch_df.write.mode("overwrite").parquet(run.sub("epoch_metrics"))
    # Highest val macro F1, the earliest epoch on ties.
    best = max(range(len(epoch_rows)), key=lambda e: (epoch_rows[e][4], -e))
    chosen = models[best]
    chosen.write().overwrite().save(run.sub("model"))
    write_params(
        spark, run.sub("model_info"),
        {"run_id": rid, "classes": classes, "n_channels": n_channels, "epoch": best, "source": source},
    )

    scored = (
        score(chosen, feats.where(F.col("split").isin("val", "test")))
        .withColumn("run_id", F.lit(rid))
        .withColumn("epoch", F.lit(best))
    )
    confusion, metrics, _ = _evaluated(scored, runs)
    RP.write_run_reports(confusion, runs, run.path.rstrip("/"))
    named = metrics.join(F.broadcast(runs.select("run_id", "classes")), "run_id")
    return named.select(
        "split", F.get(F.col("classes"), F.col("c").cast("int")).alias("label"),
        F.col("epoch").cast("int").alias("epoch"),
        "precision", "recall", "f1", F.col("support").cast("long").alias("support"),
    )


def saved_model_info(spark: SparkSession, run: RunFolder) -> dict | None:
    """Classes, channel count, chosen epoch and input of the saved model, if any."""
    if not path_exists(spark, run.sub("model") + "/metadata/_SUCCESS"):
        return None
    return read_params(spark, run.sub("model_info"))


def apply_saved(store: WindowDatasetStore, run: RunFolder, splits=("val", "test")) -> DataFrame:
    """Reload the saved model and score every window of ``splits``.

    Output: record, start_sample, split, label_id, logits, pred_id.
    """
    info = saved_model_info(store.spark, run)
    if info is None:
        raise FileNotFoundError(f"no saved classifier under {run.path}: run the training job first")
    model = LogisticRegressionModel.load(run.sub("model"))
    rows = store.read().where(F.col("split").isin(list(splits))).drop("chunk", "offset")
    return score(model, window_features(rows, int(info["n_channels"]))).select(
        "record", "start_sample", "split", "label_id", "logits", "pred_id"
    )
