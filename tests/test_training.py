import os

from rhythmwin.plans import jobs
from rhythmwin.plans import training as TR


def test_training_keeps_the_best_val_epoch_and_reports_val_and_test(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    report = jobs.train_window_classifier(spark, root)
    assert report.columns == ["split", "label", "epoch", "precision", "recall", "f1", "support"]
    rows = report.collect()
    assert {r.split for r in rows} <= {"val", "test"} and rows
    assert {r.label for r in rows} <= {"N", "AFIB", "AFL", "AT"}

    run = jobs.run_folder(spark, root)
    epochs = sorted(
        (r.epoch, r.val_macro_f1) for r in spark.read.parquet(run.sub("epoch_metrics")).collect()
    )
    assert [e for e, _ in epochs] == [0, 1, 2]
    best = max(epochs, key=lambda t: (t[1], -t[0]))[0]
    info = TR.saved_model_info(spark, run)
    assert info["epoch"] == best and {r.epoch for r in rows} == {best}

    steps = spark.read.parquet(run.sub("step_metrics"))
    # Each epoch continues the optimiser further than the one before.
    per_epoch = {r.epoch: r.n for r in steps.groupBy("epoch").count().withColumnRenamed("count", "n").collect()}
    assert per_epoch[0] <= per_epoch[1] <= per_epoch[2]

    scored = jobs.apply_saved_classifier(spark, root)
    assert {r.split for r in scored.select("split").distinct().collect()} <= {"val", "test"}
