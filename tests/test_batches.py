from collections import Counter

from rhythmwin.operators.batches import epoch_batches

WIN = "split string, record string, start_sample bigint, chunk string, offset bigint"


def windows(spark, n_train=70, n_val=23):
    rows = []
    i = 0
    for split, n in (("test", 5), ("train", n_train), ("val", n_val)):
        for j in range(n):
            rows.append((split, f"r{j % 4}", 1000 * j, f"chunk_{i // 16 + 1:05d}", i % 16))
            i += 1
    return spark.createDataFrame(rows, WIN), rows


def test_each_window_once_per_epoch_and_full_batches(spark):
    df, rows = windows(spark)
    got = epoch_batches(df, batch_size=8, seed=3, epochs=3, steps_per_epoch=0).collect()
    per = {}
    for r in got:
        per.setdefault((r.epoch, r.split), []).append(r)
    assert sorted(per) == [(e, s) for e in range(3) for s in ("test", "train", "val")]
    for (epoch, split), rs in per.items():
        keys = [(r.record, r.start_sample) for r in rs]
        assert len(keys) == len(set(keys)) == sum(1 for w in rows if w[0] == split)
        sizes = Counter(r.step for r in rs)
        steps = sorted(sizes)
        assert steps == list(range(len(steps)))
        assert all(sizes[s] == 8 for s in steps[:-1]) and 0 < sizes[steps[-1]] <= 8


def test_train_reshuffles_per_epoch_val_keeps_manifest_order(spark):
    df, rows = windows(spark)
    got = epoch_batches(df, batch_size=4, seed=3, epochs=2, steps_per_epoch=0).collect()
    train = {e: {(r.record, r.start_sample): r.step for r in got if r.split == "train" and r.epoch == e} for e in (0, 1)}
    assert train[0] != train[1]
    val_order = [(w[1], w[2]) for w in sorted((w for w in rows if w[0] == "val"), key=lambda w: (w[3], w[4]))]
    val_steps = {(r.record, r.start_sample): r.step for r in got if r.split == "val" and r.epoch == 0}
    assert [val_steps[k] for k in val_order] == [i // 4 for i in range(len(val_order))]
    again = epoch_batches(df.repartition(7), batch_size=4, seed=3, epochs=2, steps_per_epoch=0).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_steps_are_capped(spark):
    df, _ = windows(spark)
    got = epoch_batches(df, batch_size=8, epochs=1, steps_per_epoch=2).collect()
    assert Counter(r.split for r in got) == {"train": 16, "val": 16, "test": 5}
    assert max(r.step for r in got) == 1


def test_every_window_gets_a_step_by_default(spark):
    df = spark.range(3000).selectExpr("'train' as split", "'001' as record", "id as start_sample", "'chunk_00001' as chunk", "id as offset")
    assert epoch_batches(df, batch_size=1, epochs=1).count() == 3000
