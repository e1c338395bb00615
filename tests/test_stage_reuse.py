import os
import random
import shutil

import pyarrow.parquet as pq

from rhythmwin.plans import jobs
from rhythmwin.sources.archive import RAW_TABLES
from rhythmwin.sources.stages import StageStore


def copy_archive(src: str, dst: str) -> None:
    for table in RAW_TABLES:
        shutil.copy(os.path.join(src, f"{table}.parquet"), os.path.join(dst, f"{table}.parquet"))


def test_reports_reuse_current_stage_tables_and_rebuild_stale_ones(spark, data_dir, scratch):
    root = os.path.join(scratch, "archive")
    os.makedirs(root)
    copy_archive(os.path.join(data_dir, "sf0.001"), root)
    stage = jobs.stage_store(spark, root).path("segments")

    first = jobs.segments_of(spark, root)
    assert first.inputFiles() and all(stage + "/" in f for f in first.inputFiles())
    n_before = first.count()
    stamp = os.path.getmtime(stage)
    again = jobs.segments_of(spark, root)
    assert again.count() == n_before
    assert os.path.getmtime(stage) == stamp  # read back, not rebuilt

    # Drop every annotation of one annotated record: its segments must go.
    ann = pq.read_table(os.path.join(root, "annotations.parquet")).to_pandas()
    victim = first.select("record").first()["record"]
    os.remove(os.path.join(root, "annotations.parquet"))
    pq.write_table(
        __import__("pyarrow").Table.from_pandas(ann[ann["record"] != victim], preserve_index=False),
        os.path.join(root, "annotations.parquet"),
    )
    rebuilt = jobs.segments_of(spark, root)
    assert rebuilt.where(rebuilt.record == victim).count() == 0
    assert rebuilt.count() < n_before


def test_a_new_rules_version_makes_stored_stages_stale(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(scratch, "archive")
    os.makedirs(root)
    copy_archive(os.path.join(data_dir, "sf0.001"), root)
    stage = jobs.stage_store(spark, root).path("index")
    jobs.index_of(spark, root).count()
    stamp = os.path.getmtime(stage)
    jobs.index_of(spark, root).count()
    assert os.path.getmtime(stage) == stamp
    monkeypatch.setattr(jobs, "STAGE_RULES_VERSION", jobs.STAGE_RULES_VERSION + 1)
    jobs.index_of(spark, root).count()
    assert os.path.getmtime(stage) != stamp


def test_ordered_tables_are_sorted_over_all_files(spark, scratch):
    """Made-up rows with nulls, ties and several files per table."""
    rng = random.Random(4)
    rows = [(rng.choice(["train", "val", None]), f"s{rng.randrange(9)}", rng.randrange(10_000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "split string, subject_id string, start_sample long").repartition(5)
    store = StageStore(spark, scratch + "/ordered")
    order = ("split", "subject_id", "start_sample")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store.write_ordered("segments", df.limit(10), order)
    files = store.write_ordered("segments", df, order).orderBy("file_no").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    as_key = lambda r: tuple((x is not None, x) for x in r)
    stored = [tuple(r) for r in store.read("segments").select("*", "_metadata.file_path").orderBy("file_path", *order).collect()]
    by_file = {}
    for *row, path in stored:
        by_file.setdefault(path, []).append(tuple(row))
    parts = [by_file[p] for p in sorted(by_file)]
    assert [r for p in parts for r in p] == sorted(rows, key=as_key) and len(files) == len(parts) > 1
    assert [(f.table_name, f.file_no, f.rows, f.first_key, f.last_key) for f in files] == [
        ("segments", i, len(p), list(p[0][:2]), list(p[-1][:2])) for i, p in enumerate(parts)
    ]
