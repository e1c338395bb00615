from pyspark.sql import functions as F

from rhythmwin.operators.splits import split_sizes, subject_leakage, subject_split_map
from rhythmwin.settings import SplitSettings


def test_split_sizes_round_half_to_even_on_doubles(spark):
    df = spark.createDataFrame([(45,), (10,), (1,), (0,)], "n long")
    tr, va, te = split_sizes("n", SplitSettings())
    got = [tuple(r) for r in df.select(tr, va, te).collect()]
    assert got == [(31, 7, 7), (7, 2, 1), (1, 0, 0), (0, 0, 0)]


def test_split_map_is_deterministic_complete_and_sized(spark):
    subjects = spark.createDataFrame([(f"s{i:03d}",) for i in range(45)] + [("s001",), (None,)], "subject_id string")
    m1 = {r.subject_id: r.split for r in subject_split_map(subjects).collect()}
    m2 = {r.subject_id: r.split for r in subject_split_map(subjects.repartition(5)).collect()}
    assert m1 == m2 and len(m1) == 45
    sizes = {s: list(m1.values()).count(s) for s in ("train", "val", "test")}
    assert sizes == {"train": 31, "val": 7, "test": 7}
    other = {r.subject_id: r.split for r in subject_split_map(subjects, SplitSettings(seed=1)).collect()}
    assert other != m1


def test_leakage_found(spark):
    rows = [("s1", "train"), ("s1", "val"), ("s2", "test"), ("s2", "test")]
    df = spark.createDataFrame(rows, "subject_id string, split string")
    got = [(r.subject_id, r.n_splits) for r in subject_leakage(df).collect()]
    assert got == [("s1", 2)]


def test_ratios_must_sum_to_one():
    import pytest

    with pytest.raises(ValueError):
        SplitSettings(train=0.7, val=0.2, test=0.2).check()


def test_split_map_matches_a_full_sort_by_the_seeded_hash(spark):
    import hashlib

    # Made-up subject ids, enough to fill many hash buckets.
    ids = [f"p{i}" for i in range(3000)] + ["", " x", "p7"]
    subjects = spark.createDataFrame([(s,) for s in ids], "subject_id string").repartition(7)
    got = {r.subject_id: r.split for r in subject_split_map(subjects).collect()}
    distinct = sorted(set(ids), key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))
    n = len(distinct)
    n_train, n_val = round(0.7 * n), round(0.15 * n)
    expected = {
        s: "train" if i < n_train else "val" if i < n_train + n_val else "test"
        for i, s in enumerate(distinct)
    }
    assert got == expected


def test_split_problems_name_counts_and_at_most_twenty_sorted_examples(spark):
    import pytest

    from rhythmwin.plans.pipeline import PipelineCheckError, raise_split_problems

    rows = [("orphan", f"r{i:03d}") for i in range(30)] + [("orphan", "r000"), ("leak", "s9"), ("leak", "s1")]
    problems = spark.createDataFrame(rows, "rule string, name string").repartition(4)
    with pytest.raises(PipelineCheckError) as err:
        raise_split_problems(problems)
    message = str(err.value)
    assert "2 subject(s) are in more than one split, e.g. s1, s9" in message
    orphan_part = message.split("31 indexed record(s) have no subject, e.g. ")[1]
    assert orphan_part.split(", ") == [f"r{i:03d}" for i in range(20)]
    raise_split_problems(problems.where("false"))
