"""Near duplicates on word shingles against all pairs. All rows here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rhythmwin.llm.shingle_join import near_duplicates, without_near_duplicates


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(data):
    sets = {i: shingle_set(t) for i, t in data}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE two", "a b c d e", "a b c d e f", "a b c d e f g h", "Ä b c d e", "ä b c d e"]
    for size, copies, rate in ((60, 120, 0.01), (300, 60, 0.015), (25, 60, 0.03), (9, 60, 0.02), (2000, 8, 0.02), (120, 60, 0.03)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            base = base if rng.random() < 0.7 else [word() if rng.random() < rate else w for w in base]
            texts.append(" ".join(word() if rng.random() < rate else w for w in base))
    texts += [" ".join([word() for _ in range(rng.randrange(80))] + passage) for _ in range(150)]
    rng.shuffle(texts)
    data = list(enumerate(texts))
    out = near_duplicates(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute(data)
    assert len(out) == len(data)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text, "k"), (2, text + " more", "k"), (5, "other", "k"), (6, None, "k"), (7, None, "k"), (5, "other", "k"), (None, text, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 5, 5, 6, 7]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_near_copy_with_a_repeated_id_goes_alone(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(0, text), (1, text + " more"), (1, "other")], "doc_id long, text string")
    assert sorted(map(tuple, without_near_duplicates(docs).collect())) == [(0, text), (1, "other")]
