"""Spelling variants against all pairs of words. All rows here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rhythmwin.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute(counts: dict[str, int], times: int = 2) -> dict[str, tuple]:
    out, form = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None
        out[w] = (n, len(near))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, *out[w], counts.get(form[w]))
    return out


def found(spark, counts):
    rows = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(400)} | {"aaaaa", "aaaa", "aaaaaa"}
    counts = {w: rng.choice([1, 2, 3, 4, 8, 16, 40, 100]) for w in sorted(words)}
    assert found(spark, counts) == brute(counts)


def test_long_words_and_a_long_chain(spark):
    rng = random.Random(6)
    base = "".join(rng.choice("ab") for _ in range(sv.LITERAL + 2))
    words = {base, base[1:], base[2:], base[:-1], base[:-2], base[:30] + base[31:], base[:30] + "c" + base[31:], "x" * 5000, "x" * 5001, "x" * 4000 + "y" + "x" * 1000}
    counts = {w: 3**i for i, w in enumerate(sorted(words))}
    counts |= {"z" * i + "q": 1 << i for i in range(20)}
    assert found(spark, counts) == brute(counts)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(sv, "COUNTED", 3)
    rows = [(1, "Straße, STRAßE straße.", "x"), (2, None, None), (3, "", ""), (3, "kurz " * 3 + "l'étage " * 20000, "y"), (None, "Éclat éclat Éclat Éclat", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert {(r.word, r.n) for r in sv.counted_words(docs).collect()} == {("straße", 3), ("étage", 20000), ("Éclat", 3)}
    assert sv.counted_words(docs.limit(0)).count() == 0


def test_odd_tables(spark):
    assert found(spark, {}) == {}
    rows = spark.createDataFrame([(None, 5), ("", 9), ("a", 2)], "word string, n long")
    assert sorted(tuple(r) for r in sv.spelling_variants(rows).collect()) == [("", None, "", 9, 1, None), ("a", "", "", 2, 1, 9)]
    with pytest.raises(ValueError):
        sv.spelling_variants(rows, times=1)
