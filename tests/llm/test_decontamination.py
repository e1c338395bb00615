"""Benchmark passages against a search for every window. All rows here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from rhythmwin.llm import decontamination
from rhythmwin.llm.decontamination import WINDOW, benchmark_passages


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items):
    windows = {}
    for name, text in items:
        words = words_of(text)
        size = min(WINDOW, len(words))
        for at in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[at : at + size]), set()).add(name)
    out = []
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (key := tuple(words[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[key]
        out.append((doc, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return sorted(out, key=str)


def found(spark, docs, items):
    rows = benchmark_passages(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, window string"),
        spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, found string"),
    )
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows.collect()), key=str)


@pytest.mark.parametrize("block", [decontamination.BLOCK, 40])
def test_matches_a_search_for_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    rng = random.Random(block)
    say = lambda n: " ".join(rng.choice(["a", "b", "É1", "the", "Zug", "7"]) + rng.choice(["", "", ",", "-"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 4, 7, 9, 10, 11, 25, 40]) if i > 3 else 30)) for i in range(30)]
    items += [(3, say(12)), (40, items[2][1]), (None, say(15)), (41, None), (42, ""), (43, " ., ")]
    docs = [(i, say(rng.randrange(30))) for i in range(60)]
    for i in range(60, 120):
        words = rng.choice(items[:30])[1].split()
        at = rng.randrange(len(words))
        docs.append((i, " ".join([say(rng.randrange(8)), *words[at : at + rng.randrange(1, 20)], say(rng.randrange(8)), *words[: rng.randrange(14)]])))
    docs += [(5, docs[70][1]), (5, docs[70][1]), (None, docs[80][1]), (None, None), (200, ""), (201, say(30000) + " " + items[0][1])]
    want = brute(docs, items)
    assert found(spark, docs, items) == want and any(w[2] for w in want)


def test_passages_of_a_window_are_found_and_shorter_ones_not(spark):
    item = [f"w{i}" for i in range(40)]
    docs = [(n * 100 + at, " ".join(["x", *item[at : at + n], "y"])) for n in (9, 10, 11) for at in range(29)]
    rows = found(spark, docs, [(1, " ".join(item))])
    assert {(r[0] // 100, r[2]) for r in rows} == {(9, 0), (10, 10), (11, 11)}


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")]) == []
    assert found(spark, [(1, "a b c")], []) == [(1, 3, 0, [])]
