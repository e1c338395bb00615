"""Facts about keys through one step and through relays. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rhythmwin.llm import key_facts
from rhythmwin.llm.key_facts import text_bytes, with_key_facts


def functions():
    """Made here, so that tasks get them by value."""

    def word_keys(rows: pd.DataFrame):
        """Every word is a number; spread over all key bits by an odd factor."""
        numbers = [int(w) for t in rows["text"] for w in (t or "").split()]
        return np.array(numbers, np.uint64) * np.uint64(0x9E3779B97F4A7C15), [len((t or "").split()) for t in rows["text"]]

    def report(rows, keys, sizes, facts):
        parts = np.split(facts, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"doc_id": rows["doc_id"], "facts": [p.tolist() for p in parts]})

    return word_keys, report


@pytest.mark.parametrize("fan_out", [1, 2, 10])
@pytest.mark.parametrize("digits", ["<u4", "<u8"])
def test_counts_are_the_same_however_keys_are_dealt(spark, monkeypatch, fan_out, digits):
    monkeypatch.setattr(key_facts, "FAN_OUT_BITS", fan_out)
    monkeypatch.setattr(key_facts, "CHUNK_BYTES", 500)
    monkeypatch.setattr(key_facts, "RANGE_BYTES", 600)
    rng = np.random.default_rng(2)
    texts = [" ".join(map(str, (rng.pareto(0.5, rng.integers(0, 40)) * 3).astype(int) % 10**9)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    count = Counter(w for t in texts for w in t.split())
    found = with_key_facts(docs, text_bytes(docs), *functions(), "doc_id long, facts array<int>", digits=digits)
    found = {r.doc_id: r.facts for r in found.collect()}
    assert len(found) == 82
    for doc, text in enumerate(texts):
        assert found[doc] == [count[w].bit_length() for w in text.split()]


def test_packets_grow_with_the_corpus(spark, monkeypatch):
    """Four times the text makes a few times the packets, though there are four times the chunks and the ranges."""
    monkeypatch.setattr(key_facts, "FAN_OUT_BITS", 2)
    monkeypatch.setattr(key_facts, "CHUNK_BYTES", 500)
    monkeypatch.setattr(key_facts, "RANGE_BYTES", 500)
    packets, relayed = [], key_facts.relayed

    def counted(sent, *more):
        packets[-1] += sent.count()
        return relayed(sent, *more)

    monkeypatch.setattr(key_facts, "relayed", counted)
    for size in (100, 400):
        packets.append(0)
        texts = [(i, " ".join(str(i * 1000 + k) for k in range(30))) for i in range(size)]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        with_key_facts(docs, text_bytes(docs), *functions(), "doc_id long, facts array<int>")
    assert packets[1] <= 6 * packets[0]
