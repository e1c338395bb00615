"""Repeated substrings against a brute-force version. All rows here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from rhythmwin.llm import key_facts, suffix_dedup
from rhythmwin.llm.suffix_dedup import earlier_shard_has, repeated_substrings, suffix_array, words_at


def brute(data, n=50):
    first, out = {}, {}
    raws = [(i, (t or "").encode()) for i, t in sorted(data)]
    for i, raw in raws:
        for k in range(len(raw) - n + 1):
            first.setdefault(raw[k : k + n], i)
    for i, raw in raws:
        gone = bytearray(len(raw))
        for k in range(len(raw) - n + 1):
            if first[raw[k : k + n]] < i:
                gone[k : k + n] = b"\1" * n
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(1 for k in range(len(raw)) if gone[k] and not (k and gone[k - 1]))
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up(rng):
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [text(n) for n in (49, 50, 51, 60, 75, 200, 900)] + ["ab" * 60, "a" * 130]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, text(5000)]
    for _ in range(150):
        texts.append("".join(text(rng.randrange(40)) + rng.choice(passages)[rng.randrange(3) :] for _ in range(rng.randrange(4))))
    texts += texts[20:40] + [t[:-1] + "x" for t in texts[40:60] if t]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))


def test_matches_brute_force_in_one_and_many_shards(spark, monkeypatch):
    data = made_up(random.Random(3))
    docs = spark.createDataFrame(data, "doc_id long, text string")
    for small in (False, True):
        if small:
            monkeypatch.setattr(key_facts, "CHUNK_BYTES", 4000)
            monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 4000)
            monkeypatch.setattr(key_facts, "RANGE_BYTES", 10_000)
        out = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_substrings(docs).collect()}
        assert out == brute(data)


def test_byte_before_a_repeat_stays(spark):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(200))
    data = [(1, "A" + passage), (2, "B" + passage)]
    out = repeated_substrings(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out} == brute(data)
    assert {r.doc_id: r.spans for r in out} == {1: [], 2: [1, 201]}


def test_odd_rows(spark):
    text = "x" * 30 + "y" * 30
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text + "z"), (3, None)]
    out = repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.spans) for r in out) == [(0, 0, []), (0, 0, []), (1, 60, [0, 60]), (1, 60, [0, 60]), (2, 60, [0, 60]), (3, 0, [])]
    assert repeated_substrings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    raw = rng.integers(97, 99, 3000).astype(np.uint8)
    raw[1000:1400] = raw[200:600]
    text = raw.tobytes()
    order = suffix_array(words_at(raw), np.arange(len(raw)), 50)
    cut = [text[i : i + 50] for i in order]
    assert sorted(order.tolist()) == list(range(len(raw))) and cut == sorted(cut)


def test_digests_of_earlier_shards_are_found():
    rng = np.random.default_rng(6)
    top = np.uint64((1 << 64) - 1)
    shards = [top - rng.permutation(900)[:n].astype(np.uint64) for n in (0, 300, 5, 1, 0, 200, 40, 40, 700, 3, *[20] * 30)]
    seen, want = set(), []
    for found in shards:
        want += [int(x in seen) for x in found.tolist()]
        seen.update(found.tolist())
    assert earlier_shard_has(shards).tolist() == want and 0 < sum(want) < len(want)
    assert earlier_shard_has([]).tolist() == []
