"""The corpus jobs on a small corpus folder: what they derive from their operators."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest

from rhythmwin.llm import corpus_jobs as jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_toxicity_holds_a_quarter_out(spark, folder):
    rows = jobs.score_document_toxicity(spark, folder).collect()
    assert len(rows) == len(table(spark, folder, "documents"))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_shards_by_bytes(spark, folder):
    rows = jobs.assign_document_shards(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in table(spark, folder, "documents")}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)} and {r.shard for r in rows} == set(range(8))


def test_nearest_embeddings_of_every_twentieth(spark, folder):
    data = {r.vec_id: np.array(r.embedding, np.float64) for r in table(spark, folder, "embeddings")}
    ids = np.array(sorted(data))
    matrix = np.stack([data[i] for i in ids])
    found = {}
    for r in jobs.find_nearest_embeddings(spark, folder).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {i for i in data if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = matrix @ data[query]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        assert sorted(near) == list(range(1, 21))
        assert all(score == pytest.approx(data[i] @ data[query], abs=1e-12) for i, score in near.values())
        hits += len({i for i, _ in near.values()} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_urls_match_a_loop_over_the_rules(spark, folder):
    rows = {r.page_id: r for r in jobs.judge_page_urls(spark, folder).collect()}
    for page in table(spark, folder, "pages"):
        match = re.match(r".*?://([^/?#]*)([^?#]*)", page.url or "", re.S)
        host, path = (match[1], match[2]) if match else ("", "")
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        fits = []
        for rule, allow in jobs.URL_RULES:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), rule, "allow" if allow else "block"))
        r = rows[page.page_id]
        assert (r.host, r.path) == (host, path)
        if fits:
            assert (r.rule, r.verdict) == max(fits)[1:]
        else:
            assert r.rule is None and r.verdict in ("allow", "block")


def test_leaks_name_their_items(spark, folder):
    rows = jobs.find_benchmark_leaks(spark, folder).collect()
    assert {r.contaminated for r in rows} == {r.n_hit > 0 for r in rows}
    assert {r.items_sha256 for r in rows if not r.n_items} == {hashlib.sha256(b"").hexdigest()}


def test_embeddings_become_white(spark, folder):
    found = jobs.whiten_embeddings(spark, folder).toPandas()
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(wide.T, bias=True) - np.eye(4)).max() < 1e-6 and found["identity_error"].max() < 1e-9
