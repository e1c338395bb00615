"""Toxicity, nearest neighbours, packing and the pipeline. All rows here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rhythmwin.llm import toxicity
from rhythmwin.llm.neighbours import nearest_neighbours
from rhythmwin.llm.packing import WordIds, pack_documents, sequences


def sentences(rng, toxic):
    words = ["tavo", "mirel", "konas", "belu", "sorin", "valde", "perun", "lisk", "andar", "moreti"]
    insults = ["glorbhead", "snivelrat", "dungwort"]  # invented insults
    lines = [[rng.choice(words) for _ in range(rng.randrange(4, 12))] for _ in range(rng.randrange(1, 6))]
    if toxic:
        word = rng.choice(insults)
        cut = rng.randrange(1, len(word))
        word = rng.choice([word, word[:cut] + "-" + word[cut:], word[:cut] + "x" + word[cut:], " ".join(word)])
        rng.choice(lines).extend(["you", word])
    return ". ".join(" ".join(x) for x in lines) + "."


def test_toxicity_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(sentences(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    model = toxicity.train(pd.DataFrame(rows[:600], columns=["text", "toxic"]))
    tests = [(i, t, y) for i, (t, y) in enumerate(rows[600:])]
    odd = [(1000, None, 0), (1001, "", 0), (1002, "  ", 0), (1003, "mirel belu " * 30_000, 0)]
    docs = spark.createDataFrame(tests + odd, "doc_id long, text string, toxic int")
    out = toxicity.score_toxicity(docs, model).collect()
    right = sum((r._toxicity >= 0.5) == r.toxic for r in out)
    assert right >= 0.95 * len(out) and all(0 <= r._toxicity <= 1 for r in out)
    assert all(r._toxicity < 0.5 for r in out if r.doc_id >= 1000)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    only = toxicity.train(pd.DataFrame({"text": ["a"], "toxic": [0]}))
    assert toxicity.score_toxicity(docs, only).where("_toxicity >= 0.3").count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    vectors[50:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (5004, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    found = 0
    for q, part in out.groupby("query_id"):
        part = part.sort_values("rank")
        scores = vectors @ vectors[q]
        assert part["rank"].tolist() == list(range(1, 21)) and q not in part["vec_id"].tolist()
        assert np.allclose(part["score"], scores[part["vec_id"]])
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        found += len({i for _, i in best} & set(part["vec_id"]))
    assert out["query_id"].nunique() == 150 and found >= 0.9 * 150 * 20
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few, 20).count() == 6


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_few_clustered_vectors_are_verified(spark, lengths):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((50, 64))
    vectors = centres[rng.integers(0, 50, 20_000)] + 0.2 * rng.standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "mixed":
        vectors *= 2.0 ** rng.integers(-6, 1, len(vectors))[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(vectors)), "embedding": vectors.tolist()}))
    out = nearest_neighbours(table, table.where("vec_id % 100 = 0"), 20).toPandas()
    found = 0
    for q, part in out.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found += len(set(np.argsort(-scores)[:20]) & set(part["vec_id"]))
    assert found >= 0.9 * 200 * 20
    assert out.groupby("query_id")["verified"].first().mean() < len(vectors) / 5


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_packing_is_an_exact_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    texts = [None, "", "  \n", "Hello, WORLD's 42nd day!", "naïve Ärger İstanbul ﬁne ½ éte", "漢字かな 🙂 <|endoftext|> x", "it's we'LL a b c"]
    texts += [f"word{i} and more words " * (i * 7) for i in range(120)] + ["long text, indeed " * 4000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, tokenizer, length=256)
    out = pieces.collect()
    want = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows)
    whole = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole.setdefault((r.sequence_id * 256 + r.offset - r.start, r.doc_id), []).extend(r.ids)
    assert sorted(whole.values()) == want
    lengths = [len(r.ids) for r in sequences(pieces).orderBy("sequence_id").collect()]
    assert set(lengths[:-1]) == {256} and sum(lengths) == sum(map(len, want))
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_words_of_many_texts_are_split_at_once(tokenizer):
    words = WordIds(tokenizer)
    split, calls = words.parts.split, []
    words.parts.split = lambda text: calls.append(text) or split(text)
    texts = [f"Word{i}, it's  {chr(c)}X{chr(c)}y " for i, c in enumerate([*range(0x250), 0x301, 0x3A3, 0x2019, 0x6F22, 0x1F642])]
    texts += [None, "", " \n", "<|endoftext|>", "a<|endoftext|>b"]
    found = words.of_texts(pa.array(texts), 1).to_pylist()
    plain = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, words.dtype).tolist() for x in found] == [[*ids, 1] for ids in plain]
    assert len(calls) == 1
    for odd in ([None], [""], ["\u6f22"]):
        assert len(words.of_texts(pa.array(odd, pa.string()), 1)) == 1


def test_pipeline_drops_all_that_counts_as_toxic(spark, monkeypatch, tmp_path):
    import corpus_pipeline
    from rhythmwin.llm.corpus_jobs import TOXIC_FROM

    scores = [0.0, 0.29, TOXIC_FROM, 0.4, 0.49, 0.5, 1.0]
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "train_on", lambda texts: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, model: docs.withColumn("_toxicity", F.col("text").cast("double")))
    docs = spark.createDataFrame([(i, str(s)) for i, s in enumerate(scores)], "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_pipeline_stages_keep_the_columns(spark, tokenizer, tmp_path):
    import corpus_pipeline

    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(80)] + [None, ""]
    texts += texts[:5] + [texts[6] + " more", "you dungwort " * 3]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, int(i == len(texts) - 1)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path)), str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(81), len(texts) - 1]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed <= set(range(80)) and len(packed) >= 60


@pytest.mark.parametrize("size", [0, 60])
def test_pipeline_takes_clashing_columns_and_empty_tables(spark, tokenizer, tmp_path, size):
    import corpus_pipeline

    rng = random.Random(8)
    more = ["key", "n", "size", "chunk", "component", "left", "taken", "shard", "tokens", "label", "toxic", "text_hash"]
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(40)), rng.choice(["a", "b", None]), *[i] * len(more)) for i in range(size)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} long" for c in more)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, int(i < 2)) for i in range(size)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert bool(corpus_pipeline.run(spark, str(tmp_path)).count()) == bool(size)
