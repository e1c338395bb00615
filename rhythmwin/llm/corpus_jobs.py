"""Jobs over a corpus folder: each applies one operator to a whole table.

Every job takes (spark, folder), where the folder holds the tables
``documents``, ``embeddings``, ``pages``, ``labels`` and ``benchmark`` as Parquet, and returns
a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmwin.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    neighbours,
    packing,
    sharding,
    shingle_join,
    suffix_dedup,
    toxicity,
    url_filter,
    whitening,
)
from rhythmwin.llm.common import corpus_table

#: Host and path prefix, and whether the rule allows.
URL_RULES = (
    ("org/", True),
    ("example.org/es/", False),
    ("example.org/en/1", False),
    ("com/fr/", True),
    ("com/de/", False),
)


#: Documents that are scored as toxic from this value on.
TOXIC_FROM = 0.3


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file; by default the word tokenizer in the folder TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def held_out():
    """A quarter of the documents, from whose labels nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = corpus_table(spark, folder, "labels")
    return toxicity.train_on(toxicity.training_texts(documents, labels, ~held_out()))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    documents = corpus_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, documents, folder))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def pack_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), tokenizer_json()).drop("ids")


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicates(corpus_table(spark, folder, "documents"))


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return suffix_dedup.repeated_substrings(corpus_table(spark, folder, "documents")).drop("spans")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(corpus_table(spark, folder, "documents"))


def mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    return exact_dedup.exact_duplicates(corpus_table(spark, folder, "documents"))


def assign_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    shards = sharding.assign_shards(corpus_table(spark, folder, "documents"), shards=8)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mixed = mixing.mix_sources(corpus_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.benchmark_passages(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its four main components, each with variance one."""
    vectors = corpus_table(spark, folder, "embeddings")
    found = whitening.whitened(vectors.select("vec_id", whitening.quantised(F.col("embedding")).alias("x")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
