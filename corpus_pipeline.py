"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact and near duplicates; the rest is mixed to the
sources' target weights and packed into sequences of tokens.  Each stage works
on all that its predecessor kept, which is written as Parquet in the cluster's
shared folder and read again.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmwin.llm import exact_dedup, mixing, packing, shingle_join, toxicity
from rhythmwin.llm.common import corpus_table, stored
from rhythmwin.llm.corpus_jobs import TOXIC_FROM, tokenizer_json


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not scored as toxic, learnt from all ``labels`` of the folder."""
    model = toxicity.train_on(toxicity.training_texts(docs, corpus_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The longest of the documents that are equal apart from white space."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return shingle_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 tokens: one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder and return the packed sequences.

    Null and empty texts pass the filters and take no words of the mix; repeated
    rows count each until the exact copies go.  Further columns are kept up to the
    last stage.  An empty table gives an empty result.
    """
    docs = corpus_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
