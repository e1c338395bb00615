"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rhythmwin.session import shared_dir

#: Characters that separate words and lines: blank, tab, LF, VT, FF, CR.
WHITESPACE = r"\x20\x09-\x0D"
#: A key is common if it has more than this part of the rows of a join.
COMMON_KEYS = 4096


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The folder is deleted when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def with_text_hash(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, and ``text_hash``, which tells rows with the same doc_id apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text ``dropped`` (doc_id, text_hash) names; same columns."""
    dropped = dropped.select(F.col("doc_id").alias("_dropped"), F.col("text_hash").alias("_dropped_text")).distinct()
    return docs.join(dropped, (F.col("doc_id") == F.col("_dropped")) & (F.xxhash64("text") == F.col("_dropped_text")), "left_anti")


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], times: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each of its ``keys``.

    times: column of ``facts`` with the number of rows that have the key.  A key
    with more than one in COMMON_KEYS of all those rows is dealt over several
    tasks by its rows' other columns, so none gets them all.  There are fewer than COMMON_KEYS such
    keys, so they can be broadcast.  ``facts`` is read three times: store it first.
    """
    share = (facts.agg(F.sum(times)).first()[0] or 0) // COMMON_KEYS + 1
    pieces = F.ceil(F.col(times) / share).cast("int")
    common = facts.where(F.col(times) > share).select(*keys, pieces.alias("_pieces"))
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_pieces", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn("_piece", piece).drop("_pieces")
    copies = facts.withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return dealt.join(copies, [*keys, "_piece"]).drop("_piece")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white characters; null and empty texts have none."""
    runs = F.regexp_replace(text, f"[^{WHITESPACE}]+", "x")
    return F.coalesce(F.length(F.regexp_replace(runs, f"[{WHITESPACE}]+", "")), F.lit(0)).cast("long")


def with_running_total(rows: DataFrame, order: list[Column], value: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are range-partitioned, each partition is summed, the partition sums
    (one small row each) are accumulated, and every partition then adds up its
    own rows.  No task sees more than its range.
    """
    spark = rows.sparkSession
    ranged = stored(
        rows.repartitionByRange(shuffle_partitions(spark), *order).withColumn("_range", F.spark_partition_id())
    )
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_offset")
    )
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(before, F.col("_offset") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("_range", "_offset")
    )


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts whose ``text`` column has about ``most`` bytes, or one longer text.

    Tasks that hold many small objects for each word stay within bounded memory.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // most)) + 1
        for first, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if first < end:
                yield batch.slice(first, end - first)
