"""Persisted stage tables (index, splits, segments, manifest).

Each stage overwrites its table and the next stage reads it back, which also
cuts the lineage between stages.  Reading a table that was never written
fails with the name of the stage that produces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rhythmwin.session import path_exists

# Which stage writes which table, in pipeline order.
STAGE_TABLES = {
    "index": "index",
    "splits": "splits",
    "segments": "segments",
    "manifest": "manifest",
    "signal_lengths": "signal_lengths",
    "missing_samples": "missing_samples",
}


class MissingStageError(RuntimeError):
    """A stage's input table is absent."""


@dataclass(frozen=True)
class StageStore:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table) + "/_SUCCESS")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the table read back."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def write_ordered(self, table: str, df: DataFrame, order: tuple[str, ...]) -> DataFrame:
        """Overwrite ``table`` with ``df`` sorted by ``order`` over all its files.

        Returns one row per file: table_name, file_no (from 0 in the table's
        order), rows, and the text columns of ``order`` in its first and last row.
        """
        df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(self.path(table))
        text = [c for c in order if isinstance(df.schema[c].dataType, StringType)]
        key = F.struct(*order)
        files = (
            self.spark.read.schema(df.schema).parquet(self.path(table))
            .groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("first"), F.max(key).alias("last"))
        )
        keys = [F.array(*[F.col(f"{end}.{c}") for c in text]).alias(f"{end}_key") for end in ("first", "last")]
        number = F.row_number().over(Window.orderBy("first", "last", "file")) - 1  # files are few
        return files.select(F.lit(table).alias("table_name"), number.alias("file_no"), "rows", *keys)

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            producer = next((s for s, t in STAGE_TABLES.items() if t == table), table)
            raise MissingStageError(
                f"table {table!r} is missing under {self.root}: run the {producer!r} stage first"
            )
        return self.spark.read.parquet(self.path(table))
