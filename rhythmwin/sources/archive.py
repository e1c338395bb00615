"""Access to the raw archive tables of one deployment.

An archive folder holds one Parquet table per raw input:

* ``record_lines``  lines of the record list file
* ``record_files``  listing of the raw folder (path, size, modification time)
* ``header_files``  text of every ``.hea`` header
* ``subject_meta``  the subject metadata sheet
* ``annotations``   decoded annotation files, one row per annotation
* ``dat_blocks``    byte blocks of the ``.dat`` signal files
* ``train_runs``, ``step_log``, ``predictions``  training-run logs and outputs
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "record_lines",
    "record_files",
    "header_files",
    "subject_meta",
    "annotations",
    "dat_blocks",
    "train_runs",
    "step_log",
    "predictions",
)


@dataclass(frozen=True)
class Archive:
    """Lazy handles on the raw tables below ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown archive table {name!r}")
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def fingerprint(self, tables: tuple[str, ...] = RAW_TABLES) -> str:
        """Digest of the file names, sizes and modification times of ``tables``.

        Stored beside derived data, so output built from other input is not
        taken for current.  Only the file listing is read.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for name in sorted(tables):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{name}.parquet")
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                parts.append(f"{name}:absent")
                continue
            files = fs.listFiles(path, True)
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
