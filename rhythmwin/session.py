"""Session-level helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on a dimension-like table (one row per record, run or subject)
# that may be broadcast to every task, by the optimizer's size estimate.
# Beyond it the join is left to a shuffle, which Spark's adaptive execution
# may still turn into a broadcast once the real size is known.
BROADCAST_MAX_BYTES = 64 << 20
# Row bound used where no size estimate is available.
BROADCAST_MAX_ROWS = 2_000_000

# Rows with signals are wide (tens of kilobytes), so readers and Arrow hand-offs
# use small batches to keep per-task memory flat.  Tasks that write a few folders
# keep a file open in each instead of sorting the rows by folder first.  Windows
# take many times the bytes of their compressed files and shuffled signals, by which
# Spark sizes tasks; smaller shares keep all cores busy to the end.
WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": ("4096", "256"),
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "256"),
    "spark.sql.maxConcurrentOutputFileWriters": ("0", "16"),
    "spark.sql.files.maxPartitionBytes": ("128MB", "16MB"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("64MB", "16MB"),
}
# Neighbouring windows share most of their samples; this codec finds such
# repeats across rows.
WINDOW_COMPRESSION = "zstd"


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Set these values, unless the session already changed them."""
    for key, (default, wide) in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, wide)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stage tables and lineage cuts go below it, so they survive the loss of
    any executor.  The setting is read from the session and never invented
    here: a job without a shared folder cannot write durable output.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # The session's table warehouse is the other cluster-wide location a
        # session names; it is used when no checkpoint folder is configured.
        value = spark.conf.get("spark.sql.warehouse.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder of the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/lineage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no job runs), if available.

    Without cost-based statistics Spark keeps the scanned size through
    filters, projections and aggregates, so the estimate bounds the result
    from above.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    # py4j hands a Scala BigInt over as a Python int, older bridges as an object.
    return int(size) if isinstance(size, int) else int(str(size.toString()))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is known to be small enough to send to every task."""
    size = estimated_bytes(df)
    if size is not None:
        return size <= max_bytes
    return df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join a large table to a per-record or per-run table.

    The small side is broadcast only when its size is known to be below
    ``max_bytes``; otherwise the join shuffles both sides.
    """
    side = F.broadcast(small) if fits_broadcast(small, max_bytes) else small
    return big.join(side, on, how)


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per Spark application.

    Operators that run Python on executors (Arrow batch decoders, chunk
    writers, model scoring) call this before building their plan.  The zip
    is built on the driver and distributed by Spark itself.
    """
    import tempfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    ship_package(spark, tempfile.mkdtemp(prefix="rhythmwin-") + "/rhythmwin.zip")
    _SHIPPED.add(app)


def ship_package(spark: SparkSession, zip_path: str) -> None:
    """Make this package importable in Python workers by adding it as a zip.

    The zip is written to ``zip_path`` on the driver and distributed by Spark.
    """
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(zip_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, for any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
