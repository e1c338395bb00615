"""Signal bytes -> physical-unit sample blocks.

``dat_blocks`` holds each ``.dat`` file as byte blocks of whole frames.  Each
block is decoded on its own (its first sample is ``byte_offset`` divided by
the frame size), in Arrow batches on the executors.  The decoded samples are
then cut at fixed block boundaries and regrouped by ``(record, block_idx)``,
so every output block has a bounded size no matter how long the record is.

Supported formats: 16 (little-endian int16, channels interleaved, -32768 =
missing) and 212 (two 12-bit samples in three bytes, -2048 = missing).
Physical value = (digital - baseline) / gain; missing samples become NaN.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from rhythmwin.session import ensure_importable, join_small, tune_for_wide_rows
from rhythmwin.settings import SIGNAL_BLOCK_SAMPLES

SUPPORTED_FORMATS = (16, 212)
# Bytes of decoded samples that a task gathers before it hands them on.
DECODED_AT_ONCE = 4 << 20

PIECE_SCHEMA = "record string, block_idx long, s long, v array<array<float>>"
COUNT_SCHEMA = "record string, byte_offset long, channel int, samples long, missing long"
SUM_SCHEMA = "record string, byte_offset long, channel int, initial long, total long"

# Bytes of a block whose sums are taken at once; each takes some 50 bytes of memory.
SUMMED_AT_ONCE = 1 << 18


class UnsupportedFormatError(ValueError):
    """A header names a signal format this decoder does not read."""


def channel_specs(headers: DataFrame, *more: str) -> DataFrame:
    """Per record: n_sig, fmt (of the first channel), gains, baselines and ``more`` columns of ``headers``."""
    return headers.select(
        "record",
        F.col("n_sig").cast("int").alias("n_sig"),
        F.col("channels")[0]["fmt"].alias("fmt"),
        F.transform("channels", lambda c: c["gain"]).alias("gains"),
        F.transform("channels", lambda c: c["baseline"].cast("double")).alias("baselines"),
        *more,
    )


def frames_in_bytes(nbytes, fmt, n_sig):
    """Whole frames (samples per channel) that ``nbytes`` of a signal file hold."""
    return (
        F.when(fmt == 16, F.floor(nbytes / (F.lit(2) * n_sig)))
        .when(fmt == 212, F.floor(F.floor(nbytes * 2 / 3) / n_sig))
        .cast("long")
    )


def signal_lengths(dat_blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """record, nbytes, have: signal length in samples from the byte count.

    Blocks are contiguous and copies share their offset, so the file size is
    the largest ``byte_offset + length``; this aggregates map-side and never
    moves signal bytes.
    """
    sizes = dat_blocks.groupBy("record").agg(
        F.max(F.col("byte_offset") + F.length("content")).alias("nbytes")
    )
    specs = channel_specs(headers).where(F.col("n_sig") > 0)
    return sizes.join(specs, "record").select(
        "record", "nbytes", frames_in_bytes(F.col("nbytes"), F.col("fmt"), F.col("n_sig")).alias("have")
    )


def known_lengths(lengths: DataFrame) -> DataFrame:
    """record and have; fails on a record whose header names an unsupported format."""
    unknown = F.raise_error(F.format_string("record %s: unsupported signal format", F.col("record"))).cast("long")
    return lengths.select("record", F.coalesce("have", unknown).alias("have"))


def _digital(content: bytes, fmt: int, n_sig: int) -> tuple[np.ndarray, np.ndarray]:
    """Digital frames (n, n_sig) and the missing mask of one block."""
    if fmt == 16:
        n = len(content) // (2 * n_sig) * n_sig
        d = np.frombuffer(content, dtype="<i2", count=n).astype(np.int32)
        missing = d == -32768
    else:
        m = len(content) // 3
        b = np.frombuffer(content, dtype=np.uint8, count=3 * m).reshape(m, 3).astype(np.int32)
        d = np.empty(2 * m, dtype=np.int32)
        d[0::2] = b[:, 0] | ((b[:, 1] & 0x0F) << 8)
        d[1::2] = b[:, 2] | ((b[:, 1] & 0xF0) << 4)
        d = np.where(d >= 2048, d - 4096, d)
        n = len(d) // n_sig * n_sig
        d = d[:n]
        missing = d == -2048
    return d.reshape(-1, n_sig), missing.reshape(-1, n_sig)


def _first_frame(byte_offset: int, fmt: int, n_sig: int) -> int:
    if fmt == 16:
        return byte_offset // (2 * n_sig)
    return (byte_offset // 3) * 2 // n_sig


def physical_values(digital: np.ndarray, missing: np.ndarray, spec: dict) -> np.ndarray:
    """Frames (n, n_sig) in physical units, float32 and channel-major; NaN where missing."""
    n_sig = spec["n_sig"]
    gains = np.asarray(spec["gains"], dtype=np.float64)[:n_sig]
    base = np.asarray(spec["baselines"], dtype=np.float64)[:n_sig]
    x = ((digital - base) / gains).astype(np.float32)
    x[missing] = np.nan
    return np.ascontiguousarray(x.T)


def _physical(row: dict) -> np.ndarray:
    """Decoded block as float32 (n_sig, n), channel-major."""
    fmt, n_sig = row["fmt"], row["n_sig"]
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"record {row['record']}: unsupported signal format {fmt}")
    return physical_values(*_digital(row["content"], fmt, n_sig), row)


def nested_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """A list of (C, L) float32 matrices as ARRAY<ARRAY<FLOAT>>."""
    outer = [0]
    inner = [0]
    flat = []
    for m in arrays:
        outer.append(outer[-1] + m.shape[0])
        for ch in m:
            inner.append(inner[-1] + len(ch))
            flat.append(ch)
    values = pa.array(np.concatenate(flat) if flat else np.empty(0, np.float32), type=pa.float32())
    inner_arr = pa.ListArray.from_arrays(pa.array(inner, pa.int32()), values)
    return pa.ListArray.from_arrays(pa.array(outer, pa.int32()), inner_arr)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one signal block in memory at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _piece_batches(batches: Iterator[pa.RecordBatch], block: int, ext: int) -> Iterator[pa.RecordBatch]:
    found: list[tuple[str, int, int, np.ndarray]] = []
    held = 0

    def pieces() -> pa.RecordBatch:
        recs, bidx, starts, mats = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(recs, pa.string()), pa.array(bidx, pa.int64()), pa.array(starts, pa.int64()), nested_arrays(mats)],
            names=["record", "block_idx", "s", "v"],
        )

    for row in chain.from_iterable(map(_rows, batches)):
        x = _physical(row)
        s0 = _first_frame(row["byte_offset"], row["fmt"], row["n_sig"])
        s1 = s0 + x.shape[1]
        if s1 <= s0:
            continue
        # Output block t covers [t*block, (t+1)*block + ext).
        for t in range(max(0, (s0 - ext) // block - 1), (s1 - 1) // block + 1):
            lo, hi = max(s0, t * block), min(s1, (t + 1) * block + ext)
            if lo < hi:
                found.append((row["record"], t, lo, x[:, lo - s0 : hi - s0]))
        held += x.nbytes
        if found and held >= DECODED_AT_ONCE:
            yield pieces()
            found, held = [], 0
    if found:
        yield pieces()


def _with_specs(dat_blocks: DataFrame, headers: DataFrame) -> DataFrame:
    tune_for_wide_rows(dat_blocks.sparkSession)
    specs = channel_specs(headers).where(F.col("n_sig") > 0)
    return join_small(
        dat_blocks.select("record", "byte_offset", "content"), specs, "record"
    )


def decode_pieces(
    dat_blocks: DataFrame, headers: DataFrame, block: int = SIGNAL_BLOCK_SAMPLES, ext: int = 0
) -> DataFrame:
    """Decoded samples of every byte block, cut at output block boundaries.

    Columns: record, block_idx, s (first sample), v (channel-major floats).
    With ``ext > 0`` samples within ``ext`` after a block's end are also
    given to that block, so a window starting in it can be sliced locally.
    """
    if not 0 <= ext <= block:
        raise ValueError("the block extension must lie between 0 and the block size")
    ensure_importable(dat_blocks.sparkSession)
    rows = _with_specs(dat_blocks, headers)
    return rows.mapInArrow(lambda it: _piece_batches(it, block, ext), PIECE_SCHEMA)


def assemble_blocks(pieces: DataFrame, block: int = SIGNAL_BLOCK_SAMPLES) -> DataFrame:
    """Concatenate the pieces of each (record, block_idx) in sample order.

    Copies of a byte block give pieces with the same first sample; only one
    is kept.  Output: record, block_idx, start_sample, values.
    """
    grouped = pieces.groupBy("record", "block_idx").agg(
        F.array_sort(F.collect_list(F.struct("s", "v"))).alias("p")
    )
    distinct = F.filter("p", lambda q, i: (i == 0) | (F.get(F.col("p"), i - 1)["s"] != q["s"]))
    n_ch = F.size(F.col("p")[0]["v"])
    values = F.transform(
        F.sequence(F.lit(0), n_ch - 1),
        lambda c: F.flatten(F.transform("p", lambda q: F.get(q["v"], c))),
    )
    return grouped.select("record", "block_idx", distinct.alias("p")).select(
        "record", "block_idx", (F.col("block_idx") * F.lit(block)).alias("start_sample"),
        values.alias("values"),
    )


def decode_signal_blocks(
    dat_blocks: DataFrame, headers: DataFrame, block: int = SIGNAL_BLOCK_SAMPLES, ext: int = 0
) -> DataFrame:
    """Physical-unit sample blocks: record, block_idx, start_sample, values.

    ``values`` holds one float array per channel; a block covers ``block``
    samples (the last one shorter), plus up to ``ext`` following samples.
    """
    return assemble_blocks(decode_pieces(dat_blocks, headers, block, ext), block)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"record": [], "byte_offset": [], "channel": [], "samples": [], "missing": []}
        for row in _rows(batch):
            x = _physical(row)
            nan = np.isnan(x).sum(axis=1)
            for c in range(x.shape[0]):
                out["record"].append(row["record"])
                out["byte_offset"].append(row["byte_offset"])
                out["channel"].append(c)
                out["samples"].append(x.shape[1])
                out["missing"].append(int(nan[c]))
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [("record", pa.string()), ("byte_offset", pa.int64()), ("channel", pa.int32()),
                 ("samples", pa.int64()), ("missing", pa.int64())]
            ),
        )


def missing_sample_share(dat_blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Missing (lead-off) samples per record and channel.

    Each byte block is decoded where it lies and only counts leave the task;
    copies of a block are counted once.
    """
    ensure_importable(dat_blocks.sparkSession)
    counts = _with_specs(dat_blocks, headers).mapInArrow(_count_batches, COUNT_SCHEMA)
    unique = counts.groupBy("record", "byte_offset", "channel").agg(
        F.max("samples").alias("samples"), F.max("missing").alias("missing")
    )
    return (
        unique.groupBy("record", "channel")
        .agg(F.sum("samples").alias("samples"), F.sum("missing").alias("missing"))
        .select(
            "record", "channel", "samples", "missing",
            F.when(F.col("samples") > 0, F.col("missing") / F.col("samples")).alias("share"),
        )
    )


# ---------------------------------------------------------------- windows

# Bytes of a signal file whose windows one task cuts.
WINDOW_PART_BYTES = 1 << 20
# Samples per row of the format table that windows are joined to.
FORMAT_SPAN_SAMPLES = 1 << 22


def first_byte(sample, fmt, n_sig):
    """Where the bytes of a frame begin (for format 212, those of the sample pair that it begins in)."""
    return F.when(fmt == 16, sample * n_sig * 2).otherwise(F.floor(sample * n_sig / 2) * 3).cast("long")


def _cut(windows: pa.Table, blocks: pa.Table, columns: list[str]) -> pa.Table:
    """``columns`` of the windows of one part of a signal file, in order, with their samples ``x``, decoded at once."""
    windows = windows.sort_by("start_sample")
    rows = windows.to_pylist()
    if not rows:
        return windows.select(columns).append_column("x", nested_arrays([]))
    spec = rows[0]
    fmt, n_sig = spec["fmt"], spec["n_sig"]
    lo, hi = min(r["lo"] for r in rows), max(r["hi"] for r in rows)
    content, held = bytearray(hi - lo), lo
    for offset, piece in sorted(zip(blocks["byte_offset"].to_pylist(), blocks["content"].to_pylist(), strict=True)):
        if offset > held:
            break
        first, end = max(lo, offset), min(hi, offset + len(piece))
        if first < end:
            content[first - lo : end - lo] = piece[first - offset : end - offset]
            held = max(held, end)
    if held < hi:
        raise ValueError(f"record {spec['record']}: windows need the signal up to byte {hi}, but it holds bytes from {lo} to {held}")
    # An odd sample may begin in the middle of a pair; whole frames follow it.
    sample = lo // 2 if fmt == 16 else lo // 3 * 2
    skip = -sample % n_sig if fmt == 212 else 0
    digital, missing = _digital(bytes(content), fmt, 1)
    count = (len(digital) - skip) // n_sig
    shape = lambda a: a[skip : skip + count * n_sig].reshape(count, n_sig)
    x = physical_values(shape(digital), shape(missing), spec)
    frame = (sample + skip) // n_sig
    cut = [x[:, r["start_sample"] - frame : r["end_sample"] - frame] for r in rows]
    return windows.select(columns).append_column("x", nested_arrays(cut))


def cut_signal_windows(
    windows: DataFrame, dat_blocks: DataFrame, headers: DataFrame, longest: int,
    carry: tuple[str, ...] = (), part_bytes: int = WINDOW_PART_BYTES,
) -> DataFrame:
    """record, start_sample, ``carry`` and the samples ``x`` (one list per channel) of every window.

    ``windows``: record, start_sample, end_sample and ``carry``; ``longest``: the
    most bytes that a window takes.  Signal files are dealt to parts by byte offset, so
    each raw byte is shuffled once or, near a part's start, twice; a task decodes
    its part and cuts the windows that begin in it.  No step gathers a record.
    """
    ensure_importable(windows.sparkSession)
    tune_for_wide_rows(windows.sparkSession)
    part_bytes = max(part_bytes, longest)
    columns = ["record", "start_sample", *carry]
    schema = StructType([*windows.select(*columns).schema, StructField("x", ArrayType(ArrayType(FloatType())))])
    # The format table has a row for each span of a record, so that this join
    # spreads a very long record too.
    span = F.floor(F.col("start_sample") / F.lit(FORMAT_SPAN_SAMPLES))
    spans = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest("sig_len", F.lit(0)) / F.lit(FORMAT_SPAN_SAMPLES))))
    specs = channel_specs(headers, "sig_len").select("*", spans.alias("span")).drop("sig_len")
    placed = join_small(windows.select(*columns, "end_sample", span.alias("span")), specs, ["record", "span"]).drop("span")
    fmt, n_sig = F.col("fmt"), F.col("n_sig")
    supported = F.when(fmt.isin(*SUPPORTED_FORMATS), first_byte(F.col("start_sample"), fmt, n_sig)).otherwise(
        F.raise_error(F.format_string("record %s: unsupported signal format", "record")).cast("long")
    )
    after = F.when(fmt == 16, F.col("end_sample") * n_sig * 2).otherwise(F.ceil(F.col("end_sample") * n_sig / 2) * 3)
    placed = placed.withColumn("lo", supported).withColumn("hi", after.cast("long")).withColumn("part", F.floor(F.col("lo") / part_bytes))
    last = F.floor((F.col("byte_offset") + F.length("content") - 1) / part_bytes)
    first = F.greatest(F.floor((F.col("byte_offset") - longest) / part_bytes), F.lit(0))
    blocks = dat_blocks.where(F.length("content") > 0).select("record", "byte_offset", "content", F.explode(F.sequence(first, last)).alias("part"))
    wanted = join_small(blocks, placed.select("record", "part").distinct(), ["record", "part"], "left_semi")
    return placed.groupBy("record", "part").cogroup(wanted.groupBy("record", "part")).applyInArrow(lambda w, b: _cut(w, b, columns), schema)


# ---------------------------------------------------------------- integrity


def _byte_values(content: bytes, offset: int, fmt: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """What each byte adds to digital samples: (sample positions in the file, values).

    A sample is a sum over its bytes, the sign bit counting negative, so bytes of
    one sample may lie in different blocks.
    """
    b = np.frombuffer(content, np.uint8).astype(np.int64)
    at = offset + np.arange(len(b))
    if fmt == 16:
        high = at % 2 == 1
        return [(at // 2, np.where(high, (b << 8) - ((b >> 7) << 16), b))]
    group, part = at // 3, at % 3
    middle = part == 1
    low, high = b[middle] & 15, b[middle] >> 4
    nibble = lambda n: ((n & 7) << 8) - ((n >> 3) << 11)
    return [
        (2 * group[~middle] + (part[~middle] == 2), b[~middle]),
        (2 * group[middle], nibble(low)),
        (2 * group[middle] + 1, nibble(high)),
    ]


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in _rows(batch):
            fmt, n_sig = row["fmt"], row["n_sig"]
            if fmt not in SUPPORTED_FORMATS:
                raise UnsupportedFormatError(f"record {row['record']}: unsupported signal format {fmt}")
            initial, total = np.zeros(n_sig), np.zeros(n_sig)
            content, offset = row["content"], row["byte_offset"]
            parts = (_byte_values(content[at : at + SUMMED_AT_ONCE], offset + at, fmt) for at in range(0, len(content), SUMMED_AT_ONCE))
            for sample, value in chain.from_iterable(parts):
                whole = sample < row["have"] * n_sig
                total += np.bincount(sample[whole] % n_sig, value[whole], n_sig)
                first = whole & (sample < n_sig)
                initial += np.bincount(sample[first], value[first], n_sig)
            out += [(row["record"], row["byte_offset"], c, int(initial[c]), int(total[c])) for c in range(n_sig)]
        names = ("record", "byte_offset", "channel", "initial", "total")
        types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        columns = zip(*out, strict=True) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def verify_integrity(dat_blocks: DataFrame, headers: DataFrame, lengths: DataFrame) -> DataFrame:
    """Every channel's stored samples against the length, first value and checksum of its header.

    ``lengths``: record and have, as :func:`signal_lengths` gives them.  One row per
    channel of ``headers``: record, channel, expected, samples, first_ok,
    checksum_ok (null without samples) and intact.  Bytes are summed up where
    they lie, in any order and cut anywhere; copies of a block count once.
    """
    ensure_importable(dat_blocks.sparkSession)
    lengths = lengths.select("record", "have")
    rows = join_small(_with_specs(dat_blocks, headers), lengths, "record").select("record", "byte_offset", "content", "fmt", "n_sig", "have")
    blocks = rows.mapInArrow(_sum_batches, SUM_SCHEMA).groupBy("record", "byte_offset", "channel").agg(F.first("initial").alias("initial"), F.first("total").alias("total"))
    sums = blocks.groupBy("record", "channel").agg(F.sum("initial").alias("_initial"), F.sum("total").alias("_total"))
    channels = headers.select("record", F.col("sig_len").alias("expected"), F.posexplode("channels").alias("channel", "spec"))
    samples = F.coalesce("have", F.lit(0)).cast("long")
    agrees = lambda test: F.when(F.col("samples") > 0, F.coalesce(test, F.lit(False)))
    return (
        channels.join(lengths, "record", "left").join(sums, ["record", "channel"], "left")
        .withColumn("samples", samples)
        .withColumn("first_ok", agrees(F.col("_initial") == F.col("spec.initial")))
        .withColumn("checksum_ok", agrees(F.pmod(F.col("_total") - F.col("spec.checksum"), F.lit(65536)) == 0))
        .select(
            "record", "channel", "expected", "samples", "first_ok", "checksum_ok",
            F.coalesce((F.col("samples") == F.col("expected")) & F.col("first_ok") & F.col("checksum_ok"), F.lit(False)).alias("intact"),
        )
    )
