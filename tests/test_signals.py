import random
import re
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rhythmwin.sources import signals
from rhythmwin.sources.inventory import parse_headers
from rhythmwin.sources.signals import cut_signal_windows, decode_signal_blocks, missing_sample_share, signal_lengths, verify_integrity

BLOCKS = "record string, file_name string, byte_offset bigint, content binary"


def headers(spark, rows):
    return parse_headers(spark.createDataFrame(rows, "path string, content string"))


def fmt212(samples):
    out = bytearray()
    for a, b in zip(samples[0::2], samples[1::2]):
        a &= 0xFFF
        b &= 0xFFF
        out += bytes([a & 0xFF, ((a >> 8) & 0x0F) | ((b >> 8) << 4), b & 0xFF])
    return bytes(out)


def test_decode_format_16_from_literal_bytes(spark):
    # Made-up two-channel header: gain 200 with baseline 10, and gain 0 (= 200) with adc_zero 0.
    h = headers(spark, [("raw/101.hea", "101 2 100 4\r\n101.dat 16 200(10)/mV 16 0 0 0 0 ch A\n101.dat 16 0/mV 16 0 0 0 0 ch B\n\n")])
    digital = [210, 0, 410, -200, -32768, 200, 10, 400]
    content = struct.pack("<8h", *digital)
    blocks = spark.createDataFrame([("101", "101.dat", 0, content[:8]), ("101", "101.dat", 8, content[8:])], BLOCKS)
    got = decode_signal_blocks(blocks, h, block=16).first()
    a, b = got["values"]
    assert a[:2] == [1.0, 2.0] and np.isnan(a[2]) and a[3] == 0.0
    assert b == [0.0, -1.0, 1.0, 2.0]


def test_decode_format_212_and_missing_share(spark):
    h = headers(spark, [("raw/7.hea", "7 2 250.0 3\n7.dat 212 100/mV 12 0 0 0 0 I\n7.dat 212 100/mV 12 0 0 0 0 II\n")])
    digital = [100, -100, -2048, 2047, 0, -1]
    blocks = spark.createDataFrame([("7", "7.dat", 0, fmt212(digital))], BLOCKS)
    a, b = decode_signal_blocks(blocks, h, block=8).first()["values"]
    assert a[0] == 1.0 and np.isnan(a[1]) and a[2] == 0.0
    assert b == [-1.0, 20.47, -0.01] or np.allclose(b, [-1.0, 20.47, -0.01])
    share = {r.channel: (r.samples, r.missing) for r in missing_sample_share(blocks, h).collect()}
    assert share == {0: (3, 1), 1: (3, 0)}


def test_decoded_samples_leave_in_small_batches():
    """A large batch of signal blocks is decoded and handed on piece by piece."""
    names = ["record", "byte_offset", "content", "n_sig", "fmt", "gains", "baselines"]
    rows = [["1", i * 1_000_000, bytes(1_000_000), 1, 16, [200.0], [0.0]] for i in range(20)]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
    found = list(signals._piece_batches(iter([batch]), 65_536, 0))
    assert sum(len(s) for b in found for v in b["v"].to_pylist() for s in v) == 10_000_000
    assert max(b.nbytes for b in found) < 8_000_000


def test_checksums_need_little_memory():
    """Sums over a long signal block take a few bytes of memory for each of its bytes."""
    content = struct.pack("<2h", 3, -1) * 2_000_000
    row = {"record": "1", "byte_offset": 0, "content": content, "fmt": 16, "n_sig": 2, "have": 2_000_000}
    batch = pa.RecordBatch.from_pylist([row])
    tracemalloc.start()
    (sums,) = signals._sum_batches(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums.select(["initial", "total"]).to_pylist() == [{"initial": 3, "total": 6_000_000}, {"initial": -1, "total": -2_000_000}]
    assert peak < 5 * len(content)


def stored_signal(record, fmt, n_sig, frames, cuts):
    """A made-up signal file in byte blocks cut anywhere: header row, blocks and digital frames."""
    rng = np.random.default_rng(int(record))
    digital = rng.integers(-2000, 2000, (frames, n_sig))
    flat = digital.ravel().tolist()
    raw = struct.pack(f"<{len(flat)}h", *flat) if fmt == 16 else fmt212([*flat, 0][: len(flat) + len(flat) % 2])
    lines = [f"{record}.dat {fmt} 100({c}) 16 0 0 0 0 ch {c}" for c in range(n_sig)]
    edges = sorted({0, len(raw), *(cuts.randrange(len(raw)) for _ in range(25))})
    header = (f"raw/{record}.hea", "\n".join([f"{record} {n_sig} 10 {frames}", *lines]))
    return header, [(record, "x.dat", a, raw[a:b]) for a, b in zip(edges, edges[1:])], digital


@pytest.mark.parametrize("part_bytes", [1, 1000, 1 << 20])
def test_windows_are_cut_across_parts_and_blocks(spark, part_bytes):
    cuts, texts, blocks, wanted, want = random.Random(part_bytes), [], [], [], {}
    for record, fmt, n_sig in [("500", 16, 2), ("501", 212, 2), ("502", 212, 3), ("503", 212, 1), ("504", 16, 3)]:
        header, own, digital = stored_signal(record, fmt, n_sig, 1001, cuts)
        texts.append(header)
        blocks += own + own[:3]  # copied blocks
        for start in [*range(0, 960, 7), 1001 - 41]:
            wanted.append((record, start, start + 41, f"w{start}"))
            want[record, start] = (f"w{start}", (digital[start : start + 41] - np.arange(n_sig)).T / 100)
    texts.append(("raw/505.hea", "505 1 10 100\n505.dat 16 100 16 0 0 0 0 no windows"))
    windows = spark.createDataFrame(wanted, "record string, start_sample long, end_sample long, tag string")
    found = cut_signal_windows(windows, spark.createDataFrame(blocks, BLOCKS), headers(spark, texts), 41 * 6 + 6, ("tag",), part_bytes).collect()
    assert len(found) == len(want)
    for r in found:
        tag, x = want[r.record, r.start_sample]
        assert r.tag == tag and np.allclose(r.x, x, atol=1e-5)


def test_windows_beyond_the_signal_fail(spark):
    header, blocks, _ = stored_signal("500", 16, 1, 100, random.Random(1))
    windows = spark.createDataFrame([("500", 80, 101)], "record string, start_sample long, end_sample long")
    with pytest.raises(Exception, match="windows need the signal up to byte 202"):
        cut_signal_windows(windows, spark.createDataFrame(blocks, BLOCKS), headers(spark, [header]), 50).collect()


def test_cutting_windows_never_gathers_a_record(spark):
    """Without broadcasts, raw bytes are shuffled by part of a file, and no decoded samples are."""
    header, blocks, _ = stored_signal("500", 16, 1, 100, random.Random(1))
    windows = spark.createDataFrame([("500", 0, 20)], "record string, start_sample long, end_sample long")
    h, b = headers(spark, [header]), spark.createDataFrame(blocks, BLOCKS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("rhythmwin.session.fits_broadcast", lambda *_: False)
        plan = cut_signal_windows(windows, b, h, 50)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)}
    assert keys == {"record, span", "record, part"} and "Broadcast" not in plan


def test_integrity_does_not_depend_on_how_files_are_cut(spark):
    rng = np.random.default_rng(9)
    cuts = random.Random(9)
    texts, blocks, changed, want = [], [], [], []
    for record, fmt, n_sig, frames in [("201", 16, 3, 500), ("202", 212, 2, 501), ("203", 212, 1, 40), ("204", 16, 1, 1)]:
        low, high = (-32768, 32767) if fmt == 16 else (-2048, 2047)
        digital = rng.integers(low, high, (frames, n_sig), endpoint=True)
        sums, flat = digital.sum(0), digital.ravel().tolist()
        raw = struct.pack(f"<{len(flat)}h", *flat) if fmt == 16 else fmt212(flat)
        lines = [f"{record}.dat {fmt} 200 16 0 {digital[0, c]} {(sums[c] + 32768) % 65536 - 32768} 0 ch {c}" for c in range(n_sig)]
        texts.append((f"raw/{record}.hea", "\n".join([f"{record} {n_sig} 100 {frames}", *lines])))
        edges = sorted({0, len(raw), *(cuts.randrange(len(raw)) for _ in range(9))})
        pieces = [(record, "x.dat", a, raw[a:b]) for a, b in zip(edges, edges[1:])]
        blocks += pieces + pieces[:2]  # copied blocks count once
        changed.append((record, "x.dat", 0, bytes([raw[0] ^ 1]) + raw[1:]))
        want += [(record, c, frames, frames, True, True, True) for c in range(n_sig)]
    texts.append(("raw/205.hea", "205 1 100 77\n205.dat 16 200 16 0 5 6 0 no signal"))
    h = headers(spark, texts)

    def check(rows):
        table = spark.createDataFrame(rows, BLOCKS)
        return sorted(map(tuple, verify_integrity(table, h, signal_lengths(table, h)).collect()))

    silent = ("205", 0, 77, 0, None, None, False)
    assert check(blocks) == [*want, silent]
    assert [r[6] for r in check(changed)] == [w[1] != 0 for w in want] + [False]
    assert [r[3:] for r in check([b for b in blocks if b[0] != "204"]) if r[0] == "204"] == [(0, None, None, False)]
