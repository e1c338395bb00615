"""URL filter: allow and block rules in a sorted array of 64-bit digests.

A rule names a host and a path prefix, written as one string such as
``example.org/es/``.  It covers the host and its subdomains.  The rules are
written once as an array sorted by the xxhash of their text; Spark ships that
file to the executors, where every task maps it into memory.  A URL is judged
by hashing the rules that could cover it (host suffixes by path prefixes),
finding all digests of a batch with one vectorised binary search, and
comparing the stored strings, so a digest collision never decides.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmwin.session import ensure_importable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest_array(rules: Iterable[tuple[str, bool]]) -> np.ndarray:
    """The rules as an array of (digest, path length, allow, text), sorted by digest."""
    rows = {rule.encode(): allow for rule, allow in rules}
    width = max(map(len, rows), default=1)
    array = np.array(
        [(xxhash.xxh64_intdigest(r), len(r) - len(r.partition(b"/")[0]), allow, r) for r, allow in rows.items()],
        dtype=[("digest", "<u8"), ("path", "<i4"), ("allow", "?"), ("text", f"S{max(width, 1)}")],
    )
    return array[np.argsort(array["digest"], kind="stable")]


def probe(array: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each text its index in the array, or -1."""
    digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
    wanted = np.array(texts, dtype=object)
    at = np.searchsorted(array["digest"], digests)
    found = np.full(len(texts), -1)
    open_ = np.arange(len(texts))
    while len(open_):  # a further turn only where different texts share a digest
        open_ = open_[at[open_] < len(array)]
        open_ = open_[array["digest"][at[open_]] == digests[open_]]
        same = array["text"][at[open_]].astype(object) == wanted[open_]
        found[open_[same]] = at[open_[same]]
        open_ = open_[~same]
        at[open_] += 1
    return found


def judge(array: np.ndarray, hosts: Iterable[str], paths: Iterable[str], default: str) -> pd.DataFrame:
    """The longest rule that covers each URL and its verdict."""
    lengths = np.unique(array["path"]).tolist()
    texts: list[bytes] = []
    owner: list[int] = []
    count = 0
    for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        count = i + 1
        labels = host.encode().split(b".")
        raw = path.encode()
        for k in range(len(labels)):
            suffix = b".".join(labels[k:])
            texts += [suffix + raw[:n] for n in lengths if n <= len(raw)]
        owner += [i] * (len(texts) - len(owner))
    found = probe(array, texts)
    best: dict[int, tuple[int, int]] = {}
    for k in np.flatnonzero(found >= 0).tolist():
        best[owner[k]] = max(best.get(owner[k], (-1, -1)), (len(texts[k]), int(found[k])))
    out = pd.DataFrame({"rule": [None] * count, "verdict": [default] * count}, dtype=object)
    for i, (_, at) in best.items():
        out.loc[i] = [array["text"][at].decode(), "allow" if array["allow"][at] else "block"]
    return out


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, bool]]) -> str:
    """Write the digest array and hand it to Spark for distribution; returns its file name."""
    name = f"url-rules-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    np.save(path, digest_array(rules))
    spark.sparkContext.addFile(path)
    return name


def judge_urls(urls: DataFrame, url: str, rules: Iterable[tuple[str, bool]], default: str = "allow") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict.

    rules: (host and path prefix, whether it allows); a configuration that the
    caller holds in memory.  Of several rules that cover a URL the longest
    wins; a URL that none covers gets ``default`` and a null rule.  Null URLs
    and those without ``://`` have an empty host and path.  Columns of the input
    that are named like a result column are replaced.
    """
    spark = urls.sparkSession
    ensure_importable(spark)
    name = ship_rules(spark, rules)

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        array = np.load(SparkFiles.get(name), mmap_mode="r")
        for hosts, paths in batches:
            yield judge(array, hosts, paths, default)

    address = F.col(f"`{url}`")
    judged = urls.select(
        *[urls[c] for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")],
        url_host(address).alias("host"),
        url_path(address).alias("path"),
    ).withColumn("_judged", verdicts("host", "path"))
    return judged.select(
        *[c for c in judged.columns if c != "_judged"], F.col("_judged.rule").alias("rule"), F.col("_judged.verdict").alias("verdict")
    )
