"""Exact and line dedup, shards, source mixing and URL rules against brute force.

All rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from rhythmwin.llm.exact_dedup import exact_duplicates, without_duplicates
from rhythmwin.llm.line_dedup import remove_repeated_lines
from rhythmwin.llm.mixing import mix_sources, mixed_documents
from rhythmwin.llm.sharding import assign_shards
from rhythmwin.llm.url_filter import digest_array, judge_urls, probe

DOCS = "doc_id long, text string, source string, n int, count string, key string"


def rows(texts, sources=("a", "b", None)):
    return [(i, t, sources[i % len(sources)], i, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    common = ["one two  three", "one two three", "onetwothree\n", " \t\r\n", "", None, "Ä ö 漢 字", "Äö漢字"]
    long = " ".join(f"w{i}" for i in range(20_000))
    return common * 9 + ["hot copy"] * 150 + [f"text number {i} " * (i % 7) for i in range(200)] + [long, long + "\x0b"]


def test_exact_duplicates_match_brute_force(spark, texts):
    data = rows(texts)
    groups = defaultdict(list)
    for i, t, *_ in data:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    out = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(data, DOCS)).collect()}
    assert len(out) == len(data)
    for normal, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            r = out[i]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), i == keep)
            assert r.text_sha256 == hashlib.sha256(normal.encode()).hexdigest()


def test_without_duplicates_keeps_columns_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 1, "x", "k"), (2, "ab", "s", 2, "x", "k"), (None, "a  b", "s", 3, "x", "k")], DOCS)
    marked = exact_duplicates(docs).collect()
    assert [(r.doc_id, r.keep_id, r.kept) for r in marked if r.kept] == [(None, None, True)]
    assert without_duplicates(docs).columns == docs.columns
    assert without_duplicates(docs.limit(0)).count() == 0


def test_copy_with_a_repeated_id_goes_alone(spark):
    docs = spark.createDataFrame([(0, "a"), (1, "a"), (1, "b"), (2, "c d"), (2, "cd")], "doc_id long, text string")
    assert sorted(map(tuple, without_duplicates(docs).collect())) == [(0, "a"), (1, "b"), (2, "c d")]


def brute_lines(data, n):
    seen, out = {}, {}
    for i, t, *_ in sorted(data):
        lines = (t or "").split("\n")
        gone = set()
        for k in range(len(lines) - n + 1):
            window = tuple(lines[k : k + n])
            first = seen.setdefault(window, (i, k))
            if first[0] != i or k >= first[1] + n:
                gone |= set(range(k, k + n))
        out[i] = t if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_repeated_lines_match_brute_force(spark):
    body = "a\nb\nc\nd\ne"
    texts = [body, "x\n" + body + "\ny", "a\nb", "b\nc\nd\nq", None, "", "z\nz\nz\nz\nz\nz", "a\nb\nc\n" * 40, "\n\n\n\n", body]
    data = rows(texts)
    docs = spark.createDataFrame(data, DOCS)
    out = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert out == brute_lines(data, 3) and out[6] == "z\nz\nz"
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_shards_are_balanced_and_slots_gapless(spark, texts):
    data = rows(texts[:-2] + [f"filler {i} " * 40 for i in range(2000)])
    out = assign_shards(spark.createDataFrame(data, DOCS), 8).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(data)))
    load, slots = Counter(), defaultdict(list)
    for r in out:
        raw = (data[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(load) == set(range(8)) and max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_that_overfills_a_shard_is_split(spark):
    data = rows(["common text " * 20] * 600 + [f"{i} " * 60 for i in range(600)] + [None, ""])
    out = assign_shards(spark.createDataFrame(data, DOCS), 4).collect()
    load = Counter()
    for r in out:
        load[r.shard] += r.size
    assert max(load.values()) < 1.1 * min(load.values())
    assert assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0


def test_common_text_stays_in_one_shard_over_several_ranges(spark):
    data = rows(["common text"] * 900 + [f"{i} " * 30 for i in range(1500)])
    out = assign_shards(spark.createDataFrame(data, DOCS), 4).collect()
    common = [r for r in out if r.doc_id < 900]
    assert len({r.shard for r in common}) == 1
    assert max(Counter(r.range for r in common).values()) < 100


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        capped = {s for s in free if level * weight[s] > most * sizes[s]}
        if not capped:
            return target | {s: level * weight[s] for s in free}
        for s in capped:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= capped
    return target


def test_mix_meets_targets_exactly_and_reruns_agree(spark, texts):
    names = ["a", "b", "c", "é", "z", None, "tiny"]
    data = [(i, t, names[min(i % 23, 6)], i, "x", None) for i, t in enumerate(texts)]
    sizes = Counter()
    for _, t, s, *_ in data:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    docs = spark.createDataFrame(data, DOCS)
    out = mix_sources(docs).collect()
    taken, want = Counter(), brute_targets(sizes)
    for r in out:
        source = data[r.doc_id][2]
        taken[source] += r.taken
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", data[r.doc_id][1] or ""))
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in out)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == Counter({r.doc_id: r.taken for r in out if r.taken})
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.where("text is null")).count() == 0


def test_url_rules(spark):
    rules = [("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False)]
    urls = {
        "http://a.example.ORG/es/4?x": ("a.example.org", "/es/4", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://notexample.org": ("notexample.org", "", None, "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://com/fr/?/de/": ("com", "/fr/", "com/fr/", "allow"),
        "http://b.com/de": ("b.com", "/de", None, "allow"),
        "http://a?b://c.org/": ("a", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    out = judge_urls(pages, "url", rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in out} == urls
    assert judge_urls(pages.limit(0), "url", rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, "url", [], default="block").collect()} == {"block"}


def test_equal_digests_are_told_apart_by_text():
    array = digest_array([("org/", True), ("com/", False)])
    array["digest"] = array["digest"][0] = digest_array([("net/", True)])["digest"][0]
    assert probe(array, [b"net/", b"other/"]).tolist() == [-1, -1]


def test_repeated_rows_at_the_cut_share_what_is_left(spark):
    rows = [(7, "one two three four five six seven", s) for s in ("a", "b", None) for _ in range(9)] + [(i, "x y", "b") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.source: 0 for r in docs.collect()}
    for r in mix_sources(docs).collect():
        taken[r.source] += r.taken
    words = dict.fromkeys(taken, 0)
    for r in mixed_documents(docs).collect():
        words[r.source] += len(r.text.split())
    assert words == taken and all(words.values())
