"""Resampling against plain Python; all texts here are made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from tillcast.llm import resampling

SCHEMA = "doc_id long, text string, weight string, rank int"
RANDOM = random.Random(7)
PLAIN = ["till", "shop", "Ünit", "sum", "42", "x" * 90, "café", "中文"]
TARGET = ["proof", "lemma", "sum", "42"]
ROWS = ([(i, " ".join(RANDOM.choices(PLAIN + TARGET * (i % 3), k=15 + i % 20)) + "!", "w", 1) for i in range(150)]
        + [(7, None, None, None), (None, "no id, yet " * 10, "w", 1), (900, "", "w", 1), (901, "Same-text, " * 12, "w", 1),
           (901, "Same-text, " * 12, "w", 1), (-5, "long word " + "Ab9" * 500_000 + " sum" * 30, "w", 1)])
ITEMS = [("Lemma: the SUM of 42 proofs",), (None,), ("proof, proof; lemma",)]


def features(text, run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def expected(rows, items, run=1, size=10000, percent=10):
    bucket = lambda f: zlib.crc32(f.encode()) % size
    s, t = [0] * size, [0] * size
    for text, total in [(r[1], s) for r in rows] + [(i[0], t) for i in items]:
        for f in features(text, run)[1]:
            total[bucket(f)] += 1
    big_s, big_t = sum(s), sum(t)
    out, pool = [], []
    for doc_id, text, *_ in rows:
        n, found = features(text, run)
        weight = sum(math.floor(1000 * math.log((t[b] + 1.0) * (big_s + size) / ((s[b] + 1.0) * (big_t + size)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if n >= 20:
            pool.append(out[-1])
    pool.sort(key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(pool[:percent * len(pool) // 100], 1):
        row[4] = rank
    return sorted(map(repr, map(tuple, out)))


@pytest.mark.parametrize("run,percent", [(1, 10), (2, 60)])
def test_draw_equals_plain_python(spark, run, percent):
    docs, items = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(ITEMS, "text string")
    got = resampling.resample(docs, items, percent, run)
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected(ROWS, ITEMS, run, percent=percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame(ROWS[:30], SCHEMA)
    assert resampling.resample(none, docs).count() == 0
    assert sorted(repr(tuple(r)) for r in resampling.resample(docs, none).collect()) == expected(ROWS[:30], [])


def test_radix_ranks_sort_any_longs(spark):
    values = [(RANDOM.choice([0, 5, -3, 2**62, -2**63, 2**63 - 1, None]), RANDOM.randrange(-2000, 2000)) for _ in range(500)]
    ranked = resampling.radix_ranked(spark.createDataFrame(values, "a long, b long").repartition(7), ["a", "b"]).collect()
    low = -2**63
    assert sorted(r.rank for r in ranked) == list(range(1, 501))
    ordered = [(low if r.a is None else r.a, r.b) for r in sorted(ranked, key=lambda r: r.rank)]
    assert ordered == sorted(ordered)
    same = resampling.radix_ranked(spark.createDataFrame([(1,)] * 5, "a long").repartition(3), ["a"]).collect()
    assert sorted(r.rank for r in same) == [1, 2, 3, 4, 5]


def test_crc32_of_spans():
    data = np.frombuffer(b"till" * 60, np.uint8)
    starts, ends = np.array([0, 3, 5, 9, 0]), np.array([4, 3, 200, 10, 240])
    got = resampling.crc32_of_spans(data, starts, ends)
    assert [int(c) for c in got] == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
