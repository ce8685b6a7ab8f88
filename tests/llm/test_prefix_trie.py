"""The conversation trie against plain Python; all turns here are made up for the test."""

import hashlib
import random

import pytest

from tillcast.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, path int, words string"


def expected(convs):
    """Nodes of {conv_id: [(role, text), ...]} by enumerating every beginning."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    kids = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in kids[p]) or 1
        saved[p] = sum(saved[q] for q in kids[p]) + ((len(members[p]) - 1) * len(p[-1][1].split()) if p else 0)
    out = []
    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(p))
        out.append((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(kids[p]), leaves[p], saved[p],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(convs):
    return [(c, i, role or None, text or None, 1, "w") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def many(seed, size, fan, longest):
    r = random.Random(seed)
    return {c * 7919 % 100_003: [("user" if i % 2 == 0 else "", f"turn {r.randrange(fan)} text" * r.randrange(2)) for i in range(r.randrange(longest))]
            for c in range(size)}


@pytest.mark.parametrize("stretch,convs", [
    (1 << 16, many(1, 300, 3, 6)), (7, many(2, 300, 3, 6)), (1, many(3, 120, 2, 9)), (40, many(4, 500, 300, 3)),
    (50, {c: [("user", "same")] * 5 for c in range(40)} | {99: [("user", "same")] * 700}),
])
def test_nodes_equal_plain_python(spark, monkeypatch, stretch, convs):
    monkeypatch.setattr(trie, "ID_RANGE", 5000)
    turns = spark.createDataFrame(rows_of(convs), SCHEMA)
    named = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = trie.prefix_trie(turns, named, stretch).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(convs)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", 0, ""), (1, 0, "user", "second", 0, ""), (2, 5, "user", "first", 0, ""),
            (2, 5, "user", "first", 0, ""), (None, 1, "user", "nobody's", 0, ""), (3, 1, None, None, 0, ""), (4, 1, "", "", 0, "")]
    got = sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == expected({1: [("user", "first"), ("user", "second")], 2: [("user", "first")] * 2, 3: [("", "")], 4: [("", "")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_layouts_hold_every_byte():
    root = trie.Node(b"")
    for i in random.Random(5).sample(range(256), 256):
        root.insert(bytes([i, 1]), i)
    assert [root.child(i).end for i in range(256)] == list(range(256))
    assert trie.shared_length(b"abcd", b"abxd!") == 2 and trie.shared_length(b"", b"a") == 0 and trie.shared_length(b"ab", b"abc") == 2
