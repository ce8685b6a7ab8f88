"""Near copies of lines against brute force; all texts here are made up for the tests."""

import random

from tillcast.llm import line_dedup


def changed(line, words, rng, mark):
    """The line with some of its words replaced by words that no other line has."""
    places = rng.sample(range(len(line)), words)
    return [f"{mark}x{i}" if i in places else w for i, w in enumerate(line)]


def test_lines_of_all_sizes_equal_brute_force(spark):
    rng = random.Random(4)
    lines = []
    for n, size in enumerate([3, 9, 30, 44, 47, 48, 50, 59, 61, 120, 300]):
        line = [f"v{rng.randrange(900)}" for _ in range(size)]
        lines += [line] + [changed(line, size * share // 100, rng, f"n{n}s{share}") for share in (0, 9, 10, 11, 12, 14)]
        lines.append(line[:size * 81 // 100])
    rng.shuffle(lines)
    sets = [set(line) for line in lines]
    want = {i for i, b in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for a in sets[:i])}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == want


def test_pairs_grow_with_a_group_of_near_copies_not_with_its_square(spark, monkeypatch):
    rng, copies, pairs = random.Random(7), 60, []
    first = [f"w{i}" for i in range(60)]
    lines = [first] + [changed(first, 3, rng, f"c{c}") for c in range(1, copies)]
    compare = line_dedup.later_of_similar

    def counted(found, *rest):
        pairs.append(found.distinct().count())
        return compare(found, *rest)

    monkeypatch.setattr(line_dedup, "later_of_similar", counted)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == set(range(1, copies))
    assert sum(pairs) < 6 * copies
