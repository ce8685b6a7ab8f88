"""Quality counts and shared lines against plain Python; all texts here are made up for the test."""

import re

import pytest

from tillcast.llm import quality

SCHEMA = "doc_id long, text string, source string, kept string, row_id int"
BODY = "the quick brown fox jumps over one lazy dog near site number {0} while counting {0} sheep"
FOOTER = "All rights  reserved by the Host"
ROWS = (
    [(i, BODY.format(i) + f"\n{FOOTER}\n", "a", "x", 1) for i in range(12)]
    + [(100, BODY.format(100) + "\nall RIGHTS reserved by the host", "b", None, 2)]
    + [(i, BODY.format(200) + "\nA copied line", "c", "x", 1) for i in range(200, 215)]
    + [(300, FOOTER + "\n" + "short rest of only a few more words here", "a", "x", 1), (301, None, "a", None, None),
       (302, "", None, "", 0), (303, "a b c d e f a b c d e f\n\n \na b\na b\r\na b", "d", "x", 1),
       (None, "é中 \U0001F600 #*$%&|<>\tx\x0bend\n" * 40000, None, "x", 1), (303, BODY.format(1), "a", "x", 1)]
)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_counts_equal_plain_python(docs):
    got = quality.judge_documents(docs).select("doc_id", *quality.COUNTS, "base_failed").collect()
    want = [(r[0], *counts(r[1])) for r in ROWS]
    assert sorted(map(repr, (tuple(r)[:-1] for r in got))) == sorted(map(repr, want))
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)


def test_a_line_is_shared_only_within_a_host_and_between_different_texts(docs):
    got = {(r.doc_id, r.host): r for r in quality.judge_documents(docs).collect()}
    assert all(got[i, "a"].shared_lines == [1] and got[i, "a"].shared_words == 6 and got[i, "a"].kept for i in range(12))
    assert got[100, "b"].shared_lines == [] and got[210, "c"].shared_lines == []
    assert got[300, "a"].shared_lines == [0] and not got[300, "a"].kept
    assert not got[301, "a"].kept and not got[302, ""].kept


def test_cleaned_documents_lose_shared_lines_and_keep_their_columns(spark, docs):
    clean = quality.clean_documents(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.where("doc_id < 300").collect()}
    assert texts[3] == BODY.format(3) + "\n" and texts[210] == BODY.format(200) + "\nA copied line" and len(texts) == 28
    assert quality.clean_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_limit_grows_with_the_host(docs):
    got = quality.judge_documents(docs, share=0.99).where("host = 'a'")
    assert all(r.shared_lines == [] for r in got.collect())
