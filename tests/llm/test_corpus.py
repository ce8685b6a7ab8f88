"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

import hashlib
import itertools
import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tillcast.llm import (decontamination, exact_dedup, language_model, line_dedup, near_dedup, pieces, secrets,
                          sharding, token_files, toxicity)

SCHEMA = "doc_id long, text string, keep_id string"
WORDS = [f"w{i}" for i in range(400)]


def prose(first, n=60):
    return " ".join(WORDS[first:first + n])


ROWS = [
    (1, prose(0), "x"), (2, prose(0).upper(), None), (3, prose(0)[:-4] + " end", "y"), (4, prose(100), "z"), (5, None, "n"), (6, "", "e"),
    (7, "one two", "s"), (8, "One two", "s"), (9, prose(100) + "\n" + prose(200, 30) + "\n" + prose(0, 59), "l"), (9, prose(300), "again"),
    (10, prose(300), "r"), (10, prose(300), "r"), (None, "no id here at all", "q"), (11, "é中 \U0001F600\tx\n\n" * 300, "long"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_shards_are_even_and_slots_gapless(docs, empty):
    for n in (1, 5, 24):
        placed = sharding.assign_shards(docs, n, seed=3).collect()
        by_shard = [sorted(r.slot for r in placed if r.shard == s) for s in range(n)]
        assert all(slots == list(range(len(slots))) for slots in by_shard)
        assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert sharding.assign_shards(empty, 4).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 7, 100, 1013])
def test_the_permutation_hits_every_place_once(spark, rows):
    placed = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 5).alias("p")).collect()
    assert sorted(r.p for r in placed) == list(range(rows))


def test_exact_copies_ignore_the_case_of_ascii_letters_only(docs, empty):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found = exact_dedup.group_copies(docs, bucket_bytes=100).collect()
    assert len(found) == len(ROWS)
    for r in found:
        group = [(i, low(t)) for i, t, _ in ROWS if hashlib.sha256(low(t).encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(group) and r.keep_id == max((i for i, _ in group if i is not None), default=None)
    assert exact_dedup.group_copies(empty).count() == 0


def test_the_directory_splits_only_overfull_buckets():
    slots = exact_dedup.split_directory({0: 5, 1: 5, 2: 9, 3: 0}, capacity=10, deepest=2)
    assert slots == [(0, 2, 0), (1, 1, 1), (2, 2, 2), (3, 1, 1)]


def test_secrets_equal_a_plain_search(spark):
    texts = ['PASSWORD = "abc_def9" then token: ab', "é" * 5 + "api-key secret:: x", "AKIA" + "A1" * 9 + " AKIA1", "f" * 30 + " " + "a" * 23,
             "secret: token: abcdefgh", None, "", "ghp_" + "a1" * 18]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.find_secrets(rows).collect():
        want = sorted((m.start(), k, m.end()) for k, rule in enumerate(secrets.RULES)
                      for m in re.finditer(rule.pattern, texts[r.doc_id] or "") if len(m[rule.group]) >= rule.shortest)
        kinds = [rule.kind for rule in secrets.RULES]
        assert [(s.start, kinds.index(s.kind), s.end) for s in r.secrets] == want


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = [(i, t) for i, t, _ in ROWS]
    parent = list(range(len(rows)))
    find = lambda n: n if parent[n] == n else find(parent[n])
    for a, b in itertools.combinations(range(len(rows)), 2):
        x, y = shingles(rows[a][1], 4), shingles(rows[b][1], 4)
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            parent[find(a)] = find(b)
    smallest = {find(n): min((rows[m][0] for m in range(len(rows)) if find(m) == find(n) and rows[m][0] is not None), default=None)
                for n in range(len(rows))}
    want = sorted((str(i), len(shingles(t, 4)), str(smallest[find(n)])) for n, (i, t) in enumerate(rows))
    found = near_dedup.near_duplicates(docs, width=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == want
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_lines_go_and_clean_documents_stay(docs, empty):
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    texts = {(r.doc_id, r.keep_id): r.text for r in kept.collect()}
    assert texts[9, "l"] == prose(200, 30) and (2, None) not in texts and (3, "y") not in texts
    assert texts[1, "x"] == prose(0) and texts[5, "n"] is None and texts[7, "s"] == "one two"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_are_compared_like_long_ones(spark):
    texts = ["All rights reserved.\n\n%s\nred green blue" % prose(0, 4), "all  rights reserved.\n\n无空格的一行\nred green",
             "无空格的一行\n%s\n%s\n\nend" % (prose(0, 5), prose(1, 4))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(rows).collect()} == {1: [0], 2: [0, 1, 2]}


def test_leaks_are_found_with_edits_and_nothing_else(spark, docs, empty):
    passage = prose(105, 30)
    bench = spark.createDataFrame([(1, passage), (2, passage.replace("w110", "v110").upper()), (3, "tiny"), (4, None), (5, prose(350, 40))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.leaked_passages(docs, bench).collect()}
    assert found == {(4, 1, 0), (9, 1, 0), (4, 2, 1), (9, 2, 1)}
    assert decontamination.drop_leaks(docs, bench).where("doc_id = 4 or keep_id = 'l'").count() == 0
    assert decontamination.drop_leaks(docs, bench).count() == len(ROWS) - 2
    assert decontamination.leaked_passages(empty, bench).count() == 0


def test_short_items_are_found_with_all_their_edits(spark):
    items = ["which river is the longest one", "capital of peru now?", "red planet"]
    copies = ["whixh river is thx longest xne", "capixal of pexu now?", "red plxnet"]  # 3, 2 and 1 edits
    too_far = ["whixh rixer is thx longest xne", "capixal of pexu nxw?", "rxd plxnet"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(0, 9)} {t} {prose(50, 9)}" for t in copies + too_far]
    found = decontamination.leaked_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(0, 0, 3), (1, 1, 2), (2, 2, 1)}


def test_toxicity_is_learned_from_other_documents(spark, empty):
    rows = [(i, prose(i % 300, 20) + (" dreadful" if i % 4 == 0 else ""), None) for i in range(400)]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    weights, bias = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, weights, bias).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in held)
    assert toxicity.drop_toxic(empty, labels).count() == 0
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 400


def test_scores_count_every_token(docs, empty):
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == len(ROWS)
    learned = sum(len((t or "").split()) + 1 for i, t, _ in ROWS if i is None or zlib.crc32(str(i).encode()) % 5 != 1)
    assert {r.train_tokens for r in rows} == {learned} and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert language_model.score_documents(empty).count() == 0


def test_every_pair_seen_twice_counts_however_rare_it_is(spark):
    texts = ["rare pair", "rare pair", "rare other"] + ["common words " * 20000] * 2 + ["rare pair", "pair rare"]
    ids = [i for i in range(40) if not language_model.is_held_out(i)][:5] + [i for i in range(40) if language_model.is_held_out(i)][:2]
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_documents(rows).collect()}
    tokens, types = 80011, 6  # rare, pair, other, common, words and the end
    plain = lambda n: (n - 0.5) / (tokens + 1)
    # "pair" was followed by the end twice; what that leaves goes to all other words.
    price = (0.5 / 2) / (1 - plain(5))
    assert scores[ids[5]] == pytest.approx(math.log10(plain(3) * (1.5 / 3) * (1.5 / 2)))
    # "rare" was never followed by the end.
    price_rare = (1.5 / 3) / (1 - plain(2))
    assert scores[ids[6]] == pytest.approx(math.log10(plain(2) * price * plain(3) * price_rare * plain(5)))


def test_token_files_come_back_in_order(spark, docs, folder, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    token_files.write_token_ids(docs, os.path.join(folder, "byte_bpe_50k.json"), str(tmp_path / "ids"))
    stored = token_files.read_token_ids(spark, str(tmp_path / "ids"))
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t, _ in ROWS)
    assert sorted(r.ids for r in stored.collect()) == want
    at = 0
    for r in sorted(token_files.digests(stored).collect(), key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    assert token_files.read_token_ids(spark, str(tmp_path / "ids"), [4]).count() == 1


def test_pieces_equal_the_library_and_decode(docs, folder):
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(docs, path)
    rows = encoded.collect()
    assert all(r.restored for r in rows)
    assert sorted(r.piece_ids for r in rows) == sorted(library.encode(t or "") for _, t, _ in ROWS)
    assert sorted(r.text for r in pieces.decode_documents(encoded, path).collect()) == sorted(t or "" for _, t, _ in ROWS)
