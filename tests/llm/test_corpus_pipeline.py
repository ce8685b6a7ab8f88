"""The whole corpus pipeline on a few rows; all texts here are made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from tillcast.llm import sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _removed string, _text_key long, shard int"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_stages_take_effect_and_keep_clashing_columns(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = prose(900, 60)
    texts = {i: prose(i) for i in range(40)} | {
        100: prose(1) + " end", 101: prose(50) + "\n" + item, 102: prose(51) + "\n" + prose(2), 103: None, 104: "",
        **{i: prose(i) + " vilely hateful slurword" * 3 for i in range(200, 230)}}
    rows = [(i, t, "en", "s", None, "own", 5, 7) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        stages[name] = {r.doc_id: r for r in kept.collect()}
    # Learned from so few texts, the classifier may reject a clean one; later stages must keep all others.
    clean = set(range(40)) & set(stages["toxicity"])
    assert not any(i >= 200 for i in stages["toxicity"]) and len(clean) >= 36 and {1, 2} <= clean
    assert stages["line_dedup"][102].text == prose(51) and stages["line_dedup"][102]._removed == "own"
    assert 100 not in stages["near_dedup"] and clean <= set(stages["near_dedup"])
    assert 101 not in stages["decontamination"] and clean <= set(stages["decontamination"])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(stages["decontamination"])


def test_shards_are_written_beside_a_column_of_that_name(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 5), 9) for i in range(10)], "doc_id long, text string, shard int")
    sharding.write_shards(docs, sharding.assign_shards(docs, 3), str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.where("shard = 9").count() == 10 and stored.select("shard_").distinct().count() == 3
