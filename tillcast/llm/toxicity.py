"""Toxicity scores from weak supervision.

Labelled documents only suggest voters: words and word beginnings that mark toxic texts, each
also as a pattern that asks for repetition. Voters that fire together are merged. A generative
model then estimates from agreements alone how often each voter fires on toxic and on clean
texts, and its posteriors are the targets of a linear classifier over many more features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chunks import mix, stretches
from tillcast.llm.text import filled

#: The most labelled documents to learn from, the ones with the smallest id hashes.
MOST_LABELLED = 20_000
FEATURE_BITS = 20
BEGINNINGS = (3, 4, 5, 6, 7, 8, 10)
#: A feature also exists as "at least this often in the text".
OFTEN = 3
FEATURES, VOTERS = 5_000, 600
TOGETHER_FROM = 0.6
#: Votes of so many documents are multiplied at a time.
ROW_BLOCK = 2_000


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row, feature) of a stretch of texts at a time; ``wanted`` marks features to keep."""
    for part in stretches(texts):
        length = part.ends - part.starts
        rows, found = [], []
        for longest in (None, *BEGINNINGS):
            slot = (part.hashes(longest) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            keep = np.ones(len(slot), bool) if longest is None else length > longest
            if wanted is not None:
                keep &= wanted[slot] | wanted[slot ^ 1]
            rows.append(part.row[keep])
            found.append(slot[keep] & ~1)
        keys, times = np.unique((np.concatenate(rows) << FEATURE_BITS) + np.concatenate(found), return_counts=True)
        keys = np.concatenate((keys, keys[times >= OFTEN] + 1))
        yield part.first, keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, row, feature in features(batch.column("text")):
            np.add.at(totals, (toxic[first + row], feature), 1)
    used = np.flatnonzero(totals.sum(axis=0) > 1)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used].astype(np.int64)), pa.array(totals[1, used].astype(np.int64))],
                                     ["feature", "clean", "toxic"])


def _chosen(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, lists = batch.column("toxic").to_pylist(), [[] for _ in range(len(batch))]
            for first, row, feature in features(batch.column("text"), wanted):
                for r, f in zip(row[wanted[feature]], feature[wanted[feature]]):
                    lists[first + r].append(int(f))
            yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array(lists, pa.list_(pa.int32()))], ["toxic", "features"])
    return run


def merge_voters(row: np.ndarray, voter: np.ndarray, prior: np.ndarray, width: int) -> np.ndarray:
    """A group for every voter; voters whose votes correlate among documents of one class share one.

    Votes are pairs (row, voter), sorted by row. Their products are summed over blocks of rows.
    """
    groups = np.arange(width)
    together = np.zeros((2, width, width))
    for first in range(0, len(prior), ROW_BLOCK):
        some = slice(*np.searchsorted(row, (first, first + ROW_BLOCK)))
        votes = np.zeros((min(ROW_BLOCK, len(prior) - first), width))
        votes[row[some] - first, voter[some]] = 1
        weight = prior[first:first + ROW_BLOCK, None]
        together += (votes * weight).T @ votes, (votes * (1 - weight)).T @ votes
    for products, total in zip(together, (prior.sum(), (1 - prior).sum())):
        mean = np.diag(products) / total
        covariance = products / total - np.outer(mean, mean)
        deviation = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
        for a, b in np.argwhere(np.triu(covariance / np.outer(deviation, deviation), 1) > TOGETHER_FROM):
            groups[groups == groups[b]] = groups[a]
    return groups


def label_model(row: np.ndarray, voter: np.ndarray, n: int, width: int, rounds: int = 50) -> np.ndarray:
    """The posterior chance of each of ``n`` documents to be toxic, given only which voters fired.

    Expectation maximisation over two classes with a firing rate for each voter and class,
    started from documents on which any voter fired.
    """
    posterior = np.where(np.bincount(row, minlength=n) > 0, 0.9, 0.02)
    groups = np.unique(merge_voters(row, voter, posterior, width), return_inverse=True)[1]
    width = groups.max(initial=0) + 1
    row, voter = np.divmod(np.unique(row * width + groups[voter]), width)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 0.999)
        toxic, clean = ((np.bincount(voter, w[row], width) + 0.1) / (w.sum() + 1) for w in (posterior, 1 - posterior))
        silent = np.log((1 - toxic) / (1 - clean))
        score = np.log(share / (1 - share)) + silent.sum() + np.bincount(row, (np.log(toxic / clean) - silent)[voter], n)
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def fit_linear(row: np.ndarray, column: np.ndarray, target: np.ndarray, width: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features with soft targets, by accelerated gradient steps."""
    n, weights, bias = len(target), np.zeros(width), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    # The curvature along a feature is at most a quarter of the features that its texts hold.
    ahead, step = weights.copy(), 4 * n / np.maximum(1, np.bincount(column, np.bincount(row, minlength=n)[row], width))
    for t in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, ahead[column], n), -30, 30)))
        error = chance - target
        new = ahead - step * (np.bincount(column, error[row], width) / n + 1e-5 * ahead)
        ahead, weights = new + t / (t + 3) * (new - weights), new
        bias -= error.mean()
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, most_features: int = FEATURES, most_voters: int = VOTERS) -> tuple[np.ndarray, float]:
    """Feature weights and bias learned from documents named in ``labels`` (doc_id, toxic).

    Uses at most MOST_LABELLED of them. Null labels are ignored; of contradicting labels the
    toxic one counts. Without examples of both classes all weights are 0. The classifier uses the
    ``most_features`` features that tell the classes apart best, the label model ``most_voters``.
    """
    named = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    sample = (docs.select("doc_id", filled("text").alias("text")).join(F.broadcast(named), "doc_id")
              .select("text", "toxic").repartition(8).persist())
    counts = (sample.mapInArrow(_counted, "feature long, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << FEATURE_BITS)
    if len(totals) < 2:
        sample.unpersist()
        return weights, 4.0 if 1 in totals else -4.0
    feature, clean, toxic = (counts[c].to_numpy() for c in ("feature", "clean", "toxic"))
    rate_toxic, rate_clean = toxic / totals[1], clean / totals[0]
    pooled = (toxic + clean) / (totals[0] + totals[1])
    tell = (rate_toxic - rate_clean) / np.sqrt(pooled * (1 - pooled) * (1 / totals[1] + 1 / totals[0]) + 1e-9)
    best = feature[np.argsort(-np.abs(tell), kind="stable")[:most_features]]
    marks = (tell > 4) & (toxic > 4 * clean)
    voters = feature[marks][np.argsort(-tell[marks], kind="stable")[:most_voters]]
    wanted = np.zeros(1 << FEATURE_BITS, bool)
    wanted[best] = wanted[voters] = True
    held = sample.mapInArrow(_chosen(wanted), "toxic int, features array<int>").select("features").toArrow().column("features")
    sample.unpersist()
    n = len(held)
    row = np.repeat(np.arange(n), pc.list_value_length(held).to_numpy())
    column = pc.list_flatten(held).to_numpy().astype(np.int64)
    seat = np.full(1 << FEATURE_BITS, -1)
    seat[voters] = np.arange(len(voters))
    fired = seat[column] >= 0
    target = label_model(row[fired], seat[column[fired]], n, max(1, len(voters)))
    own = np.flatnonzero(wanted)
    fitted, bias = fit_linear(row, np.searchsorted(own, column), target, len(own))
    weights[own] = fitted
    return weights, bias


def _scored(weights: np.ndarray, bias: float):
    wanted = weights != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(len(batch), bias)
            for first, row, feature in features(batch.column("text"), wanted):
                total[first:] += np.bincount(row, weights[feature], len(batch) - first)
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(score)],
                                             ["doc_id", "text_key", "score"])
    return run


def toxicity_scores(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id, text_key and score (0 to 1) of every row; null texts score like empty ones."""
    texts = docs.select("doc_id", filled("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    return texts.mapInArrow(_scored(weights, bias), "doc_id long, text_key long, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, never used for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, all columns, that score below ``least``."""
    weights, bias = fit(docs, labels.where(~held_out()))
    toxic = (toxicity_scores(docs, weights, bias).where(F.col("score") >= least)
             .select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct())
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["_doc_id"])
                     & (F.xxhash64(filled("text")) == toxic["_text_key"]), "left_anti")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, learned without a fifth of the ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights, bias = fit(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out()))
    return toxicity_scores(docs, weights, bias).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
