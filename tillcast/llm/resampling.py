"""Importance resampling: draw the documents that look most like a target collection.

Words and runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the corpus; a document's weight is the sum over its features.
Gumbel noise from the document's id turns the highest scores into a random draw without
replacement. Scores are ranked by a radix sort: one stable counting pass for each digit of the
score and the id, from the lowest digit up. A pass moves narrow rows once and needs only counts to
know every row's new place, so equal scores or a frequent digit never gather in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.chunks import stretches
from tillcast.llm.text import filled
from tillcast.session import materialize

BUCKETS = 10_000
#: Each sorting pass orders by this many bits and counts at most 2 to this power digits.
DIGIT_BITS = 12
#: Rows that one task orders at a time in a sorting pass.
BLOCK_BITS = 19

_POLYNOMIAL = np.uint32(0xEDB88320)
_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ _POLYNOMIAL, _TABLE >> 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = 64) -> np.ndarray:
    """CRC-32 of every byte span, a byte of all spans at a time; spans over ``longest`` go one by one."""
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    at, state, left = starts[order], crc[order], size[order]
    short = int(np.searchsorted(-left, -longest, "left"))
    for i in range(int(left[short]) if short < len(left) else 0):
        live = slice(short, int(np.searchsorted(-left, -i, "left")))
        state[live] = _TABLE[(state[live] ^ data[at[live] + i]) & 0xFF] ^ (state[live] >> 8)
    state = ~state
    for j in range(short):
        state[j] = zlib.crc32(data[at[j]:at[j] + left[j]].tobytes())
    crc[order] = state
    return crc


def _features(texts: pa.Array, run: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First and last text of a stretch, words per text, and each feature's text and bucket."""
    for s in stretches(texts):
        rows = s.last - s.first
        data = _LOWER[s.data]
        word = np.r_[False, _WORD[data], False]
        edge = np.zeros(len(data) + 1, bool)
        edge[s.offsets] = True
        # Keep each word and one space after it, so that a run of words is one span of bytes.
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        row = np.searchsorted(s.offsets, starts, "right") - 1
        size = ends - starts
        new_starts = np.cumsum(size + 1) - size - 1
        joined = np.full(int(size.sum()) + len(size), 32, np.uint8)
        joined[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = data[word[1:-1]]
        kept_rows, kept_buckets = [], []
        for n in range(1, run + 1):
            first = np.flatnonzero(row[:len(row) - n + 1] == row[n - 1:]) if len(row) >= n else np.zeros(0, np.int64)
            last = first + n - 1
            kept_rows.append(row[first])
            kept_buckets.append(crc32_of_spans(joined, new_starts[first], new_starts[last] + size[last]) % buckets)
        yield s.first, s.last, np.bincount(row, minlength=rows), np.concatenate(kept_rows), np.concatenate(kept_buckets)


def bucket_counts(texts: DataFrame, run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (a column text) fall in each bucket.

    Each task sends one count for a bucket, and the driver reads ``buckets`` sums.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket in _features(batch.column("text"), run, buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = (texts.select(filled("text").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for r in sums:
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares in target and corpus, rounded down."""
    size = float(len(corpus))
    ratio = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, run: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row; null texts have no features."""
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, n_words, row, bucket in _features(batch.column("text"), run, buckets):
                weight = np.zeros(last - first, np.int64)
                np.add.at(weight, row, gains[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(n_words),
                     pa.array(np.bincount(row, minlength=last - first)), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that ``seed`` and the id determine, rounded down."""
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Order rows by one digit; rows with the same digit keep their order."""
    rows = rows.withColumn("_digit", digit.cast("int"))
    sizes = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("_digit").agg(F.sum("_n").alias("_all"))
              .select("_digit", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_start")))
    before = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.join(starts, "_digit").select(
        "_digit", "_block", (F.col("_start") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
    moved = (rows.withColumn("_within", within).join(offsets, ["_digit", "_block"])
             .withColumn("_place", F.col("_offset") + F.col("_within") - 1))
    return materialize(moved.withColumn("_block", F.shiftright("_place", BLOCK_BITS)).drop("_digit", "_offset", "_within"),
                       "radix-pass")


def radix_ranked(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Add each row's rank, from 1 without gaps, in ascending order of the long columns ``keys``.

    Null keys come first. Rows equal in all keys get neighbouring ranks.
    """
    lowest = -(1 << 63)
    signed = [F.coalesce(F.col(k).cast("long"), F.lit(lowest)).bitwiseXOR(F.lit(lowest)) for k in keys]
    start = F.monotonically_increasing_id()
    rows = materialize(rows, "unsorted").withColumn("_place", start).withColumn("_block", F.shiftright("_place", 33))
    # Digits that are the same in every row need no pass.
    ends = rows.agg(*[f(k) for k in signed for f in (F.bit_and, F.bit_or)]).first()
    for i in range(len(keys) - 1, -1, -1):
        varying = ((ends[2 * i] or 0) ^ (ends[2 * i + 1] or 0)) & ((1 << 64) - 1)
        for low in range(0, 64, DIGIT_BITS):
            if varying >> low & ((1 << DIGIT_BITS) - 1):
                rows = _counting_pass(rows, F.shiftrightunsigned(signed[i], low).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    if not any(a != b for a, b in zip(ends[::2], ends[1::2])):
        rows = _counting_pass(rows, F.lit(0))
    return rows.withColumn(name, F.col("_place") + 1).drop("_place", "_block")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, run: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) and draw those most like ``target`` (text).

    Of the documents with at least ``least_words`` words, ``percent`` percent (rounded down) with
    the highest scores are drawn; ties go to the smaller id. Returns doc_id, n_features, weight,
    score and rank (null when not drawn). Null texts have no features and weight 0; repeated rows
    are scored and drawn one by one; other columns are ignored; an empty table gives no rows, and
    with an empty target every gain is the corpus's rarity alone.
    """
    gains = bucket_gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))
    scored = materialize(
        weigh_documents(docs, gains, run).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weighed")
    fit = F.col("n_words") >= least_words
    size, highest = scored.where(fit).agg(F.count(F.lit(1)), F.max("score")).first()
    # Ascending distance from the highest score is descending score, in few digits.
    pool = scored.where(fit).withColumn("_behind", F.lit(highest or 0) - F.col("score"))
    ranked = radix_ranked(pool, ["_behind", "doc_id"]).drop("_behind")
    rank = F.when(F.col("rank") <= percent * size // 100, F.col("rank"))
    return (ranked.withColumn("rank", rank).unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like the benchmark."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
