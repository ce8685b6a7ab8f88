"""Log-probabilities of texts under a backoff automaton over words.

Every learned word is a state, and so is the empty history. A state has an arc for each word
that was seen after it at least twice; all other words take its failure arc, at a price, to the
empty history, whose arcs are the smoothed counts of all words. A text is scored in one pass
from left to right: each word moves to the next state and adds its arc's log-probability.

States and arcs grow with the corpus and never leave Spark: texts are packed into chunks, and
each chunk receives the counts, prices and arcs of its own words and word pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.chunks import stretches
from tillcast.llm.text import filled
from tillcast.session import materialize

#: Word pairs seen this often in learning become arcs.
LEAST_PAIRS = 2
DISCOUNT = 0.5
CHUNK_WORDS = 1 << 20
END = np.uint64(0x5EED0FE2D)

CHUNK_SCHEMA = "doc_ids array<long>, lengths array<int>, words binary, hashes array<long>, counts array<long>"


def is_held_out(doc_id: int | None) -> bool:
    """A fifth of the ids is never learned from; a missing id is learned from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as positions in a list of the chunk's own words, each text ended by the end token."""
    ids, lengths, hashes, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        words, local = np.unique(np.concatenate(hashes), return_inverse=True)
        learned = np.repeat([not is_held_out(i) for i in ids], lengths)
        counts = np.bincount(local[learned], minlength=len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())),
             pa.array([local.astype("<i4").tobytes()], pa.binary()), pa.array([words.view(np.int64)]), pa.array([counts])],
            ["doc_ids", "lengths", "words", "hashes", "counts"])

    for batch in batches:
        keys = batch.column("doc_id").to_pylist()
        for part in stretches(batch.column("text")):
            ends = np.cumsum(part.per_row)
            hashes.append(np.insert(part.hashes(), ends, END))
            ids += keys[part.first:part.last]
            lengths += (part.per_row + 1).tolist()
            size += len(hashes[-1])
            if size >= CHUNK_WORDS:
                yield chunk()
                ids, lengths, hashes, size = [], [], [], 0
    if ids:
        yield chunk()


def _unpack(rows: pa.RecordBatch | pa.Table, i: int):
    row = {name: rows.column(name)[i] for name in ("doc_ids", "lengths", "words", "hashes")}
    return (row["doc_ids"].as_py(), row["lengths"].values.to_numpy(), np.frombuffer(row["words"].as_py(), "<i4"),
            row["hashes"].values.to_numpy())


def _word_pairs(words: np.ndarray, lengths: np.ndarray, types: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens follow another one of their text, the different pairs, and each such token's pair.

    A pair is the number of the word before times ``types``, plus that of the word itself.
    """
    follows = np.ones(len(words), bool)
    follows[np.cumsum(lengths) - lengths] = False
    after = np.flatnonzero(follows)
    pairs, pair = np.unique(words[after - 1].astype(np.int64) * types + words[after], return_inverse=True)
    return follows, pairs, pair


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different word pair of a chunk: its place there and how often it is learned from."""
    for batch in batches:
        for i in range(len(batch)):
            ids, lengths, words, hashes = _unpack(batch, i)
            follows, pairs, pair = _word_pairs(words, lengths, len(hashes))
            learned = np.repeat([not is_held_out(d) for d in ids], lengths)[follows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), batch.column("chunk")[i].as_py()), pa.int64()), pa.array(np.arange(len(pairs)), pa.int32()),
                 pa.array(hashes[pairs // len(hashes)]), pa.array(hashes[pairs % len(hashes)]),
                 pa.array(np.bincount(pair[learned], minlength=len(pairs)), pa.int64())],
                ["chunk", "at", "before", "hash", "n"])


def chunk_arcs(chunks: DataFrame) -> DataFrame:
    """The arcs that each chunk needs: chunk, at, before, hash, n (over all texts) and lead.

    ``lead`` is true in one row of every arc. A pair has one row in each chunk at most, so no
    pair gathers more rows than there are chunks.
    """
    pair = Window.partitionBy("before", "hash")
    return (chunks.select("chunk", "doc_ids", "lengths", "words", "hashes")
            .mapInArrow(_counted_pairs, "chunk long, at int, before long, hash long, n long")
            .select("chunk", "at", "before", "hash", F.sum("n").over(pair).alias("n"),
                    (F.col("chunk") == F.min("chunk").over(pair)).alias("lead"))
            .where(F.col("n") >= LEAST_PAIRS))


def failure_prices(arcs: DataFrame, counts: DataFrame, tokens: int) -> DataFrame:
    """The log-price of the failure arc of every state with arcs: hash, price.

    What the arcs leave of the state's probability is shared by all other words, in proportion
    to their probability without history.
    """
    sums = (arcs.where("lead").select("before", "hash", F.col("n").alias("pair_n")).join(counts, "hash")
            .groupBy("before").agg(F.sum("pair_n").alias("seen"), F.sum("n").alias("reached"), F.count(F.lit(1)).alias("arcs")))
    left = (F.col("n") - F.col("seen") + DISCOUNT * F.col("arcs")) / F.col("n")
    others = (tokens + 1 - F.col("reached") + DISCOUNT * F.col("arcs")) / (tokens + 1)
    return (sums.join(counts.withColumnRenamed("hash", "before"), "before")
            .select(F.col("before").alias("hash"), (F.log10(left) - F.log10(others)).alias("price")))


def word_log(counts: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Log-probability without history: discounted counts; unknown words share what is left."""
    unknown = (DISCOUNT * types + 1) / (tokens + 1)
    return np.log10(np.where(counts > 0, (counts - DISCOUNT) / (tokens + 1), unknown))


def _scored(tokens: int, types: int):
    def run(chunk: pa.Table, arcs: pa.Table) -> pa.Table:
        ids, lengths, words, hashes = _unpack(chunk, 0)
        known = chunk.column("known")[0].values
        counts, price = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
        at = known.field("at").to_numpy()
        counts[at], price[at] = known.field("n").to_numpy(), known.field("price").to_numpy()
        # With histories of one word, the state before a token is the word before it, so the
        # whole pass is taken at once. First tokens have no history.
        follows, pairs, pair = _word_pairs(words, lengths, len(hashes))
        before, word = pairs // len(hashes), pairs % len(hashes)
        plain = word_log(counts, tokens, types)
        gain = price[before] + plain[word]
        at = arcs.column("at").to_numpy()
        gain[at] = np.log10((arcs.column("n").to_numpy() - DISCOUNT) / counts[before[at]])
        gained = plain[words]
        gained[follows] = gain[pair]
        base = np.log10((counts + 0.5) / (tokens + 0.5 * (types + 1)))
        starts = np.cumsum(lengths) - lengths
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table(
            [pa.array(ids, pa.int64()), pa.array([is_held_out(d) for d in ids]), pa.array(lengths, pa.int64()),
             pa.array(per_text((counts > 0).astype(np.int64)[words])), pa.array(np.full(len(ids), tokens)),
             pa.array(per_text(base[words])), pa.array(per_text(gained))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document by a model of the documents whose id is not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in learning),
    train_tokens, base_score (smoothed counts alone) and score, both log10. A null or empty text
    is one end token. Repeated rows count and are scored each time. Other columns are ignored.
    """
    packed = docs.select("doc_id", filled("text").alias("text")).mapInArrow(_packed, CHUNK_SCHEMA)
    chunks = materialize(packed.select(F.monotonically_increasing_id().alias("chunk"), "*"), "packed-texts")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("hashes", "counts")).alias("at", "word")).select(
        "chunk", "at", F.col("word.hashes").alias("hash"), F.col("word.counts").alias("n"))
    counts = materialize(words.where("n > 0").groupBy("hash").agg(F.sum("n").alias("n")), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    arcs = materialize(chunk_arcs(chunks), "word-arcs")
    states = (counts.join(failure_prices(arcs, counts, tokens), "hash", "left")
              .withColumn("price", F.coalesce("price", F.lit(0.0))))
    known = (words.drop("n").join(states, "hash").groupBy("chunk")
             .agg(F.collect_list(F.struct("at", "n", "price")).alias("known")))
    none = F.array().cast("array<struct<at:int,n:bigint,price:double>>")
    return (chunks.drop("counts").join(known, "chunk", "left").withColumn("known", F.coalesce("known", none))
            .groupBy("chunk").cogroup(arcs.select("chunk", "at", "n").groupBy("chunk"))
            .applyInArrow(_scored(tokens, types), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                                  "base_score double, score double"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of every document."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))
