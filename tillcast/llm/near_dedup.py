"""Near-duplicate documents by MinHash banding with sequential Bayesian verification.

Documents with equal shingle sets form one class. Classes that agree in a whole band of their
MinHash signatures are candidates. A candidate pair's signatures are compared batch by batch;
it is dropped as soon as the posterior chance that its similarity reaches the threshold falls
below the accepted miss probability. Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chunks import mix, stretches
from tillcast.llm.components import components
from tillcast.llm.text import filled
from tillcast.session import materialize

#: 32 bands of 5 values miss a pair of similarity 0.8 with a chance of 3e-6.
BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
BATCH = 32
#: The lowest bit of so many values is compared first, while candidates are being joined.
BITS = 128
PARITY_BITS = 1024
MISS = 1e-7

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_PLACES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text of fewer words than ``width`` has its whole sequence as its only shingle; one
    without words has none.
    """
    for part in stretches(texts):
        words = part.hashes()
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined += words[k:k + len(joined)] * _PLACES[k]
        joined = mix(joined)
        end = 0
        for n in part.per_row:
            start, end = end, end + n
            if n >= width:
                yield np.unique(joined[start:end - width + 1])
            elif n:
                yield mix(np.array([(words[start:end] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)]))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        x = (shingles[at:at + 4096] >> np.uint64(32)).astype(np.uint32)
        y = (x[:, None] ^ _SHIFTS) * _FACTORS
        np.minimum(least, (y ^ (y >> np.uint32(15))).min(axis=0), out=least)
    return least


def _signed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key, sig, bits = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                size.append(len(s))
                total = mix(s.sum(dtype=np.uint64, keepdims=True) + mix(np.array([len(s)], np.uint64)))
                key.append(int(total.view(np.int64)[0]) if len(s) else None)
                values = signature(s)
                sig.append(values.tobytes() if len(s) else None)
                bits.append(np.packbits((values[:BITS] & 1).astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size, pa.int64()), pa.array(key, pa.int64()),
                 pa.array(sig, pa.binary()), *(pa.array([b[k] for b in bits], pa.int64()) for k in (0, 1))],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature", "bits_0", "bits_1"])
    return run


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS buckets, one bit that says whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    held = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(held.astype(np.uint8)).view(np.int64)


def _listed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
            parity = pa.array([parities(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.ListArray.from_arrays(ends, values), parity],
                                             ["set_key", "shingles", "parity"])
    return run


def fewest_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, fewest matches) after every batch below which a pair is dropped.

    With a uniform prior, the similarity given m matches in k follows Beta(m + 1, k - m + 1).
    Its chance to reach the threshold is the chance of at most m successes in k + 1 trials.
    """
    out = []
    for k in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(k + 1, m) * similarity ** m * (1 - similarity) ** (k + 1 - m)
        out.append((k, m))
    return out


def most_different(similarity: float, miss: float = MISS) -> int:
    """Differing bits of BITS above which a pair of the given similarity is this unlikely.

    The lowest bits of two values differ half the time when the values do.
    """
    chance, differ, odds = 0.0, BITS, (1 - similarity) / 2
    while chance < miss:
        chance += math.comb(BITS, differ) * odds ** differ * (1 - odds) ** (BITS - differ)
        differ -= 1
    return differ + 1


def _plausible(similarity: float):
    bounds = fewest_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                    for c in ("a_signature", "b_signature"))
            alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for k, fewest in bounds:
                matches[alive] += (a[alive, k - BATCH:k] == b[alive, k - BATCH:k]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of both ends of every pair (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("set_key").alias(end), F.col(value).alias(f"{end}_{value}")), end)
    return pairs


def _full_sets(keys: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The shingles of every class in ``keys``, from the text of its first document."""
    holders = classes.join(keys, "set_key").select("set_key", F.col("doc_id").alias("_id"),
                                                   F.col("text_key").alias("_key"))
    texts = (docs.join(holders, docs["doc_id"].eqNullSafe(holders["_id"]) & (F.col("text_key") == F.col("_key")))
             .select("set_key", "text"))
    return materialize(texts.mapInArrow(_listed(width), "set_key long, shingles array<long>, parity array<long>")
                       .dropDuplicates(["set_key"]), "shingle-sets")


def fewest_different(x: str, y: str) -> Column:
    """A lower bound on the shingles that only one of two sets has, from their parities."""
    return sum(F.bit_count(F.get(F.col(f"{x}.parity"), F.lit(k)).bitwiseXOR(F.get(F.col(f"{y}.parity"), F.lit(k))))
               for k in range(PARITY_BITS // 64))


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int,
               sets: DataFrame | None = None) -> DataFrame:
    """The pairs whose shingle sets have ``percent`` of their union in common."""
    likely = materialize(_both(pairs, classes, "signature").mapInArrow(
        _plausible(percent / 100), "a long, b long"), "likely-pairs")
    if sets is None:
        sets = _full_sets(likely.select(F.col("a").alias("set_key")).union(likely.select("b")).distinct(), classes, docs, width)
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return _both(likely, sets, "shingles").where(shared * 100 >= union * percent).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``width``-word shingles (case of A-Z ignored)
    share ``percent`` of their union. ``component_id`` is the smallest doc_id that links lead
    to; that document is kept. Documents without words, null texts among them, are linked with
    nothing and kept. Rows that repeat doc_id and text share their fate. Null ids are linked
    like others and kept only where a group has no other id. Other columns are ignored.

    Within a band, every class is first compared with the one that shares its bands with most
    others. In a large group of near copies that is the text they were made from, so few
    comparisons join the group. Only classes that remain apart from the band's
    largest component are then compared with all others of the band. Most of these pairs end at
    once, where the parities of two sets already show too many different shingles.
    """
    docs = docs.select("doc_id", filled("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = materialize(docs.mapInArrow(
        _signed(width), "doc_id long, text_key long, n_shingles long, set_key long, signature binary, bits_0 long, bits_1 long"), "signatures")
    classes = materialize(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n_shingles", "bits_0", "bits_1", "signature")).alias("first"))
        .select("set_key", "first.*"), "shingle-classes")
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * BAND_ROWS * i, 4 * BAND_ROWS))
                     for i in range(BANDS)])
    bands = classes.select("set_key", F.explode(keys).alias("band"))
    bands = materialize(bands.join(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band"),
                        "shared-bands")
    central = bands.groupBy("set_key").agg(F.sum("n").alias("company"))
    hubs = (bands.join(central, "set_key").groupBy("band")
            .agg(F.max(F.struct("company", "set_key")).alias("hub")).select("band", F.col("hub.set_key").alias("hub")))
    bands = bands.join(hubs, "band").select("band", "set_key", "hub")

    stars = bands.where("set_key != hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(_confirmed(stars, classes, docs, width, percent), "star-links")
    groups = components(links)
    placed = (bands.join(groups, F.col("set_key") == F.col("node"), "left")
              .select("band", "set_key", F.coalesce("component", "set_key").alias("component")))
    largest = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
               .agg(F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    open_bands = materialize(placed.join(largest, "band"), "open-bands")
    sets = _full_sets(open_bands.select("set_key").distinct(), classes, docs, width)
    open_bands = materialize(open_bands.join(classes.select("set_key", "n_shingles", "bits_0", "bits_1"), "set_key")
                             .join(sets.select("set_key", "parity"), "set_key"), "comparable-bands")
    x, y = open_bands.where("component != largest").alias("x"), open_bands.alias("y")
    differ = sum(F.bit_count(F.col(f"x.bits_{k}").bitwiseXOR(F.col(f"y.bits_{k}"))) for k in (0, 1))
    apart = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                    & (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent)
                    & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
                    & (fewest_different("x", "y") * (100 + percent)
                       <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent))
                    & (differ <= most_different(percent / 100)))
             .select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct())
    groups = components(links.unionByName(_confirmed(apart, classes, docs, width, percent, sets)))

    of_class = classes.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_key").alias("component"), F.col("doc_id").alias("class_id"))
    smallest = of_class.groupBy("component").agg(F.min("class_id").alias("component_id"))
    ids = of_class.join(smallest, "component").select("set_key", "component_id")
    return (signed.select("doc_id", "text_key", "n_shingles", "set_key").join(ids, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, of which one of each group of near duplicates stays."""
    kept = (near_duplicates(docs, width, percent).where("kept").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_doc_id"])
                     & (F.xxhash64(filled("text")) == kept["_text_key"]), "left_semi")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near duplicates by four-word shingles."""
    return (near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=4)
            .select("doc_id", "n_shingles", "component_id", "kept"))
