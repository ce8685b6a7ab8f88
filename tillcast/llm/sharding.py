"""Reproducible shuffling into shards by a Feistel permutation of row numbers.

Every row gets a gapless global number. A keyed permutation of 0..n-1 moves number r to
place p; the row belongs to shard ``p mod shards`` and slot ``p div shards``. Shard and slot
are computed, never sorted for, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text import filled, with_total_before

ROUNDS = 6
#: Longest walk tried. A round trip outside 0..n-1 this long has a chance below n^-30.
WALK_LIMIT = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of ``number`` in a keyed permutation of 0..rows-1.

    The network works on pairs (left, right) of a rectangle that is barely larger than
    ``rows``. Places beyond the last row are permuted again until they fall inside (cycle
    walking). A walk longer than the limit raises an error instead of leaving a wrong place.
    """
    height = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    width = max(1, -(-rows // height))

    def once(place: Column) -> Column:
        left, right = F.floor(place / F.lit(width)), F.pmod(place, F.lit(width))
        for r in range(ROUNDS):
            if r % 2:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(r)), F.lit(width)), F.lit(width))
            else:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(r)), F.lit(height)), F.lit(height))
        return left * F.lit(width) + right

    beyond = height * width - rows
    if not beyond:
        return once(number)
    steps = F.array_repeat(F.lit(0), min(beyond, WALK_LIMIT))
    walk: Callable[[Column], Column] = lambda place: F.when(place >= rows, F.aggregate(
        steps, place, lambda at, _: F.when(at >= rows, once(at)).otherwise(at))).otherwise(place)
    return F.transform(F.array(once(number)), walk)[0]


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, row_number, shard and slot.

    Numbers follow doc_id (nulls first), then the text's checksum and size, so the result does
    not depend on file order; fully equal rows are interchangeable. A null text has 0 bytes and
    the checksum of the empty text. An empty table gives no rows. Other columns are ignored.
    """
    text = filled("text")
    keys = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered = with_total_before(keys, ["doc_id", "text_crc32", "size"], None, "row_number")
    rows = numbered.count()
    place = permuted(F.col("row_number"), rows, seed)
    return (numbered.withColumn("_place", place)
            .withColumn("_place", F.when(F.col("_place") < max(rows, 1), F.col("_place")).otherwise(
                F.raise_error(F.lit("a cycle walk exceeded its limit"))))
            .select("doc_id", "size", "text_crc32", "row_number",
                    F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents as one folder per shard, rows in slot order within each file.

    ``placed`` comes from ``assign_shards``; doc_id must be unique and not null here. Where
    documents have a column shard or slot themselves, the new one gets a trailing underscore.
    """
    shard, slot = (name + "_" * (name in docs.columns) for name in ("shard", "slot"))
    (docs.join(placed.select("doc_id", F.col("shard").alias(shard), F.col("slot").alias(slot)), "doc_id")
     .repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
     .write.partitionBy(shard).parquet(path))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 24 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), 24, seed=17)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
