"""Exact deduplication over an extendible-hash index kept in shared files.

A directory of hash buckets doubles until no bucket holds more text than one task should
read. Equal texts are found by grouping on hash key and bytes, before buckets are known. The
index then stores one entry for every different text in the folder of its bucket, with its
place in the chain of texts that have the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.text import ascii_lower, filled
from tillcast.session import fresh_folder, materialize

#: The directory has at most 2 to this power slots, which also bounds what the driver reads.
DEEPEST = 14
BUCKET_BYTES = 256 << 20


def split_directory(slot_bytes: dict[int, int], capacity: int, deepest: int = DEEPEST) -> list[tuple[int, int, int]]:
    """(slot, depth, bucket) of every slot after splitting overfull buckets.

    A bucket of depth d holds the slots that agree in their lowest d bits. Splitting it adds a
    bit; slots of buckets that need no split keep sharing one.
    """
    out, open_buckets = [], [(0, 0, list(range(1 << deepest)))]
    while open_buckets:
        depth, bits, slots = open_buckets.pop()
        if depth < deepest and sum(slot_bytes.get(s, 0) for s in slots) > capacity:
            for bit in (0, 1):
                open_buckets.append((depth + 1, bits | bit << depth, [s for s in slots if s >> depth & 1 == bit]))
        else:
            out += [(s, depth, bits) for s in slots]
    return sorted(out)


def group_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after lower-casing A-Z; null counts as the empty text. The
    largest doc_id of a group stays. Rows with a null doc_id are counted but stay only in a
    group without any id. Rows that repeat id and text are one document delivered twice: each
    is returned and marked alike. An empty table gives no rows; other columns are ignored.

    Equal texts are folded together before they leave a task, so a group of any size sends one
    row per task.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", ascii_lower(filled("text")).alias("normal"))
    slot = F.col("key").bitwiseAND((1 << DEEPEST) - 1).cast("int")
    entries = materialize(texts.select("doc_id", F.xxhash64("normal").alias("key"),
                                       F.sha2("normal", 256).alias("text_sha256"),
                                       F.octet_length("normal").alias("bytes")), "copy-entries")
    filling = (entries.groupBy("key").agg(F.max("bytes").alias("bytes"))
               .groupBy(slot.alias("slot")).agg(F.sum("bytes").alias("bytes")).collect())
    directory = spark.createDataFrame(split_directory({r.slot: r.bytes for r in filling}, bucket_bytes),
                                      "slot int, depth int, bucket int")

    chain = Window.partitionBy("key").orderBy("text_sha256")
    same_bytes = (texts.withColumn("key", F.xxhash64("normal")).groupBy("key", "normal")
                  .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                  .select("key", F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size"))
    path = fresh_folder(spark, "copy-index")
    (same_bytes.withColumn("link", F.row_number().over(chain)).withColumn("slot", slot)
     .join(F.broadcast(directory), "slot").drop("slot")
     .repartition("depth", "bucket").write.partitionBy("depth", "bucket").parquet(path))
    index = spark.read.schema(same_bytes.schema).parquet(path)
    return (entries.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays, ignoring the case of A-Z."""
    return group_copies(spark.read.parquet(f"{tables}/documents.parquet"))
