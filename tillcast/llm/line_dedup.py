"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the word sets of lines. Words are ordered from rare to
frequent; two sets of similarity t can only match if their rarest few words (the prefix)
share one, their sizes are close, and enough words remain after the shared one. Parity
bitmaps bound the number of differing words. What passes these filters is compared in full.

Lines are never shuffled as text, except those of candidate pairs: a set travels as its
prefix, and the texts of candidates are looked up in the documents again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.text import filled
from tillcast.session import materialize

#: Word frequencies are kept as one byte for each of 2 to this power hash buckets.
RARITY_BITS = 17
#: Wanted lines are marked in one bit for each of 2 to this power hash buckets.
WANTED_BITS = 20
#: Bits in use of each byte of that table: a larger byte would not be a character of its own.
MARKS = 7
#: Parity bitmaps of 64 bits each. Sets of under ``WIDE_SIZE`` words need only the first one.
PARITIES = ("parity0", "parity1", "parity2", "parity3")
WIDE_SIZE = 48
#: Prefix words are shuffled in this many parts, one after the other, to use less disk at once.
PARTS = 4


def bucket_of(key: Column, bits: int) -> Column:
    return key.bitwiseAND((1 << bits) - 1).cast("int")


def byte_table(values: DataFrame, size: int) -> bytes:
    """The rows (place, value from 1 to 127) as a table of fixed size, 0 where a place has none."""
    table = np.zeros(size, np.uint8)
    places, found = values.toArrow().columns
    table[places.to_numpy()] = found.to_numpy()
    return table.tobytes()


def mark_of(bucket: Column) -> tuple[Column, Column]:
    """The byte that holds the mark of a bucket, and the mark itself."""
    return (F.floor(bucket / MARKS).cast("int"),
            F.call_function("shiftleft", F.lit(1), F.pmod(bucket, F.lit(MARKS))))


def marked_buckets(buckets: DataFrame) -> bytes:
    """A table of fixed size with a mark for every value of the column ``bucket``."""
    place, mark = mark_of(F.col("bucket"))
    return byte_table(buckets.groupBy(place.alias("place")).agg(F.bit_or(mark).alias("marks")), (1 << WANTED_BITS) // MARKS + 1)


def is_marked(table: bytes, bucket: Column) -> Column:
    place, mark = mark_of(bucket)
    return F.ascii(F.substring(F.lit(table), place + 1, F.lit(1))).bitwiseAND(mark) != 0


def plain(text: Column) -> Column:
    """The text in lower case with spaces for other white space but line ends.

    Splitting at one fixed character is much faster than splitting at a pattern.
    """
    text = F.lower(text)
    for space in "\t\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def rarity_table(docs: DataFrame) -> bytes:
    """A frequency class, one byte, for every bucket of word hashes.

    All words of all texts are counted. The table has a fixed size; words that share a bucket
    only look more frequent than they are, which costs time but never changes a result.
    """
    text = F.replace(plain(filled("text")), F.lit("\n"), F.lit(" "))
    counted = (docs.select(F.explode(F.split(text, " ")).alias("word")).where("word != ''")
               .groupBy(bucket_of(F.xxhash64("word"), RARITY_BITS).alias("bucket"))
               .agg((1 + F.floor(1.9 * F.log2(F.count(F.lit(1))))).cast("int").alias("level")))
    return byte_table(counted, 1 << RARITY_BITS)


def word_set(line: Column) -> Column:
    """The hashes of the different words of a line made ``plain``."""
    return F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.xxhash64(w)))


def placed_lines(docs: DataFrame) -> DataFrame:
    """One row per line: its place (doc_id, text_key, line_no) and its text."""
    text = filled("text")
    return (docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .select(F.struct("doc_id", "text_key", "line_no").alias("place"), "line"))


def line_sets(docs: DataFrame, rarity: bytes, percent: int) -> DataFrame:
    """One row per line that is not blank: place, size, parity bitmaps and prefix.

    A word's number starts with its frequency class, so sorted numbers are ordered by rarity.
    The lines of a document are filtered before they become rows: a filter on the rows
    would split every text into words a second time.
    """
    # As an array, parsed once when the query is planned, the table is read faster than as bytes.
    levels = F.from_json(F.lit(str(list(rarity))), "array<tinyint>")

    def number(word_hash: Column) -> Column:
        level = F.get(levels, bucket_of(word_hash, RARITY_BITS)).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(word_hash, 8))

    text = filled("text")
    lines = F.transform(F.split(plain(text), "\n"), lambda line, i: F.struct(
        i.alias("line_no"), F.sort_array(F.transform(word_set(line), number)).alias("tokens")))
    rows = (docs.select("doc_id", F.xxhash64(text).alias("text_key"),
                        F.explode(F.filter(lines, lambda line: F.size(line["tokens"]) > 0)).alias("line"))
            .select(F.struct("doc_id", "text_key", "line.line_no").alias("place"), "line.tokens"))

    def parity(tokens: Column) -> Column:
        return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))))

    def part(i: int) -> Column:
        return F.filter("tokens", lambda t: F.shiftright(t, 6).bitwiseAND(len(PARITIES) - 1) == i)

    wide = F.size("tokens") >= WIDE_SIZE
    parities = [F.when(wide, parity(part(i))).otherwise(F.lit(0) if i else parity(F.col("tokens"))).alias(name)
                for i, name in enumerate(PARITIES)]
    length = F.size("tokens") - F.ceil(F.size("tokens") * percent / 100) + 1
    return rows.select(F.xxhash64("tokens").alias("set_key"), "place", F.size("tokens").alias("size"),
                       *parities, F.slice("tokens", F.lit(1), length.cast("int")).alias("prefix"))


def distinct_sets(lines: DataFrame) -> DataFrame:
    """One row per different word set, that of its first place."""
    return (lines.select("set_key", F.struct("place", "size", *PARITIES, "prefix").alias("set"))
            .groupBy("set_key").agg(F.min("set").alias("set")).select("set_key", "set.*"))


def may_match(percent: int) -> Column:
    """The size, position and parity filters for rows a and b that share a prefix word."""
    total = F.col("a.size") + F.col("b.size")
    remaining = F.least(F.col("a.size") - F.col("a.rank"), F.col("b.size") - F.col("b.rank"))
    changed = [F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}")) for p in PARITIES]
    # Together, the bitmaps of a large set are the single bitmap of a small one.
    different = (F.when(F.least("a.size", "b.size") >= WIDE_SIZE, reduce(Column.__add__, map(F.bit_count, changed)))
                 .otherwise(F.bit_count(reduce(Column.bitwiseXOR, changed))))
    return ((F.col("b.size") * 100 >= F.col("a.size") * percent) & (F.col("a.size") * 100 >= F.col("b.size") * percent)
            & (remaining * (100 + percent) >= total * percent) & (different * (100 + percent) <= total * (100 - percent)))


def with_first_holder(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set and the first set that holds one of its prefix words, if they may match."""
    held = F.struct("set_key", "size", "rank", *PARITIES)
    first = F.first(held).over(Window.partitionBy("token").orderBy("doc_id", "set_key"))
    return (prefixes.select(held.alias("a"), first.alias("b"))
            .where((F.col("a.set_key") != F.col("b.set_key")) & may_match(percent))
            .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")))


def with_every_holder(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a prefix word, are not both ``known`` and may match."""
    # Both sides of the join are the same rows with the same columns, so they are shuffled once.
    return (prefixes.alias("a").join(prefixes.alias("b"), (F.col("a.token") == F.col("b.token"))
                                     & (F.col("a.set_key") < F.col("b.set_key"))
                                     & ~(F.col("a.known") & F.col("b.known")) & may_match(percent))
            .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")))


def in_parts(prefixes: DataFrame, pairs_of: Callable[[DataFrame, int], DataFrame], percent: int) -> DataFrame:
    """The pairs of all prefix words, found for one part of the words after the other."""
    return reduce(DataFrame.union, [
        materialize(pairs_of(prefixes.where(F.pmod("token", F.lit(PARTS)) == part), percent).distinct(), "line-pairs-part")
        for part in range(PARTS)])


def later_of_similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The set_key of the later set of every pair (a, b) whose full word sets are similar enough."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = materialize(keys.join(sets.select("set_key", "place"), "set_key"), "wanted-lines")
    bucket = bucket_of(F.xxhash64("place"), WANTED_BITS)
    marks = marked_buckets(wanted.select(bucket.alias("bucket")))
    texts = (placed_lines(docs).where(is_marked(marks, bucket)).join(wanted, "place")
             .select("set_key", "place", "line").dropDuplicates(["set_key"]))
    texts = materialize(texts.select("set_key", "place", word_set(plain(F.col("line"))).alias("words")), "candidate-lines")
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_key").alias(end), F.col("place").alias(f"{end}_place"),
                                        F.col("words").alias(f"{end}_words")), end)
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return (pairs.where(shared * (100 + percent) >= (F.size("a_words") + F.size("b_words")) * percent)
            .select(F.when(F.col("a_place") > F.col("b_place"), F.col("a")).otherwise(F.col("b")).alias("set_key"))
            .distinct())


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document with a repeated line: doc_id, text_key, removed (line numbers from 0).

    A line is repeated if an earlier line's word set has ``percent`` of the words of both in
    common (Jaccard). Earlier means a smaller doc_id (null first), then a smaller text hash,
    then a smaller line number. Blank lines are never repeated. The case of letters is ignored.
    A null text has no lines. Rows that repeat both doc_id and text are the same document and
    lose the same lines.

    Most lines of a large group of near copies resemble the group's first line, so every line
    is compared with the first line that holds one of its rare words to begin with, and two lines
    that are both known to be repeated are not compared again. So the pairs to compare grow with
    the size of such a group, not with its square.
    """
    lines = materialize(line_sets(docs, rarity_table(docs), percent), "line-sets")
    sets = materialize(distinct_sets(lines), "different-line-sets")

    # One word more or less already makes the smallest sets too different: only equal ones match.
    comparable = sets.where(F.col("size") * 100 >= (F.col("size") + 1) * percent)
    columns = ("set_key", "size", *PARITIES)
    held = comparable.select("place.doc_id", *columns, F.posexplode("prefix").alias("rank", "token"))
    known = materialize(later_of_similar(in_parts(held, with_first_holder, percent), sets, docs, percent), "near-first-lines")

    marked = materialize(comparable.join(known.withColumn("known", F.lit(True)), "set_key", "left")
                         .select(*columns, F.coalesce("known", F.lit(False)).alias("known"), "prefix"), "marked-line-sets")
    held = marked.select(*columns, "known", F.posexplode("prefix").alias("rank", "token"))
    others = materialize(later_of_similar(in_parts(held, with_every_holder, percent), sets, docs, percent), "near-other-lines")
    near = known.union(others).distinct().withColumn("near", F.lit(True))

    firsts = sets.select("set_key", F.col("place").alias("first_place")).join(near, "set_key", "left")
    return (lines.select("set_key", "place").join(firsts, "set_key")
            .where(F.col("near") | (F.col("place") != F.col("first_place")))
            .groupBy("place.doc_id", "place.text_key")
            .agg(F.sort_array(F.collect_set("place.line_no")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without their repeated lines; documents left without any text go.

    All columns are kept as they are, except ``text``. Documents without repeated lines are
    returned unchanged, also those with a null or empty text.
    """
    found = repeated_lines(docs, percent).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("removed").alias("_removed"))
    text, removed = docs["text"], found["_removed"]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
    left = F.when(removed.isNull(), text).otherwise(kept)
    # Columns are named by their table, since documents may have columns called like these.
    return (docs.join(found, docs["doc_id"].eqNullSafe(found["_doc_id"]) & (F.xxhash64(filled(text)) == found["_text_key"]), "left")
            .where(removed.isNull() | (F.trim(left) != ""))
            .select(*[left.alias("text") if c == "text" else docs[c] for c in docs.columns]))


def repeated_lines_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which lines of which documents repeat an earlier line of any document."""
    return repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
