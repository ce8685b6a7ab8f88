"""Quality rules: counts within each text, and lines that many documents of one host share.

Menus, footers and licence notes repeat over the pages of a host. Lines are compared by a hash of
their lower-cased words, so spacing and A-Z case don't matter. A line that more different texts of
its host hold than the limit allows counts as shared and is removed; a document of which too little
remains is rejected. Copies of a text count once, so copying a document never makes its lines shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chunks import Stretch, mix, span_hashes, stretches
from tillcast.llm.text import filled
from tillcast.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = "lines array<struct<number:int,hash:long,words:int>>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _repeated_words(s: Stretch, words: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in a window of words that the text holds more than once."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        last = len(words) - WINDOW + 1
        window = s.row[:last].astype(np.uint64)
        for i in range(WINDOW):
            window = mix(window * _ODD + words[i:last + i])
        place = np.flatnonzero(s.row[:last] == s.row[WINDOW - 1:])
        _, which, times = np.unique(window[place], return_inverse=True, return_counts=True)
        again = place[times[which] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return np.bincount(s.row, np.cumsum(covered)[:-1] > 0, s.last - s.first).astype(np.int64)


def _lines(s: Stretch) -> tuple[np.ndarray, ...]:
    """The lines with words: their text, number in it, start, end, hash of words and word count."""
    breaks = np.flatnonzero(s.data == 10)
    starts, ends = np.sort(np.r_[s.offsets[:-1], breaks + 1]), np.sort(np.r_[s.offsets[1:], breaks])
    per_row = 1 + np.bincount(np.searchsorted(s.offsets, breaks, "right") - 1, minlength=s.last - s.first)
    row = np.repeat(np.arange(s.last - s.first), per_row)
    number = np.arange(len(starts)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    line_of_word = np.searchsorted(starts, s.starts, "right") - 1
    held, first, count = np.unique(line_of_word, return_index=True, return_counts=True)
    if not len(held):
        return row[:0], number[:0], starts[:0], ends[:0], np.zeros(0, np.uint64), count
    powers = np.cumprod(np.full(count.max(), _ODD), dtype=np.uint64)
    place = np.arange(len(line_of_word)) - np.repeat(first, count)
    return row[held], number[held], starts[held], ends[held], mix(np.add.reduceat(s.hashes() * powers[place], first)), count


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in stretches(batch.column("text")):
            rows = s.last - s.first
            inside = np.repeat(np.arange(rows), np.diff(s.offsets))
            solid = np.zeros(len(s.data) + 1, np.int64)
            np.add.at(solid, s.starts, 1)
            np.add.at(solid, s.ends, -1)
            letters = (np.cumsum(solid)[:-1] > 0) & ((s.data & 0xC0) != 0x80)
            row, number, starts, ends, hashes, count = _lines(s)
            different = np.unique(np.stack([row.astype(np.uint64), span_hashes(s.data, starts, ends)]), axis=1)[0]
            columns = [s.per_row, np.bincount(inside, letters, rows), np.bincount(inside, _IS_SYMBOL[s.data], rows),
                       np.bincount(row, minlength=rows) - np.bincount(different.astype(np.int64), minlength=rows),
                       _repeated_words(s, span_hashes(s.data, s.starts, s.ends))]
            lines = pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(hashes.view(np.int64)),
                                                pa.array(count.astype(np.int32))], ["number", "hash", "words"])
            offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=rows))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(s.first, rows) for c in ("doc_id", "host", "text_a", "text_b")]
                + [pa.array(c.astype(np.int64)) for c in columns] + [pa.ListArray.from_arrays(offsets, lines)],
                ["doc_id", "host", "text_a", "text_b", *COUNTS, "lines"])


def _text_keys(text: str | Column = "text") -> tuple[Column, Column]:
    """Two hashes that together tell any two texts apart."""
    return F.xxhash64(filled(text)), F.xxhash64(F.lit(1), filled(text))


def judge_documents(docs: DataFrame, host: str = "source", fewest: int = 10, share: float = 0.01,
                    least_words: int = 10, most_repeated: int = 20, most_shared: int = 50) -> DataFrame:
    """The counts and the verdict for every row of ``docs`` (doc_id, text and the ``host`` column).

    A line is shared when over ``fewest`` different texts of its host hold it, and over ``share``
    of them. ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of
    them in repeated windows. Such documents are rejected, and so are those of which fewer than
    ``least_words`` words remain without the shared lines or that lose over ``most_shared`` percent.

    Returns doc_id, host, text_a and text_b (hashes of the text), the counts, base_failed,
    shared_words, shared_lines (numbers of the lines to remove, from 0) and kept. Null texts are
    empty and fail; null hosts form one host. Repeated rows are judged alike, row by row; other
    columns are ignored; an empty table gives no rows.
    """
    a, b = _text_keys()
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       a.alias("text_a"), b.alias("text_b"), filled("text").alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    measured = materialize(
        rows.mapInArrow(_measured, f"doc_id {doc_type}, host string, text_a long, text_b long, {counts}, {LINES}")
        .withColumn("row_id", F.monotonically_increasing_id()), "measured-texts")
    lines = measured.select("row_id", "host", "text_a", F.explode("lines").alias("line")).select(
        "row_id", "host", "text_a", "line.*")
    # The limit within a host needs its number of texts only for lines above the fixed minimum.
    often = (lines.groupBy("host", "hash").agg(F.count_distinct("text_a").alias("texts")).where(F.col("texts") > fewest))
    sizes = measured.groupBy("host").agg(F.count_distinct("text_a").alias("host_texts"))
    shared = often.join(sizes, "host").where(F.col("texts") > share * F.col("host_texts")).select("host", "hash")
    lost = (lines.join(shared, ["host", "hash"]).groupBy("row_id")
            .agg(F.sum("words").alias("shared_words"), F.array_sort(F.collect_list("number")).alias("shared_lines")))
    left = F.col("n_words") - F.col("shared_words")
    return (measured.drop("lines").join(lost, "row_id", "left")
            .withColumn("shared_words", F.coalesce("shared_words", F.lit(0).cast("long")))
            .withColumn("shared_lines", F.coalesce("shared_lines", F.array().cast("array<int>")))
            .withColumn("base_failed", (F.col("n_words") < least_words)
                        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= least_words)
                        & (100 * F.col("shared_words") <= most_shared * F.col("n_words")))
            .drop("row_id"))


def clean_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass :func:`judge_documents`, all columns, without their shared lines."""
    verdicts = judge_documents(docs, host, **limits).where("kept").select("host", "text_a", "text_b", "shared_lines").distinct()
    a, b = _text_keys(docs["text"])
    joined = docs.join(verdicts, (F.coalesce(docs[host].cast("string"), F.lit("")) == verdicts["host"])
                       & (a == verdicts["text_a"]) & (b == verdicts["text_b"]))
    rest = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(verdicts["shared_lines"], i))
    text = F.when(F.size(verdicts["shared_lines"]) == 0, docs["text"]).otherwise(F.array_join(rest, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "shared_words")
