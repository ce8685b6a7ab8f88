"""Benchmark passages inside documents, found by q-gram counts and confirmed by alignment.

A passage of m characters that was copied with at most k edits still shares m + 1 - q(k + 1)
q-grams with the original, all near one diagonal. Shared q-grams are counted in overlapping
diagonal bands; only bands that reach this bound are aligned. Short items take a smaller q, so
that the bound leaves room for all their edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text import filled
from tillcast.session import materialize

#: The longest q-grams, and the shortest items looked for.
Q = 8
#: Benchmark text that one pass over the documents looks for; larger benchmarks take more passes.
BLOCK_BYTES = 4 << 20
TOGETHER = 1 << 20
SLOT_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str | None) -> bytes:
    """Lower case, one space between words."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def gram_length(length: int, edits: int) -> int:
    """The longest q for which an item with this many edits still shares q or more q-grams."""
    return max(1, min(Q, (length + 1) // (edits + 2))) if edits else Q


def grams(data: bytes, q: int) -> np.ndarray:
    """The q bytes, eight at most, at every position as one number."""
    n = max(0, len(data) - q + 1)
    if not n:
        return np.zeros(0, "<u8")
    if q == 8:
        return np.ndarray((n,), "<u8", data, strides=(1,))
    return np.ndarray((n,), "<u8", data + bytes(8 - q), strides=(1,)) & np.uint64((1 << 8 * q) - 1)


@dataclass
class Passages:
    """An index of the q-grams of some benchmark items with the same q: ``codes`` are the different q-grams in
    order, and code c occurs at ``item`` and ``place`` from ``first[c]`` to ``first[c + 1]``."""

    q: int
    ids: list[int]
    texts: list[bytes]
    edits: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    slots: np.ndarray


def index_passages(items: list[tuple[int, bytes]], edit_percent: int) -> list[Passages]:
    """One index for each q that the items need."""
    by_q: dict[int, list[tuple[int, bytes]]] = {}
    for item in items:
        length = len(item[1])
        by_q.setdefault(gram_length(length, length * edit_percent // 100), []).append(item)
    return [_indexed(q, own, edit_percent) for q, own in by_q.items()]


def _indexed(q: int, items: list[tuple[int, bytes]], edit_percent: int) -> Passages:
    edits = np.array([len(t) * edit_percent // 100 for _, t in items], np.int64)
    codes = np.concatenate([grams(t, q) for _, t in items])
    item = np.repeat(np.arange(len(items)), [len(t) - q + 1 for _, t in items])
    place = np.concatenate([np.arange(len(t) - q + 1) for _, t in items])
    order = np.argsort(codes, kind="stable")
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[(codes * _SPREAD) >> np.uint64(64 - SLOT_BITS)] = True
    different, first = np.unique(codes[order], return_index=True)
    return Passages(q, [i for i, _ in items], [t for _, t in items], edits, different, np.append(first, len(codes)), item[order], place[order], slots)


def shared_grams(a: bytes, b: bytes, q: int) -> int:
    """How many q-grams two texts have in common, repeats counted as often as both have them."""
    (x, n), (y, m) = (np.unique(grams(t, q), return_counts=True) for t in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def aligned(passage: bytes, window: bytes) -> tuple[int, int]:
    """(edits, end): the cheapest alignment of the whole passage inside the window."""
    at = window.find(passage)
    if at >= 0:
        return 0, at + len(passage)
    text, across = np.frombuffer(window, np.uint8), np.arange(len(window) + 1)
    cost = np.zeros(len(window) + 1, np.int64)
    for i, c in enumerate(passage, 1):
        new = np.minimum(cost + 1, np.concatenate(([i], cost[:-1] + (text != c))))
        cost = np.minimum.accumulate(new - across) + across
    end = int(cost.argmin())
    return int(cost[end]), end


def find_passages(texts: list[bytes], known: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, end, edits) of every region that holds an item within its edit budget."""
    data = b"\n".join(texts)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = grams(data, known.q)
    at = np.flatnonzero(known.slots[(codes * _SPREAD) >> np.uint64(64 - SLOT_BITS)])
    code = np.minimum(np.searchsorted(known.codes, codes[at]), len(known.codes) - 1)
    same = known.codes[code] == codes[at]
    at, code = at[same], code[same]
    low = known.first[code]
    count = known.first[code + 1] - low
    posting = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) if len(at) else at
    item, diagonal = known.item[posting], np.repeat(at, count) - known.place[posting]
    width = known.edits[item] + 1
    band = diagonal // width + 2  # two more, so that no band is negative
    band[diagonal < -width] = 0
    keys, shared = np.unique(band + (item << 40), return_counts=True)
    shared[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)  # with the next band: twice the width, overlapping
    item, band = keys >> 40, (keys & ((1 << 40) - 1)) - 2
    lengths = np.array([len(t) for t in known.texts])
    enough = shared >= np.maximum(1, lengths[item] + 1 - known.q * (known.edits[item] + 1))
    found: dict[tuple[int, int, int], int] = {}
    for i, b in zip(item[enough], band[enough]):
        k, m = int(known.edits[i]), len(known.texts[i])
        middle = max(0, int(b) * (k + 1) + k + m // 2)
        row = min(int(np.searchsorted(starts, middle, "right")) - 1, len(texts) - 1)
        for r in {row, max(0, row - 1), min(row + 1, len(texts) - 1)}:
            first = max(int(starts[r]), int(b) * (k + 1) - k)
            last = min(int(starts[r + 1]) - 1, (int(b) + 2) * (k + 1) + m + k)
            # The band may lie across two texts; each must reach the bound on its own.
            if last - first >= m - k and shared_grams(data[first:last], known.texts[i], known.q) >= m + 1 - known.q * (k + 1):
                edits, end = aligned(known.texts[i], data[first:last])
                if edits <= k:
                    found[r, int(i), first + end - int(starts[r])] = edits
    for (r, i, end), edits in found.items():
        yield r, i, end, edits


def _searched(indexes: list[Passages]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, first, size = [], [], 0, 0
            for n, text in enumerate(batch.column("text")):
                texts.append(normal(text.as_py()))
                size += len(texts[-1])
                if size >= TOGETHER or n + 1 == len(batch):
                    for known in indexes:
                        for r, i, end, edits in find_passages(texts, known):
                            rows.append((batch.column("doc_id")[first + r].as_py(), batch.column("text_key")[first + r].as_py(),
                                         known.ids[i], texts[r].count(b" ", 0, max(0, end - len(known.texts[i]))),
                                         texts[r].count(b" ", 0, end) + 1, edits))
                    texts, first, size = [], n + 1, 0
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "text_key", "item_id", "first_word", "end_word", "edits"])
    return run


def leaked_passages(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 10) -> DataFrame:
    """One row per region of a document that holds a benchmark item.

    Columns: doc_id, text_key, item_id, first_word, end_word (exclusive; words split at white
    space) and edits. Case and white space are ignored; up to ``edit_percent`` of an item's
    bytes may differ. Items under 8 bytes say too little to prove a leak and are skipped, as are
    null texts. An item that occurs twice gives two rows, and repeated rows give repeated
    results. Empty tables give no rows.
    """
    texts = docs.select("doc_id", "text", F.xxhash64(filled("text")).alias("text_key"))
    schema = "doc_id long, text_key long, item_id long, first_word long, end_word long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    block, size = [], 0

    def search() -> DataFrame:
        return found.unionByName(materialize(texts.mapInArrow(_searched(index_passages(block, edit_percent)), schema), "leaks"))

    for row in benchmark.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if len(text := normal(row.text)) >= Q:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_BYTES:
            found, block, size = search(), [], 0
    return search() if block else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 10) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    leaks = leaked_passages(docs, benchmark, edit_percent).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_doc_id"])
                     & (F.xxhash64(filled("text")) == leaks["_text_key"]), "left_anti")


def leaks_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return leaked_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
