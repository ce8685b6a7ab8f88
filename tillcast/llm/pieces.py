"""SentencePiece encoding and decoding over a lattice of pieces.

Texts are cut into units that no piece crosses. For every different unit of a batch, all
substrings up to the longest piece are looked up in the piece table; the hits are the edges of
the unit's lattice. A fold over the edges then picks the path. For the byte-pair models read
here, edges are taken from best to worst score and join two neighbouring parts whenever they
fit, which is the path that the model's own merge order gives. (A search for the highest sum of
scores would give other ids than such a model was made for.)
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chunks import mix
from tillcast.llm.text import filled

SPACE = "▁"
UNIT = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
#: Units remembered between batches before the memory is emptied.
REMEMBERED = 300_000
TOGETHER = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


@dataclass
class PieceTable:
    """Pieces as hashes in ascending order with their ids and ranks (0: best score)."""

    text: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    longest: int
    first_byte: int


def substring_hashes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of code points follows."""
    n = len(points)
    steps, back = np.full(n + 1, _STEP), np.full(n + 1, _UNSTEP)
    steps[0] = back[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * np.cumprod(steps)[:-1], out=sums[1:])
    return sums, np.cumprod(back)


def hashed(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[0][end] - sums[0][start]) * sums[1][start])


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def read_pieces(model_file: str) -> PieceTable:
    """The ordinary pieces of a byte-pair SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    text = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) else model.id_to_piece(i).encode() for i in every]
    own = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    names = [model.id_to_piece(i) for i in own]
    ends = np.cumsum([0, *map(len, names)])
    hashes = hashed(substring_hashes(code_points(names)), ends[:-1], ends[1:])
    ranks = np.empty(len(own), np.int64)
    ranks[np.argsort([-model.get_score(i) for i in own], kind="stable")] = np.arange(len(own))
    order = np.argsort(hashes)
    return PieceTable(text, hashes[order], np.array(own)[order], ranks[order], max(map(len, names)),
                      next(i for i in every if model.is_byte(i)))


def lookup(table: PieceTable, hashes: np.ndarray) -> np.ndarray:
    """The position of every hash in the table, or -1."""
    at = np.minimum(np.searchsorted(table.hashes, hashes), len(table.hashes) - 1)
    return np.where(table.hashes[at] == hashes, at, -1)


def join_parts(inner: np.ndarray, unit: np.ndarray, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> None:
    """Fold the lattices: clear inner boundaries (a flag per character) as edges join two parts.

    Edges go from best to worst, left to right among equals. Step k takes the k-th edge of every
    unit at once. ``inner[p]`` tells whether a part begins at character p.
    """
    order = np.lexsort((start, rank, unit))
    unit, start, end = unit[order], start[order], end[order]
    firsts = np.flatnonzero(np.diff(unit, prepend=-1))
    count = np.diff(np.append(firsts, len(unit)))
    by_count = np.argsort(-count, kind="stable")
    firsts, count = firsts[by_count], count[by_count]
    longest = int((end - start).max(initial=1))
    reach = np.arange(1, longest)
    for k in range(int(count.max(initial=0))):
        edge = firsts[:np.searchsorted(-count, -k, "left")] + k
        s, e = start[edge], end[edge]
        whole = inner[s] & inner[e]
        s, e = s[whole], e[whole]
        at = np.minimum(s[:, None] + reach, len(inner) - 1)
        between = inner[at] & (at < e[:, None])
        one = between.sum(axis=1) == 1
        inner[(s + 1 + between.argmax(axis=1))[one]] = False


def encode_units(units: list[str], table: PieceTable) -> list[np.ndarray]:
    """The ids of every unit."""
    length = np.fromiter(map(len, units), np.int64, len(units))
    ends = np.cumsum(length)
    points = code_points(units)
    owner, stop = np.repeat(np.arange(len(units)), length), np.repeat(ends, length)
    sums, place = substring_hashes(points), np.arange(len(points))
    edges = []
    for n in range(2, table.longest + 1):
        start = place[place + n <= stop]
        hit = lookup(table, hashed(sums, start, start + n))
        start, hit = start[hit >= 0], hit[hit >= 0]
        edges.append((owner[start], start, start + n, table.ranks[hit]))
    inner = np.ones(len(points) + 1, bool)
    join_parts(inner, *(np.concatenate(c) for c in zip(*edges)))
    bounds = np.flatnonzero(inner)
    start = bounds[:-1]
    hit = lookup(table, hashed(sums, start, bounds[1:]))
    ids, repeat = table.ids[hit], np.ones(len(hit), np.int64)
    missing = np.flatnonzero(hit < 0)
    spelled = {m: chr(points[start[m]]).encode("utf-8", "replace") for m in missing}
    repeat[missing] = [len(spelled[m]) for m in missing]
    out = np.repeat(ids, repeat)
    first = np.cumsum(repeat) - repeat
    for m, data in spelled.items():
        out[first[m]:first[m] + len(data)] = np.frombuffer(data, np.uint8).astype(np.int64) + table.first_byte
    cuts = np.cumsum(np.bincount(owner[start], repeat, len(units)).astype(np.int64))
    return np.split(out.astype(np.int32), cuts[:-1])


def decode(ids: np.ndarray, table: PieceTable) -> str:
    """The text of some ids; undoes encoding exactly for texts without U+2581."""
    return b"".join([table.text[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _encoded(table: PieceTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            column, first = batch.column("text"), 0
            while first < len(batch):
                units, size, last = [], 0, first
                while last < len(batch) and size < TOGETHER:
                    text = column[last].as_py()
                    units.append(UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [])
                    size, last = size + len(text), last + 1
                if len(known) > REMEMBERED:
                    known.clear()
                if new := list({u for some in units for u in some if u not in known}):
                    known.update(zip(new, encode_units(new, table)))
                ids = [np.concatenate([known[u] for u in some]) if some else np.zeros(0, np.int32) for some in units]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                     pa.array([decode(i, table) == column[first + n].as_py() for n, i in enumerate(ids)])],
                    ["doc_id", "piece_ids", "restored"])
                first = last
    return run


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, piece_ids and restored (decoding gives the text back) of every document.

    Null and empty texts have no ids. Repeated rows are each encoded; other columns are ignored.
    """
    texts = docs.select("doc_id", filled("text").alias("text"))
    return texts.mapInArrow(_encoded(read_pieces(model_file)), "doc_id long, piece_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of every encoded document; null ids give a null text."""
    table = read_pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(ids, table) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as piece ids, with the proof that they decode to its text."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
