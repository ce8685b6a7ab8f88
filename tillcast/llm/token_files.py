"""Token ids in ORC files: written in doc_id order, read back in stripes.

ORC stores ids run-length encoded and bit-packed in stripes that tasks read in parallel. Row
indexes and a Bloom filter on ``doc_id`` let a lookup skip stripes without reading ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text import filled, with_total_before
from tillcast.session import fresh_folder

STRIPE_BYTES = 16 << 20
#: Texts are encoded together up to this many characters, which bounds a worker's memory.
TOGETHER = 1_000_000
UNIT = re.compile(r"\s*\S+|\s+")
#: White space for Python, but not for tokenizers: texts with it are encoded as one unit.
OTHER_SPACE = re.compile(r"[\x1c-\x1f]")
#: Texts with none of these have single spaces and line ends alone, which need no pattern to be cut at.
RUNS = ("  ", " \n", "\n ", "\n\n")
RARE_ASCII = ("\0", *(c for c in map(chr, range(128)) if c.isspace() and c not in " \n"), *RUNS)
RARE = (*RARE_ASCII, *(c for c in map(chr, range(128, 1 << 16)) if c.isspace()))
KNOWN_UNITS = 500_000
END_ID = 0


def text_units(text: str) -> list[str]:
    """The text cut before white space that follows another character; a unit may be empty."""
    if not any(map(text.__contains__, RARE_ASCII if text.isascii() else RARE)):
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return [text] if OTHER_SPACE.search(text) else UNIT.findall(text)


class UnitEncoder:
    """A tokenizer that encodes each different unit of text once and remembers its ids.

    A unit is a stretch of white space with what follows up to the next white space. Byte-level
    tokenizers never join a character with white space after it, so the ids of a text are those
    of its units. The first KNOWN_UNITS different units are remembered, which bounds the memory.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.number: defaultdict[str, int] = defaultdict(lambda: len(self.number))
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text ended by ``end_id``, and how many each has."""
        known, units, per_text = len(self.number), [], []
        for text in texts:
            found = text_units(text)
            per_text.append(len(found) + 1)
            units += map(self.number.__getitem__, found)
            units.append(-1)
        new = list(islice(reversed(self.number), len(self.number) - known))[::-1]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        # The end id has the last place in the table, which is also place -1.
        lengths = np.concatenate([self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded)), [1]])
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32), np.array([end_id], np.int32)])

        unit = np.array(units, np.int64)
        size, ends = lengths[unit], np.cumsum(lengths)[unit]
        stops = np.cumsum(size)
        out = ids[np.repeat(ends - stops, size) + np.arange(size.sum())]

        keep = max(known, min(len(self.number), KNOWN_UNITS))
        while len(self.number) > keep:
            self.number.popitem()
        self.lengths = lengths[:keep]
        self.ids = ids[:self.lengths.sum()]
        return out, np.diff(stops[np.cumsum(per_text) - 1], prepend=0)


@lru_cache(maxsize=1)
def unit_encoder(tokenizer_json: str) -> UnitEncoder:
    """One encoder for all tasks that a worker process runs."""
    return UnitEncoder(tokenizer_json)


def _encoded(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer_json)
        for batch in batches:
            texts = batch.column("text")
            first, size = 0, 0
            for i, length in enumerate(pc.utf8_length(texts).to_pylist()):
                size += length
                if size >= TOGETHER or i + 1 == len(batch):
                    some = slice(first, i + 1)
                    ids, n = encoder.encode(texts[some].to_pylist(), end_id)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[some], batch.column("text_key")[some], pa.array(n, pa.int32()),
                         pa.ListArray.from_arrays(np.cumsum([0, *n], dtype=np.int32), pa.array(ids))],
                        ["doc_id", "text_key", "n_tokens", "ids"])
                    first, size = i + 1, 0
    return run


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write doc_id, text_key, n_tokens and ids of every document as ORC under ``path``.

    Rows are sorted by doc_id (nulls first), then by a hash of the text, within and across
    files. Every document ends with ``end_id``; a null or empty text has only that. Repeated
    rows are each written. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = docs.select("doc_id", filled("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    (texts.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
     .mapInArrow(_encoded(tokenizer_json, end_id), "doc_id long, text_key long, n_tokens int, ids array<int>")
     .write.option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true").option("orc.compress", "ZSTD")
     .option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids``, only stripes that may hold them are read."""
    stored = spark.read.orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(ends).astype(np.int64)),
                                          pa.array(sums, pa.int64())], ["doc_id", "text_key", "n_tokens", "ids_crc32"])


def digests(stored: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    read = stored.select("doc_id", "text_key", "ids").mapInArrow(
        _digested, "doc_id long, text_key long, n_tokens long, ids_crc32 long")
    return with_total_before(read, ["doc_id", "text_key"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents, store their ids, and describe what the files hold."""
    path = fresh_folder(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{tables}/documents.parquet"),
                    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return digests(read_token_ids(spark, path))
