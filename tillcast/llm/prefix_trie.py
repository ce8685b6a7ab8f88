"""The trie of shared conversation prefixes, which shows how many turns could be stored or computed once.

Every turn gets an id of 16 bytes, a digest of its role and text read as a big-endian number, so a
conversation is one byte string and conversations that start alike have neighbouring strings. Spark
sorts the strings into ranges; each task builds adaptive radix trees over stretches of its range and
emits a node wherever a path crosses the end of a turn. Only paths at the edges of a stretch go on
in another one. Their parts carry a digest of the path and are summed afterwards, less what two
neighbouring stretches both counted.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.text import filled, words
from tillcast.session import materialize

TURN_BYTES = 16
#: Turns in the trees of one stretch, which bounds a task's memory; one longer conversation may exceed it.
STRETCH_TURNS = 1 << 16
#: Ids of equal conversations are joined in texts of one such id range each.
ID_RANGE = 1 << 16
NOTHING = hashlib.sha256(b"").hexdigest()

SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, path binary, parent_path binary, "
          "place long, first_key binary, last_key binary, last_words array<int>")
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


class Node:
    """A radix tree node whose layout grows with its number of children.

    Up to 16 children are found by a search in their sorted bytes, up to 48 through an index of
    256 small numbers, and more directly by their byte. ``prefix`` is the compressed path to it.
    """

    __slots__ = ("prefix", "end", "bytes", "index", "children")

    def __init__(self, prefix: bytes, end: int | None = None):
        self.prefix, self.end, self.bytes, self.index, self.children = prefix, end, bytearray(), None, []

    def child(self, byte: int) -> Node | None:
        if self.index is not None:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        if self.bytes is None:
            return self.children[byte]
        at = bisect_left(self.bytes, byte)
        return self.children[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def add(self, byte: int, node: Node) -> None:
        if self.bytes is not None and len(self.bytes) == 16:
            self.index, self.bytes = bytearray(256), self.bytes[:]
            for place, b in enumerate(self.bytes, 1):
                self.index[b] = place
            self.bytes = None
        elif self.index is not None and len(self.children) == 48:
            wide = [None] * 256
            for b, place in enumerate(self.index):
                if place:
                    wide[b] = self.children[place - 1]
            self.index, self.children = None, wide
        if self.index is not None:
            self.children.append(node)
            self.index[byte] = len(self.children)
        elif self.bytes is None:
            self.children[byte] = node
        else:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.children.insert(at, node)

    def insert(self, key: bytes, end: int) -> None:
        node, at = self, 0
        while True:
            path = node.prefix
            if not key.startswith(path, at):
                same = shared_length(path, key[at:at + len(path)])
                below = Node(path[same + 1:], node.end)
                below.bytes, below.index, below.children = node.bytes, node.index, node.children
                node.prefix, node.end, node.bytes, node.index, node.children = path[:same], None, bytearray(), None, []
                node.add(path[same], below)
            at += len(node.prefix)
            if at == len(key):
                node.end = end
                return
            following = node.child(key[at])
            if following is None:
                node.add(key[at], Node(key[at + 1:], end))
                return
            node, at = following, at + 1


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes ``a`` and ``b`` have in common."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def _paths(key: bytes) -> list[bytes]:
    """A digest of every leading part of ``key`` that ends with a turn, the empty one first."""
    running, out = hashlib.sha256(), [hashlib.sha256().digest()]
    for at in range(0, len(key), TURN_BYTES):
        running.update(key[at:at + TURN_BYTES])
        out.append(running.digest())
    return out


def _blank(**values) -> dict:
    return dict.fromkeys(NAMES) | values


def counted_twice(last_key: bytes, last_words: list[int], next_key: bytes) -> list[dict]:
    """Corrections for the nodes that two neighbouring stretches of keys have in common."""
    common = shared_length(last_key, next_key) // TURN_BYTES
    ended = common * TURN_BYTES == len(last_key)
    out, saved = [], 0
    for depth, path in reversed(list(enumerate(_paths(last_key[:common * TURN_BYTES])))):
        saved += last_words[depth - 1] if depth else 0
        out.append(_blank(depth=depth, path=path, n_convs=0, n_children=-(depth < common), n_leaves=-ended, saved_tokens=saved))
    return out


def trie_nodes(convs: list[dict]) -> list[dict]:
    """The nodes above a sorted stretch of different conversations (key, words, n_convs, conv_id, ends).

    ``saved_tokens`` and the counts cover this stretch. Nodes on the path of the first or last
    key have their ``path``, since they may go on in a neighbouring stretch.
    """
    root = Node(b"")
    for i, conv in enumerate(convs):
        root.insert(conv["key"], i)
    edges = {0: _paths(convs[0]["key"]), len(convs) - 1: _paths(convs[-1]["key"])}
    order, todo = [], [(root, 0, None)]
    while todo:
        node, at, above = todo.pop()
        # members' first and last place, count, smallest id, childless nodes, tokens, topmost nodes below
        found = [len(convs), -1, 0, None, 0, 0, []]
        order.append((node, at, above, found))
        at += len(node.prefix)
        todo += [(child, at + 1, (found, at)) for child in node.children if child is not None]
    rows = []
    for node, at, above, found in reversed(order):
        bottom = at + len(node.prefix)
        if node.end is not None:
            conv = convs[node.end]
            found[:2] = min(found[0], node.end), max(found[1], node.end)
            found[2] += conv["n_convs"]
            found[3] = conv["conv_id"] if found[3] is None else min(found[3], conv["conv_id"])
        top = above[1] if above else -1
        for depth in range(bottom // TURN_BYTES, top // TURN_BYTES, -1):
            first, last, n, least, leaves, saved, below = found
            edge = edges.get(first) or edges.get(last)
            leaves = leaves if below else 1
            saved += (n - 1) * convs[first]["words"][depth - 1] if depth else 0
            ended = node.end is not None and depth * TURN_BYTES == bottom
            row = _blank(conv_id=least, depth=depth, n_convs=n, n_children=len(below), n_leaves=leaves, saved_tokens=saved,
                         ends_sha256=convs[node.end]["ends"] if ended else None, path=edge and edge[depth])
            for child in below:
                child["parent_conv_id"], child["parent_path"] = least, row["path"]
            rows.append(row)
            found[4:] = leaves, saved, [row]
        if above:
            up = above[0]
            up[0], up[1], up[2] = min(up[0], found[0]), max(up[1], found[1]), up[2] + found[2]
            up[3] = found[3] if up[3] is None else min(up[3], found[3])
            up[4], up[5] = up[4] + found[4], up[5] + found[5]
            up[6] += found[6]
    return rows


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each different conversation of sorted rows, with the SHA-256 of its members' ids."""
    current = None
    for batch in batches:
        for row in batch.to_pylist():
            if current and current["key"] == row["key"]:
                current["n_convs"] += row["n_convs"]
                current["ends"].update(b"," + row["ids"].encode())
                continue
            if current:
                yield current | {"ends": current["ends"].hexdigest()}
            current = row | {"ends": hashlib.sha256(row.pop("ids").encode())}
    if current:
        yield current | {"ends": current["ends"].hexdigest()}


def _build(most_turns: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, first, last = [], 0, None, None

        def close() -> pa.RecordBatch:
            rows = trie_nodes(held)
            if last:
                rows += counted_twice(last["key"], last["words"], held[0]["key"])
            return pa.RecordBatch.from_pylist(rows, schema=_ARROW)

        for conv in _different(batches):
            if turns >= most_turns:
                yield close()
                last, held, turns = held[-1], [], 0
            first = first or conv
            held.append(conv)
            turns += len(conv["words"]) + 1
        if held:
            yield close()
            yield pa.RecordBatch.from_pylist([_blank(place=first["place"], first_key=first["key"], last_key=held[-1]["key"],
                                                     last_words=held[-1]["words"])], schema=_ARROW)
    return build


_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}[kind])
                    for name, kind in (part.split() for part in SCHEMA.split(", "))])


def _between_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(counted_twice(row["last_key"], row["last_words"], row["next_key"]), schema=_ARROW)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, ``key`` (its turns' ids in order, joined) and the word count of every turn.

    Texts are replaced by digests before anything is shuffled.
    """
    role, text = filled("role"), filled("text")
    # The role's length keeps (role, text) pairs apart that read the same when joined.
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN_BYTES)
    narrow = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("id"), F.size(words(text)).alias("words")).alias("one"))
    if conversations is not None:
        narrow = narrow.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(
            narrow.schema["one"].dataType).alias("one")))
    return (narrow.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
            .select("conv_id", F.unhex(F.array_join("all.id", "")).alias("key"), F.col("all.words").alias("words")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row for every different beginning of a conversation in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal turn numbers by a digest of role and text.
    Null roles and texts are empty; repeated rows are repeated turns; rows without conv_id belong
    to no conversation. ``conversations`` may name conversations (conv_id) that have no turns.
    Other columns are ignored, and without conversations there are no rows.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that storing every shared turn once saves in the node's subtree) and
    ends_sha256 (of the ids, in order, whose conversation ends here).
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    alike = (conversation_keys(turns, conversations).groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
             .agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                  ids.alias("ids")))
    ranges = alike.repartitionByRange("key").sortWithinPartitions("key", "id_range").withColumn(
        "place", F.spark_partition_id().cast("long"))
    built = materialize(ranges.select("place", "key", "words", "n_convs", "conv_id", "ids").mapInArrow(_build(stretch_turns), SCHEMA), "trie-parts")
    ends = built.where("place is not null").select(
        "last_key", "last_words", F.lead("first_key").over(Window.orderBy("place")).alias("next_key"))
    between = ends.where("next_key is not null").mapInArrow(_between_ranges, SCHEMA)
    nodes = built.where("place is null")
    split = materialize(nodes.where("path is not null").unionByName(between).groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256")), "trie-edges")
    rest = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("path is null")
    parents = split.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    below_split = (inner.where("parent_path is not null").select("conv_id", "parent_path", *rest)
                   .unionByName(split.select("conv_id", "parent_path", *rest)).join(parents, "parent_path", "left"))
    return (inner.where("parent_path is null").select("conv_id", F.col("parent_conv_id").alias("parent"), *rest)
            .unionByName(below_split.drop("parent_path"))
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
