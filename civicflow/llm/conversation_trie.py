"""Shared beginnings of conversations, as the nodes of a prefix trie.

Every turn becomes an id of eight bytes, a hash of its role and text, and a
conversation the row of its turns' ids. Adaptive radix trees index these rows:
nodes grow from a short list of children to an index and to a full table, and
bytes without a branch are packed into one node. Branches may fall inside an
id, but only the depths where a whole turn ends are nodes of the result.

Equal conversations are one row with a count. The rows are sorted and cut into
ranges, and each range has its own trees. A node whose conversations lie
in one tree is complete there. Only nodes on the path between two neighbouring
trees are split, a few for each cut; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.source_mix import word_count
from civicflow.llm.tables import stored

WIDTH = 8
#: Bytes of turn ids that one tree indexes, unless one conversation is longer.
TREE_BYTES = 1 << 19
_SMALL, _MEDIUM = 16, 48
_NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


@dataclass(slots=True)
class Node:
    """One node of an adaptive radix tree, with the bytes that lead to it.

    Up to 16 children are found in a list of their bytes, up to 48 through an
    index of all bytes, and more in a table with a place for every byte.
    """

    path: bytes
    value: tuple | None = None
    bytes_: bytearray | None = field(default_factory=bytearray)
    kids: list = field(default_factory=list)

    def child(self, byte: int) -> Node | None:
        if self.bytes_ is None:
            return self.kids[byte]
        if len(self.bytes_) == 256:
            at = self.bytes_[byte] - 1
        else:
            at = self.bytes_.find(byte)
        return self.kids[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Set the child of ``byte``, and change the layout when it is full."""
        if self.bytes_ is None:
            self.kids[byte] = node
        elif len(self.bytes_) == 256:
            at = self.bytes_[byte] - 1
            if at >= 0:
                self.kids[at] = node
            elif len(self.kids) < _MEDIUM:
                self.kids.append(node)
                self.bytes_[byte] = len(self.kids)
            else:
                self.kids = [self.kids[i - 1] if i else None for i in self.bytes_]
                self.bytes_, self.kids[byte] = None, node
        else:
            at = self.bytes_.find(byte)
            if at >= 0:
                self.kids[at] = node
            elif len(self.kids) < _SMALL:
                self.bytes_.append(byte)
                self.kids.append(node)
            else:
                index = bytearray(256)
                for i, b in enumerate(self.bytes_, 1):
                    index[b] = i
                self.bytes_ = index
                self.put(byte, node)


def shared(a: bytes, b: bytes) -> int:
    """Leading bytes that ``a`` and ``b`` have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differs.argmax())


def insert(root: Node, key: bytes, value: tuple) -> None:
    node, at = root, 0
    while True:
        if at == len(key):
            node.value = value
            return
        kid = node.child(key[at])
        if kid is None:
            node.put(key[at], Node(key[at:], value))
            return
        common = shared(kid.path, key[at : at + len(kid.path)])
        if common < len(kid.path):  # the path splits here
            upper = Node(kid.path[:common])
            kid.path = kid.path[common:]
            upper.put(kid.path[0], kid)
            node.put(key[at], upper)
            kid = upper
        node, at = kid, at + common


@dataclass(slots=True)
class _Visit:
    """A tree node on the way from the root down, and the sums of its subtree on the way back up."""

    node: Node
    up: int
    start: int
    state: object  # MD5 of all bytes before the node, then through it
    before: int  # bytes shared with the neighbour before, -1 without one
    after: int
    ids: list[bytes] = field(default_factory=list)  # of the turns that end in this node
    n: int = 0
    conv: int | None = None
    words: bytes = b""
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def enter(self, before: bytes, after: bytes) -> None:
        """Find the turns that end here, and how far the neighbours share the path."""
        path, end = self.node.path, self.start + len(self.node.path)
        if self.before == self.start:
            self.before += shared(path, before[self.start : end])
        if self.after == self.start:
            self.after += shared(path, after[self.start : end])
        self.state = self.state.copy()
        at = 0
        for stop in range(WIDTH - self.start % WIDTH, len(path) + 1, WIDTH):
            self.state.update(path[at:stop])
            self.ids.append(self.state.digest())
            at = stop
        self.state.update(path[at:])

    def add(self, n: int, conv: int, words: bytes) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.words = self.words or words


def trie_nodes(rows: list[tuple[bytes, int, int, bytes]], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """Nodes of one tree: the columns of the result, whether trees share the node, and the same of its parent.

    ``rows`` has each distinct conversation's turn ids, number of copies, least
    conversation id and words per turn (64-bit numbers in a row), in order.
    ``before`` and ``after`` are its neighbours outside. A node that ``before``
    has too is counted there, and here only adds conversations.
    """
    root = Node(b"")
    for key, *value in rows:
        insert(root, key, tuple(value))

    visits = [_Visit(root, -1, 0, hashlib.md5(), -1 if before is None else 0, -1 if after is None else 0)]
    for i, v in enumerate(visits):  # grows on the way down
        v.enter(before or b"", after or b"")
        end = v.start + len(v.node.path)
        visits.extend(_Visit(kid, i, end, v.state, v.before, v.after) for kid in v.node.kids if kid)
    visits[0].ids.append(hashlib.md5().digest())

    found, known = [], {}
    for i in range(len(visits) - 1, -1, -1):
        v = visits[i]
        if v.node.value:
            v.add(*v.node.value)
        deepest = (v.start + len(v.node.path)) // WIDTH
        for k in range(len(v.ids) - 1, -1, -1):
            depth = deepest - len(v.ids) + 1 + k
            counted, goes_on = depth * WIDTH > v.before, depth * WIDTH <= v.after
            v.leaves += counted and not v.children and not goes_on
            cost = int.from_bytes(v.words[WIDTH * (depth - 1) : WIDTH * depth]) if depth else 0
            v.saved += (v.n - counted) * cost
            split = not counted or goes_on
            found.append((i, k, depth, v.conv, v.n, v.children, v.leaves, v.saved, split))
            known[v.ids[k]] = v.conv, split
            v.children = int(counted)
        if i:
            up = visits[v.up]
            up.add(v.n, v.conv, v.words)
            up.children, up.leaves, up.saved = up.children + v.children, up.leaves + v.leaves, up.saved + v.saved

    for i, k, *columns in found:
        own = visits[i].ids[k]
        while not k and i:  # the parent ends in a node above
            i = visits[i].up
            k = len(visits[i].ids)
        parent = visits[i].ids[k - 1] if k else None
        yield own, parent, *columns, *known.get(parent, (None, False))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (its turns' ids in a row) and ``words`` (per turn) of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number,
    NULL first; equal numbers in an order that their content decides. A NULL
    role or text is empty. ``conversations`` may name further ids, in
    ``conv_id``, that have no turns. Rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct("turn", F.xxhash64(role, text).alias("id"), word_count(text).alias("words"))
    rows = turns.select("conv_id", one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    listed = rows.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    listed = listed.agg(F.array_sort(F.collect_list("turn")).alias("turns"))  # passes over NULL

    def packed(column: str):
        """64-bit numbers in a row, big-endian."""
        digits = F.transform(F.col(column), lambda x: F.lpad(F.hex(x), 2 * WIDTH, "0"))
        return F.unhex(F.array_join(digits, ""))

    return listed.select("conv_id", packed("turns.id").alias("key"), packed("turns.words").alias("words"))


def _split_trees(rows: DataFrame) -> DataFrame:
    """The nodes of all trees over ``rows`` (``key``, ``n``, ``conv_id``, ``words``), with what is split between them."""
    ranged = stored(rows.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "conversation_ranges")
    edges = ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()  # one row per range
    around = {
        e["part"]: (bytes(edges[i - 1]["high"]) if i else None, bytes(edges[i + 1]["low"]) if i + 1 < len(edges) else None)
        for i, e in enumerate(edges)
    }

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, before = None, [], 0, None
        for batch in batches:
            for at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if at != part:
                    if held:
                        yield result(held, before, around[part][1])
                    part, held, size, before = at, [], 0, around[at][0]
                elif size > TREE_BYTES:
                    yield result(held, before, row[0])
                    held, size, before = [], 0, held[-1][0]
                held.append(tuple(row))
                size += len(row[0]) + 1
        if held:
            yield result(held, before, around[part][1])

    def result(held: list, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*trie_nodes(held, before, after)), kinds)], names
        )

    names = [*(c.split()[0] for c in _NODE.split(", ")), "split", "parent_conv_id", "parent_split"]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.bool_(), pa.int64(), pa.bool_()]
    ordered = ranged.select("part", "key", "n", "conv_id", "words").repartition("part").sortWithinPartitions("part", "key")
    return ordered.mapInArrow(trees, f"{_NODE}, split boolean, parent_conv_id long, parent_split boolean")


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (see :func:`turn_sequences`).

    ``node`` identifies it: the MD5 of its turns' ids, so a conversation ends at
    the node ``md5(key)``. ``depth`` is its number of turns, from the root with
    none. ``conv_id`` is the least conversation that begins so, and
    ``parent_conv_id`` that of the node one turn shorter. ``n_convs`` counts the
    conversations, ``n_children`` the nodes one turn longer, ``n_leaves`` the
    nodes without children at or below it. ``saved_tokens`` sums, over the
    same nodes, the words of the last turn for every conversation but one: what
    is saved by reading each shared turn once. No conversations, no nodes.
    """
    distinct = sequences.groupBy("key").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words")
    )
    nodes = stored(_split_trees(distinct), "trie_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = stored(
        nodes.filter("split").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "split_nodes"
    )
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.filter("NOT split").select(*columns, "parent_conv_id", "parent_split")
    both = whole.unionByName(joined.select(*columns, F.lit(None).cast("long").alias("parent_conv_id"), F.lit(True).alias("parent_split")))
    parents = joined.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv"))
    known = both.filter("NOT parent_split").select(*columns, "parent_conv_id")
    looked_up = both.filter("parent_split").join(parents, F.col("parent") == F.col("above"), "left")
    return known.union(looked_up.select(*columns, F.col("above_conv").alias("parent_conv_id")))


def end_digests(sequences: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: a digest of the ids of the conversations that end at each node.

    Ids are joined by commas in ascending order. They stream through the digest, so equal conversations can be many.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ends = sequences.select(F.unhex(F.md5("key")).alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
