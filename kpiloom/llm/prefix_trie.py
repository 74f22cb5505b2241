"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Every task inserts its conversations, batch by batch, into a z-fast trie. That trie keeps only
nodes where conversations end or part. Each is found in a hash table under the prefix at its
two-fattest depth, so a binary search over the depth finds where a new conversation leaves the
trie. The edges are then expanded to one node per turn, and the tasks' nodes are summed up. What
depends on a whole subtree follows from sums over the prefixes of the conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.session import run_folder

TRIE_TURNS = 500_000   # a task hands over its trie and starts a new one beyond this many turns
BUSY_SHARE = 1000      # a parent is busy if it has more than this part of all nodes as children
IDS_PER_PART = 1 << 16
ROOT = b""

NODES = "key binary, parent binary, depth int, words int, n_convs long, owner struct<conv_id: long, end: binary>"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A place where conversations end or part: its depth, the depth of its parent, and the
    prefix keys and word counts of a conversation through it."""

    __slots__ = ("above", "depth", "keys", "words", "children", "ends", "owner")

    def __init__(self, above: int, depth: int, keys: list[bytes], words: list[int]):
        self.above, self.depth, self.keys, self.words = above, depth, keys, words
        self.children: dict[bytes, Node] = {}
        self.ends, self.owner = 0, None


class ZFastTrie:
    """A compacted trie over sequences that are given by the keys of all their prefixes."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [])
        self.table: dict[bytes, Node] = {}
        self.turns = 0

    def _file(self, node: Node) -> None:
        self.table[node.keys[two_fattest(node.above, node.depth)]] = node

    def _exit(self, keys: list[bytes]) -> Node:
        """The deepest node whose whole prefix begins the sequence, or the node on whose edge the
        sequence leaves the trie."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.table.get(keys[depth])
            if found is None:
                high = depth - 1
            elif found.depth < len(keys) and keys[found.depth] == found.keys[found.depth]:
                node, low = found, found.depth
            else:
                return found
        return node.children.get(keys[node.depth + 1], node) if node.depth + 1 < len(keys) else node

    def insert(self, conv_id: int, keys: list[bytes], words: list[int]) -> None:
        node, end = self._exit(keys), len(keys) - 1
        # Keys agree up to where the sequence leaves the edge.
        shared = bisect_left(range(node.above + 1, min(node.depth, end) + 1), True, key=lambda d: keys[d] != node.keys[d]) + node.above
        if shared < node.depth:
            upper = Node(node.above, shared, node.keys, node.words)
            parent = self._parent(node)
            parent.children[node.keys[parent.depth + 1]] = upper
            upper.children[node.keys[shared + 1]] = node
            node.above = shared
            self._file(upper)
            self._file(node)
            node = upper
        if shared < end:
            leaf = Node(shared, end, keys, words)
            node.children[keys[shared + 1]] = leaf
            self._file(leaf)
            self.turns += end - shared
            node = leaf
        node.ends += 1
        node.owner = min(node.owner or (conv_id, keys[-1]), (conv_id, keys[-1]))

    def _parent(self, node: Node) -> Node:
        if node.above == 0:
            return self.root
        # The parent's prefix begins the node's, so the search for that prefix ends there.
        return self._exit(node.keys[:node.above + 1])

    def expand(self) -> pa.RecordBatch:
        """One row per prefix, with how many sequences begin with it and the first of them."""
        order, todo = [], [self.root]
        while todo:
            order.append(node := todo.pop())
            todo += node.children.values()
        counts = {}
        rows = []
        for node in reversed(order):
            below = [counts[id(child)] for child in node.children.values()]
            count = node.ends + sum(n for n, _ in below)
            owner = min([o for _, o in below] + ([node.owner] if node.owner else []))
            counts[id(node)] = count, owner
            rows += [(node.keys[d], node.keys[d - 1] if d else None, d, node.words[d - 1] if d else 0, count, owner)
                     for d in range(node.above + 1, node.depth + 1)]
        keys, parents, depths, words, counts, owners = zip(*rows)
        ids, ends = zip(*owners)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int32()), pa.array(words, pa.int32()),
            pa.array(counts, pa.int64()),
            pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(ends, pa.binary())], ["conv_id", "end"])],
            ["key", "parent", "depth", "words", "n_convs", "owner"])


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation with a digest of every prefix of its turns, the empty one first."""
    for batch in batches:
        keys = []
        for turns in batch["turns"].to_pylist():
            so_far, found = hashlib.blake2b(digest_size=16), [ROOT]
            for turn in turns:
                so_far.update(turn)
                found.append(so_far.digest())
            keys.append(found)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(keys, pa.list_(pa.binary())), batch["words"]], ["conv_id", "keys", "words"])


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for conv_id, keys, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "keys", "words"))):
            trie.insert(conv_id, keys, words)
            if trie.turns > TRIE_TURNS:
                yield trie.expand()
                trie = ZFastTrie()
    if trie.root.ends or trie.root.children:
        yield trie.expand()


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes that a conversation owns add to each of its prefixes. It owns the last ones,
    so the shallower prefixes get all of it."""
    for batch in batches:
        keys, leaves, saved = [], [], []
        for path, own in zip(batch["keys"].to_pylist(), batch["own"].to_pylist()):
            below = np.cumsum([node["saved"] for node in reversed(own)])[::-1]
            keys += path
            saved += [int(below[0])] * (len(path) - len(own)) + below.tolist()
            leaves += [int(own[-1]["is_leaf"])] * len(path)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                                         ["key", "n_leaves", "saved_tokens"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, whose parts follow one another. Only one part is held at a time."""
    key, digest = None, None
    for batch in batches:
        found = []
        for k, part in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if k == key:
                digest.update(b"," + part.encode())
            else:
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(part.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("key", "ends_sha256"), row)) for row in found], pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``. Null roles and texts are empty, a null array has no turns, and rows without a
    ``conv_id`` are left out. A repeated row counts again. Without conversations there is no node.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree), ``saved_tokens`` (words of the
    subtree's turns that other conversations repeat) and ``ends_sha256`` (a digest of the ids of
    the conversations that end there).
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix_trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    plain = lambda c: F.coalesce(c, F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digest = lambda t: F.unhex(F.md5(F.concat(F.length(plain(t["role"])), F.lit(":"), plain(t["role"]), plain(t["text"]))))
    paths = stored(conversations.filter(F.col("conv_id").isNotNull())
                   .select(F.col("conv_id").cast("long"), F.transform(turns, digest).alias("turns"),
                           F.transform(turns, lambda t: _count_words(plain(t["text"]))).alias("words"))
                   .mapInArrow(_prefix_keys, "conv_id long, keys array<binary>, words array<int>"), "paths")
    nodes = stored(paths.mapInArrow(_local_nodes, NODES).groupBy("key")
                   .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
                        F.sum("n_convs").alias("n_convs"), F.min("owner").alias("owner")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "counted")

    # Each node belongs to its first conversation, which then has one row with all it owns.
    end = F.element_at("keys", -1)
    own = nodes.groupBy(F.col("owner.conv_id").alias("conv_id"), F.col("owner.end").alias("end")).agg(F.sort_array(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).alias("is_leaf")))).alias("own"))
    below = (paths.withColumn("end", end).dropDuplicates(["conv_id", "end"]).join(own, ["conv_id", "end"]).select("keys", "own")
             .mapInArrow(_subtree_parts, "key binary, n_leaves long, saved_tokens long")
             .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    # The ids that end at one node may be very many: they are joined in parts, then digested in order.
    parts = (paths.groupBy(end.alias("key"), F.floor(F.col("conv_id") / IDS_PER_PART).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    ends = (parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
            .mapInArrow(_digest_ids, "key binary, ends_sha256 string"))

    # Few parents can be busy, so these are broadcast; no other one has many children.
    total = nodes.count()
    names = nodes.select(F.col("key").alias("parent"), F.col("owner.conv_id").alias("parent_conv_id"), "n_children")
    is_busy = F.col("n_children") > total // BUSY_SHARE
    busy = F.broadcast(names.filter(is_busy).drop("n_children"))
    with_parent = nodes.join(busy, "parent").unionByName(
        nodes.join(busy, "parent", "left_anti").join(names.filter(~is_busy).drop("n_children"), "parent", "left"))
    return (with_parent.join(below, "key").join(ends, "key", "left")
            .select(F.col("owner.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
