"""Trie of conversations by their turns: which openings are shared, by how many, and what that saves.

A conversation becomes a path of prefix digests, one per turn, so equal openings
have equal digests wherever they are. Each task builds a z-fast trie of the
paths it reads and hands on one row per node instead of one per turn; rows of
one node are then summed across tasks.

A z-fast trie keeps compacted nodes only, each for a range of depths without
branches. A node is stored under the digest at the depth in its range that the
most powers of two divide, its handle. The node where a path leaves the trie is
thus found by a binary search over depths that asks for one handle at each step.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import batched, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitcast.session import scratch_path, ship_package
from fitcast.sources.tables import write_parquet

#: Digest of the textless root, and turns that a task's trie holds before it is handed on.
ROOT, MOST_TURNS = bytes(16), 1_000_000

PATHS = "conv_id long, digests array<binary>, sizes array<long>"
NODES = "digest binary, parent binary, depth long, size long, conv_id long, n_convs long, leaves long, saved long"


class Node:
    """A range of depths, ``low`` (its parent's) exclusive to ``high``, on which no path branches or ends before ``high``."""

    __slots__ = ("low", "high", "path", "parent", "totals", "conv_id")

    def __init__(self, low: int, high: int, path: tuple[list[bytes], list[int]], parent: Node | None):
        self.low, self.high, self.path, self.parent = low, high, path, parent
        self.totals, self.conv_id = [0, 0, 0], float("inf")


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class PrefixTrie:
    """Z-fast trie of digest paths with totals per node."""

    def __init__(self):
        self.root = Node(0, 0, ([], []), None)
        self.handles: dict[bytes, Node] = {}
        self.branches: dict[bytes, Node] = {}  # by the digest just below the parent
        self.turns = 0

    def _handle(self, node: Node) -> bytes:
        return node.path[0][two_fattest(node.low, node.high) - 1]

    def last_node_on(self, digests: list[bytes]) -> Node:
        """The deepest node that lies on a path as a whole."""
        node, low, high = self.root, 0, len(digests)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(digests[middle - 1])
            if found is None:
                high = middle - 1
            elif found.high <= len(digests) and found.path[0][found.high - 1] == digests[found.high - 1]:
                node, low = found, found.high
            else:
                return found.parent  # the path leaves within this node's range
        return node

    def node_for(self, digests: list[bytes], sizes: list[int]) -> Node:
        """The node that ends where the path does, made if need be."""
        above, length = self.last_node_on(digests), len(digests)
        if above.high == length:
            return above
        below = self.branches.get(digests[above.high])
        if below is not None:
            low, high = above.high + 1, min(below.high, length)
            while low < high:  # how far the path follows the range
                middle = (low + high + 1) // 2
                low, high = (middle, high) if below.path[0][middle - 1] == digests[middle - 1] else (low, middle - 1)
            del self.handles[self._handle(below)]
            split = Node(above.high, low, below.path, above)
            below.low, below.parent = low, split
            self.branches[digests[above.high]] = split
            self.branches[below.path[0][low]] = below
            for node in (split, below):
                self.handles[self._handle(node)] = node
            above = split
            if low == length:
                return split
        new = Node(above.high, length, (digests, sizes), above)
        self.branches[digests[above.high]] = self.handles[self._handle(new)] = new
        self.turns += length - above.high
        return new

    def insert(self, paths: list[tuple]) -> None:
        """Add a batch of ``(conv_id, digests, sizes, totals)``; equal paths are looked up once."""
        equal = defaultdict(list)
        for path in paths:
            equal[path[1][-1] if path[1] else ROOT].append(path)
        for same in equal.values():
            node = self.node_for(same[0][1], same[0][2])
            node.totals = [sum(x) for x in zip(node.totals, *(path[3] for path in same))]
            node.conv_id = min(node.conv_id, *(path[0] for path in same))

    def expand(self):
        """A row for every depth of every node, with the totals of all paths through it."""
        for node in sorted({*self.handles.values(), self.root}, key=lambda n: -n.high):
            digests, sizes = node.path
            for depth in range(node.high, node.low, -1):
                yield (digests[depth - 1], digests[depth - 2] if depth > 1 else ROOT, depth, sizes[depth - 1],
                       node.conv_id, *node.totals)
            above = node.parent
            if above is None:
                yield (ROOT, None, 0, 0, node.conv_id, *node.totals)
            else:
                above.totals = [a + b for a, b in zip(above.totals, node.totals)]
                above.conv_id = min(above.conv_id, node.conv_id)


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """``(conv_id, digests, sizes)``: per conversation the digest of each opening and the characters of each turn.

    Texts are hashed before turns are brought together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"),
                    F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
                    F.char_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if others is not None:
        rows = rows.union(others.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))

    def run(batches):
        for batch in batches:
            paths = []
            for turns in batch.column(1).to_pylist():
                digest, path = ROOT, []
                for turn in turns:
                    digest = xxhash.xxh3_128_digest(digest + turn["digest"])
                    path.append(digest)
                paths.append(path)
            sizes = [[turn["size"] for turn in turns] for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.list_(pa.binary())),
                                              pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "digests", "sizes"])

    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .mapInArrow(run, PATHS))


def total_by_node(paths: DataFrame, n_convs: Column, leaves: Column, saved: Column) -> DataFrame:
    """Every node that paths run through, with the sums of three numbers and the smallest id over these paths."""
    names = [c.split()[0] for c in NODES.split(", ")]
    kinds = [pa.binary()] * 2 + [pa.int64()] * 6

    def run(batches):
        def tries():
            trie = PrefixTrie()
            for batch in batches:
                conv_id, digests, sizes, *totals = (column.to_pylist() for column in batch.columns)
                trie.insert(list(zip(conv_id, digests, sizes, zip(*totals))))
                if trie.turns > MOST_TURNS:
                    yield trie
                    trie = PrefixTrie()
            yield trie

        for trie in tries():
            if trie.root.conv_id < float("inf") or trie.handles:
                for rows in batched(trie.expand(), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    found = paths.select("conv_id", "digests", "sizes", *(c.cast("long").alias(n) for c, n in
                                                           ((n_convs, "n_convs"), (leaves, "leaves"), (saved, "saved"))))
    return found.mapInArrow(run, NODES).groupBy("digest", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "leaves", "saved")))


def digest_ends(paths: DataFrame) -> DataFrame:
    """``(digest, ends_sha256)``: SHA-256 of the ascending ids, joined by commas, of the conversations that end at a node.

    Ids stream through the hash in order, so a node may have any number of them.
    """
    def run(batches):
        rows = ((end, conv_id) for batch in batches for end, conv_id in zip(*(c.to_pylist() for c in batch.columns)))

        def ends():
            for end, same in groupby(rows, lambda row: row[0]):
                total = hashlib.sha256(str(next(same)[1]).encode())
                for part in batched(same, 10_000):
                    total.update("".join(f",{conv_id}" for _, conv_id in part).encode())
                yield end, total.hexdigest()

        for part in batched(ends(), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (pa.binary(), pa.string()))],
                                             ["digest", "ends_sha256"])

    end = F.when(F.size("digests") > 0, F.element_at("digests", -1)).otherwise(F.lit(ROOT))
    return (paths.select(end.alias("end"), "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
            .mapInArrow(run, "digest binary, ends_sha256 string"))


def shared_openings(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on, as a node of their trie.

    ``turns`` has ``(conv_id, turn, role, text)``; ``others`` may name further
    conversations, which then exist without turns. Turns follow their number,
    nulls first, and their content where numbers tie; a repeated row is a turn
    of its own. A null role or text is empty, and rows without ``conv_id``
    belong to no conversation. Without conversations there is no node.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``: the smallest id of the conversations that
    start so, turns of the opening, the smallest id of its parent's, and how
    many conversations start so. ``saved_tokens`` is what a prefix cache saves
    below the node, in characters: those of each turn, for every conversation
    but one that shares it.

    The first conversation that has an opening owns its node, so what a
    conversation owns is the end of its path. Sums over subtrees thus need a
    conversation's own part, added up along its path, and one number for all
    nodes above it.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = write_parquet(conversation_paths(turns, others), scratch_path(spark, "conversation-paths"))
    zero = F.lit(0)
    nodes = write_parquet(total_by_node(paths, F.lit(1), zero, zero), scratch_path(spark, "trie-nodes"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(
        F.count("*").alias("n_children"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = (nodes.drop("leaves", "saved").join(children, "digest", "left").fillna(0, ["n_children"])
             .withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(onward))
             .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("size")).over(onward)))
    nodes = write_parquet(nodes, scratch_path(spark, "trie-owned"))

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("leaves").alias("leaves"),
                                         F.max("saved").alias("saved")).where("first > 0")
    above = paths.join(owned, "conv_id").select(
        "conv_id", *(F.slice(c, F.lit(1), F.col("first").cast("int") - 1).alias(c) for c in ("digests", "sizes")),
        "leaves", "saved")
    below = total_by_node(above, zero, F.col("leaves"), F.col("saved")).select(
        "digest", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "digest", "left").join(digest_ends(paths), "digest", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
