"""What conversations have in common from their start: a trie of turns with counts for each node.

Each prefix of a conversation is a node, named by a digest that folds in one turn
after another. Counting members by digest merges equal prefixes of all
conversations. Sums over subtrees are taken in shards of whole conversations: a
conversation's prefixes are a path from the root, and every node is given to the
path of its smallest member, so each node counts once although many shards hold
its ancestors, and a very common first turn is spread over all of them.

Within a shard a minimal perfect hash gives each digest its slot in flat arrays.
Slots keep their digest, so a look-up is verified. Values are added to the parents'
slots from the deepest nodes up, and what shards found for a node is added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.llm.minhash import mixed
from usagemart.llm.text import word_count
from usagemart.session import shared_dir

_NODE = ["node_a", "node_b"]


class SlotTable:
    """A minimal perfect hash of distinct keys of 128 bits, given as two arrays: n keys have the slots 0 to n - 1.

    Keys are thrown into a table twice their number; those that fall alone are
    placed, and the others are thrown again into a smaller one.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left_a, left_b, used = a, b, 0
        while len(left_a):
            places = self._places(left_a, left_b, len(self.levels), 2 * len(left_a))
            alone = np.bincount(places, minlength=2 * len(left_a)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            crowded = ~alone[places]
            left_a, left_b = left_a[crowded], left_b[crowded]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a.view("u8") ^ mixed(b.view("u8") + np.uint64(level))) % np.uint64(size)).astype("i8")

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, rank) in enumerate(self.levels):
            places = self._places(a[left], b[left], level, len(alone))
            placed = alone[places]
            out[left[placed]] = rank[places[placed]]
            left = left[~placed]
        return out

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one that is not in the table."""
        slots = self._slots(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, depth, node, parent, words of the last turn, and ends, for every prefix of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("content"),
                        word_count(F.col("text")).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, depth, node = None, None, 0, bytes(16)

        def out(rows: list[tuple]) -> pa.RecordBatch:
            ids, depths, nodes, parents, words, ends = zip(*rows) if rows else [()] * 6
            keys = [np.frombuffer(b"".join(x), dtype="i8").reshape(-1, 2) for x in (nodes, parents)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(depths, pa.int64()), *(pa.array(k[:, i].copy()) for k in keys for i in (0, 1)),
                 pa.array(words, pa.int64()), pa.array(ends, pa.bool_())],
                names=["conv_id", "depth", *_NODE, "parent_a", "parent_b", "words", "ends"])

        for batch in batches:
            found = []
            for conv_id, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words"))):
                if last is None or conv_id != current:
                    if last:
                        found.append((*last, True))
                    current, depth, node = conv_id, 0, bytes(16)
                    last = (conv_id, 0, node, node, 0)
                if content is not None:
                    found.append((*last, False))
                    parent, depth = node, depth + 1
                    node = blake2b(parent + content, digest_size=16).digest()
                    last = (conv_id, depth, node, parent, words)
            yield out(found)
        if last:
            yield out([(*last, True)])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content").select("conv_id", "content", "words")
                .mapInArrow(walk, "conv_id bigint, depth bigint, node_a bigint, node_b bigint, parent_a bigint, parent_b bigint, "
                                  "words bigint, ends boolean"))


def subtree_sums(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Children, leaves and saved tokens in the subtree of each node, of the nodes that these whole paths own."""
    order = np.lexsort((rows["node_b"], rows["node_a"]))
    a, b = rows["node_a"][order], rows["node_b"][order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    table = SlotTable(a[new], b[new])
    slots, parents = table.find(rows["node_a"], rows["node_b"]), table.find(rows["parent_a"], rows["parent_b"])
    depth, parent = np.zeros(len(table.a), dtype="i8"), np.zeros(len(table.a), dtype="i8")
    depth[slots], parent[slots] = rows["depth"], parents
    children, leaves, saved = (np.zeros(len(table.a), dtype="i8") for _ in range(3))
    own = rows["own"]
    leaves[slots[own]], saved[slots[own]] = rows["leaf"][own], rows["saved"][own]
    np.add.at(children, parents[own & (rows["depth"] > 0)], 1)
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1)[:-1]:  # all but the root
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    some = (children > 0) | (leaves > 0) | (saved > 0)
    return {"node_a": table.a[some], "node_b": table.b[some], "n_children": children[some], "n_leaves": leaves[some],
            "saved_tokens": saved[some]}


def _sums(paths: DataFrame, shard_rows: int) -> DataFrame:
    """Sums over subtrees by shard; a shard has whole conversations and about ``shard_rows`` rows."""
    names = ["conv_id", "depth", *_NODE, "parent_a", "parent_b", "own", "leaf", "saved"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            return pa.RecordBatch.from_pydict(subtree_sums({c: rows.column(c).to_numpy() for c in names}))

        held, size = [], 0
        for batch in batches:
            if size + batch.num_rows > shard_rows and size:
                ids = batch.column("conv_id").to_numpy()
                same = int(np.searchsorted(ids, held[-1].column("conv_id")[-1].as_py(), side="right"))
                held.append(batch.slice(0, same))
                batch = batch.slice(same)
                if batch.num_rows:
                    yield out(held)
                    held, size = [], 0
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield out(held)

    return (paths.select(*names).repartition("conv_id").sortWithinPartitions("conv_id")
                 .mapInArrow(shards, "node_a bigint, node_b bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"))


def _ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, rising and joined by commas."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found: list[tuple]) -> pa.RecordBatch:
            a, b, digest = zip(*found) if found else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                              names=[*_NODE, "ends_sha256"])

        current, digest = None, None
        for batch in batches:
            found = []
            for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "conv_id"))):
                if (a, b) != current:
                    if current:
                        found.append((*current, digest.hexdigest()))
                    current, digest = (a, b), sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            yield out(found)
        if current:
            yield out([(*current, digest.hexdigest())])

    return (rows.where("ends").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
                .mapInArrow(digests, "node_a bigint, node_b bigint, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 1_000_000) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id and parent_conv_id are the smallest members of the prefix and of the
    one a turn shorter (null for the empty prefix, the root); depth counts turns.
    n_convs counts members, n_children the prefixes a turn longer, n_leaves the
    prefixes below that nothing continues, itself included. saved_tokens is what
    storing each shared turn below once saves, in words. ends_sha256 is the
    SHA-256 of the ids of the conversations that end here.

    Turns count in order of ``turn``, null first, ties by content; a null role or
    text is an empty one; repeated rows are turns of their own. ``conversations``
    (conv_id) adds conversations without turns. Nothing in gives nothing out. A
    shard holds at least one whole conversation, at some 100 bytes a turn.
    """
    shared_dir(turns.sparkSession)
    rows = prefixes(turns, conversations).checkpoint()
    nodes = rows.groupBy(*_NODE).agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_a").alias("parent_a"),
                                     F.max("parent_b").alias("parent_b"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
                                     F.count_if("ends").alias("n_ends")).checkpoint()
    owned = nodes.select(*_NODE, "conv_id", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(True).alias("own"))
    paths = (rows.drop("words", "ends").join(owned, [*_NODE, "conv_id"], "left")
                 .fillna(0, ["leaf", "saved"]).fillna(False, ["own"]))
    sums = _sums(paths, shard_rows).groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(sums, _NODE, "left").join(_ends(rows), _NODE, "left")
                  .join(parents, ["parent_a", "parent_b"], "left"))
    return found.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
                        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
