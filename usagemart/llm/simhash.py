"""Near-duplicate documents by SimHash fingerprints, compared in BK-trees.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its
word shingles; near copies differ in few bits. Equal fingerprints are merged
first. Fingerprints within ``most_bits`` of each other agree in at least one of
``most_bits + 1`` blocks of bits, so they are dealt into shards by the value of
each block, and each shard is searched on its own. A shard that holds too many
fingerprints is dealt again by blocks of its remaining bits, until it is small
or has few bits left.

Within a shard a BK-tree holds the fingerprints: a child hangs from its parent
by the number of bits in which they differ, and a search follows only edges
within the radius. The links found there are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.llm.components import connected_components
from usagemart.session import shared_dir

_BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: A-Z in lower case, shingles hashed by XXH64 with seed 42, repeats counted.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
    votes = np.zeros(_BITS, dtype="int64")
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text takes
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


class BKTree:
    """Fingerprints, each hung from its parent by the number of bits in which they differ."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, item: int) -> None:
        if self.root is None:
            self.root = (item, {})
            return
        node = self.root
        while (bits := (node[0] ^ item).bit_count()) in node[1]:
            node = node[1][bits]
        node[1][bits] = (item, {})

    def within(self, item: int, radius: int) -> list[int]:
        """The fingerprints that differ from ``item`` in at most ``radius`` bits."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, children = todo.pop()
            bits = (other ^ item).bit_count()
            if bits <= radius:
                found.append(other)
            todo += [child for edge, child in children.items() if bits - radius <= edge <= bits + radius]
        return found


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs``."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), dtype="u8", count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view("i8"))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(of_batch, "doc_id bigint, fingerprint bigint")


def _blocks(free: list[int], count: int) -> list[list[int]]:
    """The free bits in ``count`` blocks of nearly equal size."""
    return [list(map(int, block)) for block in np.array_split(np.array(free), count)]


class _Shard:
    """The tree of one shard, and which of its fingerprints are connected so far."""

    def __init__(self) -> None:
        self.tree, self.up = BKTree(), {}

    def _top(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def connect(self, item: int, most_bits: int) -> list[int]:
        """Add a fingerprint; returns those near it that were in different groups until now, one of each."""
        self.up[item] = item
        joined = []
        for other in self.tree.within(item, most_bits):
            if (top := self._top(other)) != self._top(item):
                self.up[top] = item
                joined.append(other)
        self.tree.add(item)
        return joined


def _search(shards: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) within each shard, enough to connect all fingerprints that are within reach of each other."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard, ids = None, _Shard(), {}
        for batch in batches:
            found = []
            unsigned = batch.column("fingerprint").to_numpy().view("u8").tolist()
            for key, doc_id, item in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), unsigned):
                if key != current:
                    current, shard, ids = key, _Shard(), {}
                ids[item] = doc_id
                found += [(doc_id, ids[other]) for other in shard.connect(item, most_bits)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (shards.select("key", "id", "fingerprint").repartition("key").sortWithinPartitions("key")
                  .mapInArrow(links, "a bigint, b bigint"))


def near_links(distinct: DataFrame, most_bits: int = 2, shard_size: int = 4096) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in at most ``most_bits`` bits.

    ``distinct`` has id and fingerprint, each fingerprint once. A shard with b
    bits left has at most 2^b fingerprints, so dealing ends after a few rounds.
    """
    todo = distinct.select("id", "fingerprint", F.lit("").alias("path"), F.lit(0).cast("long").alias("key"))
    free, links = {"": list(range(_BITS))}, None  # the bits that a shard's fingerprints need not share, by path
    while True:
        blocks = {path: np.array_split(np.array(bits), most_bits + 1) for path, bits in free.items()}
        choices = F.create_map(*[x for path, parts in blocks.items() for x in (F.lit(path), F.array(*[
            F.struct(F.lit(f"{path}{k}").alias("path"), F.lit(int(np.bitwise_or.reduce(
                np.left_shift(np.uint64(1), part.astype("u8"))).view("i8"))).cast("long").alias("mask"))
            for k, part in enumerate(parts)]))])
        dealt = (todo.select("id", "fingerprint", "key", F.explode(choices[F.col("path")]).alias("block"))
                     .select("id", "fingerprint", "block.path", F.xxhash64(
                         "key", "block.path", F.col("fingerprint").bitwiseAND(F.col("block.mask"))).alias("key")))
        sizes = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shards = dealt.join(sizes, "key").checkpoint()
        found = _search(shards.where(F.col("n") <= shard_size), most_bits)
        links = found if links is None else links.union(found)
        todo = shards.where(F.col("n") > shard_size).select("id", "fingerprint", "path", "key")
        if todo.isEmpty():
            return links
        free = {f"{path}{k}": sorted({*free[path]} - {*part.tolist()})
                for path, parts in blocks.items() for k, part in enumerate(parts)}


def find_near_copies(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest ``doc_id`` linked to it, itself included.

    Fingerprints link when they differ in at most ``most_bits`` bits, also
    through others. Texts without words, null ones included, have fingerprint
    0 and link like any other. One row per row of ``docs``.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    linked = connected_components(near_links(distinct, most_bits))
    classes = (distinct.join(linked, "id", "left")
                       .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "fingerprint")
                .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
