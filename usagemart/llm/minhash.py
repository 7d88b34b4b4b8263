"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Fast similarity sketching gives every set of shingles a row of coordinates; two
sets agree in a coordinate with a probability equal to their similarity. In each
round every shingle is thrown into one coordinate by a hash of its own, and the
smallest hash stays; later rounds only fill what is still empty, and the last
ones throw all shingles into one given coordinate each, so none stays empty. A
set with many shingles needs two or three rounds instead of one per coordinate.

Coordinates are cut into bands. Sets that agree in a whole band meet in a bucket,
and there all links are confirmed on the full sets: what members have in common
is counted shingle by shingle with a matrix product. A first pass over some of the
bands connects most copies, so that a second one over the others looks only at
buckets whose members are not connected yet. Buckets too large for one task are
cut into blocks, and each two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.llm.components import connected_components
from usagemart.session import shared_dir


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64 bits of each number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _seeds(count: int) -> np.ndarray:
    return mixed(np.arange(1, count + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct shingles, A-Z in lower case; fewer words are one shingle, none give an empty set."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.empty(0, dtype="u8")
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype="u8", count=len(words))
    size = min(len(words), shingle_words)
    odd = _seeds(shingle_words) | np.uint64(1)
    sums = np.full(len(words) - size + 1, size, dtype="u8")
    for k in range(size):
        sums += hashes[k:k + len(sums)] * odd[k]
    return np.unique(mixed(sums))


def sketch(elements: np.ndarray, coordinates: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes."""
    seeds, out, empty = _seeds(2 * coordinates), np.zeros(coordinates, dtype="u8"), np.ones(coordinates, dtype=bool)
    done = 0
    while done < coordinates and empty.any():
        rounds = min(coordinates - done, 1 + 4 * coordinates // len(elements))  # taken at once
        thrown = mixed(elements ^ seeds[done:done + rounds, None])
        thrown.sort(axis=1)
        thrown = thrown.ravel()
        places = ((thrown >> np.uint64(32)) * np.uint64(coordinates)) >> np.uint64(32)
        place, first = np.unique(places.astype("i8"), return_index=True)  # the earliest round, and its smallest hash
        new = empty[place]
        out[place[new]] = thrown[first[new]]
        empty[place] = False
        done += rounds
    for place in np.flatnonzero(empty):
        out[place] = mixed(elements ^ seeds[coordinates + place]).min()
    return out


def sketches(docs: DataFrame, shingle_words: int, bands: int, band_size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, and one hash for each band of its sketch (null for an empty set)."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd, salt = _seeds(band_size) | np.uint64(1), _seeds(bands)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(mixed((sketch(found, bands * band_size).reshape(bands, band_size) * odd).sum(axis=1, dtype="u8")
                                  ^ salt).view("i8") if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        of_batch, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shared_shingles(sets: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    counts = np.zeros((len(sets), len(sets)), dtype="i8")
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    twice = times[column] > 1
    owner, column = owner[twice], np.unique(column[twice], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, at_once):
        a, b = np.searchsorted(column, [start, start + at_once])
        has = np.zeros((len(sets), at_once), dtype="f4")
        has[owner[a:b], column[a:b] - start] = 1
        counts += (has @ has.T).astype("i8")
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def links_within(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected by any."""
    sizes, common = np.array([len(s) for s in sets]), shared_shingles(sets)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    group, found = np.arange(len(ids)), []
    for i in range(1, len(ids)):
        near = np.flatnonzero(similar[i, :i])
        groups, first = np.unique(group[near], return_index=True)
        found += [(ids[i], ids[j]) for j in near[first]]
        group[np.isin(group, groups)] = i
    return found


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the members of each bucket."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        current, ids, sets = None, [], []
        for batch in batches:
            for bucket, doc_id, found in zip(*(batch.column(c).to_pylist() for c in ("bucket", "id", "shingles"))):
                if bucket != current:
                    if len(ids) > 1:
                        yield out(links_within(ids, sets, percent))
                    current, ids, sets = bucket, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(found, dtype="u8"))
        if len(ids) > 1:
            yield out(links_within(ids, sets, percent))

    return (members.select("bucket", "id", "shingles").repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(links, "a bigint, b bigint"))


def _shingles_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """id and shingles, the hashes of the full set, of the documents with these ids."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.binary())],
                                             names=["id", "shingles"])

    wanted = docs.select("doc_id", "text").join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return wanted.mapInArrow(of_batch, "id bigint, shingles binary")


def find_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 85, bands: int = 25, band_size: int = 5,
                     first_bands: int = 4, block_docs: int = 1024, block_shingles: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest ``doc_id`` linked to it, itself included) and kept.

    Two documents link when their sets share at least ``percent`` per cent of
    all their shingles; with the default bands, one pair in a million of exactly
    that similarity is missed, fewer above it. A text without words, null
    included, links with nothing. Rows that repeat a ``doc_id`` must repeat its text.
    """
    shared_dir(docs.sparkSession)
    rows = sketches(docs, shingle_words, bands, band_size).checkpoint()
    distinct = (rows.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("d"))
                    .select("digest", F.col("d.doc_id").alias("id"), "d.n_shingles", "d.bands").checkpoint())

    def crowded(placed: DataFrame) -> DataFrame:
        """Bands that unconnected documents share, and into how many blocks their bucket is cut."""
        blocks = F.greatest(F.ceil(F.count(F.lit(1)) / (2 * block_docs)), F.ceil(F.sum("n_shingles") / (2 * block_shingles)))
        return (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("n"))
                      .where("low < high").select("band", F.when(F.col("n") > 1, 2 * F.col("n")).otherwise(1).cast("int").alias("blocks")))

    def placed(labelled: DataFrame, first: int, last: int) -> DataFrame:
        return labelled.select("id", "component", "n_shingles", F.explode(F.slice("bands", first + 1, last - first)).alias("band"))

    labelled = distinct.withColumn("component", F.col("id"))
    everywhere = placed(labelled, 0, bands)
    sets = _shingles_of(docs, everywhere.join(crowded(everywhere), "band", "left_semi").select("id").distinct(), shingle_words).checkpoint()
    links = None
    for first, last in ((0, first_bands), (first_bands, bands)):
        here = placed(labelled, first, last)
        block, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        members = (here.join(crowded(here), "band").select("id", "band", block.alias("block"), other.alias("other"))
                       .select("id", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("bucket")))
        found = _confirmed(members.join(sets, "id"), percent).checkpoint()
        links = found if links is None else links.union(found)
        linked = connected_components(links)
        labelled = distinct.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    classes = labelled.select("digest", "component")
    return (rows.join(classes, "digest", "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                .withColumn("kept", F.col("doc_id") == F.col("component_id")))
