"""Packing documents into training sequences of one length with little padding.

Each document is encoded and ended with ``end_id``. Its full windows become
sequences of their own; what remains (shorter than a window) is packed. The
remainders of a block of documents are counted by length, in steps of 1/128 of
the window. All ways to fill a window with up to three such lengths are listed,
and non-negative least squares finds how often each should be used to consume
the counts. The counts are rounded to what is there; documents that are left
over are laid end to end and cut where a sequence is full.

Blocks hold a bounded number of tokens and are packed within one task, so the
work spreads over all tasks and needs no shuffle, and memory stays bounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from usagemart.llm.encode import encoder, tokenizer_spec

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
_STEPS = 128
_TEXTS = 256


@lru_cache(maxsize=1)
def shallow_fillings(steps: int = _STEPS) -> np.ndarray:
    """All ways to fill ``steps`` with one to three lengths, as counts: a row per length, a column per way."""
    ways = [(steps,)]
    ways += [(a, steps - a) for a in range(1, steps // 2 + 1)]
    ways += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    counts = np.zeros((steps + 1, len(ways)))
    for k, way in enumerate(ways):
        for length in way:
            counts[length, k] += 1
    return counts


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, dtype=bool)
    limit = tolerance * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max(initial=-np.inf) <= limit:
            break
        best = int(gradient.argmax())
        free[best] = True
        while True:
            trial = np.zeros(n)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold documents of these lengths, each token once."""
    lengths = np.asarray(lengths, dtype="int64")
    full, rest = lengths // window, lengths % window
    docs = np.repeat(np.arange(len(lengths)), full)
    within = np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)
    pieces = [np.stack([docs, within * window, np.full(len(docs), window), np.arange(len(docs)),
                        np.zeros(len(docs), dtype="int64")], axis=1)]
    sequences = len(docs)

    ends = np.flatnonzero(rest)
    steps = -(-rest[ends] * _STEPS // window)
    order = np.argsort(steps, kind="stable")
    ends, steps = ends[order], steps[order]
    there = np.bincount(steps, minlength=_STEPS + 1)
    next_of = np.cumsum(there) - there  # the next unused document of each length
    left = there.copy()
    fillings = shallow_fillings()
    usable = np.flatnonzero((fillings <= there[:, None]).all(axis=0))
    repeats = nonnegative_least_squares(fillings[:, usable], there.astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        way = fillings[:, usable[k]].astype("int64")
        parts = np.repeat(np.flatnonzero(way), way[way > 0])
        times = min(int(round(repeats[k])), int((left[parts] // way[parts]).min()))
        if times <= 0:
            continue
        offset = np.zeros(times, dtype="int64")
        for part in parts:
            chosen = ends[next_of[part]:next_of[part] + times]
            next_of[part] += times
            left[part] -= times
            pieces.append(np.stack([chosen, full[chosen] * window, rest[chosen],
                                    sequences + np.arange(times), offset], axis=1))
            offset = offset + rest[chosen]
        sequences += times

    over = np.concatenate([ends[n:n + k] for n, k in zip(next_of, left)] or [ends[:0]])
    if len(over):
        last = np.cumsum(rest[over])
        first = last - rest[over]
        cuts = np.unique(np.concatenate([first, np.arange(0, last[-1], window)]))
        owner = np.searchsorted(first, cuts, side="right") - 1
        pieces.append(np.stack([over[owner], full[over[owner]] * window + cuts - first[owner],
                                np.diff(np.append(cuts, last[-1])), sequences + cuts // window, cuts % window], axis=1))
    return np.concatenate(pieces)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0,
         block_tokens: int = 12_000_000, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it begins in the document and in its sequence, and its token ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Every token of
    every row lies in exactly one piece; a null text is an empty one and holds
    ``end_id`` alone; rows that repeat a ``doc_id`` are packed like any other.
    ``with_ids=False`` leaves the column ``token_ids`` out and keeps the checksum.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(doc_ids: list[pa.Array], ids: list[bytes], base: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) // 4 for x in ids])
        piece = pack_lengths(lengths, window)
        doc, start, length, sequence, offset = piece.T
        parts = [memoryview(ids[d])[4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        columns = [pa.concat_arrays(doc_ids).take(pa.array(doc)), pa.array(start), pa.array(length),
                   pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(lengths[doc]),
                   pa.array(base + sequence), pa.array(offset)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if with_ids:
            values = pa.Array.from_buffers(pa.int32(), int(length.sum()), [None, pa.py_buffer(b"".join(parts))])
            offsets = np.concatenate([[0], np.cumsum(length)]).astype("int32")
            columns, names = [*columns, pa.ListArray.from_arrays(pa.array(offsets), values)], [*names, "token_ids"]
        return pa.RecordBatch.from_arrays(columns, names=names), base + int(sequence.max()) + 1

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33  # sequences of different tasks never share an id
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                new = [x + end for x in encoder(spec.value).encode(some.column("text").to_pylist())]
                doc_ids.append(some.column("doc_id").cast(pa.int64()))
                ids += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    out, base = rows(doc_ids, ids, base)
                    yield out
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield rows(doc_ids, ids, base)[0]

    return docs.select("doc_id", "text").mapInArrow(pack_all, PIECE_SCHEMA + ", token_ids array<int>" * with_ids)
