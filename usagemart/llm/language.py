"""Language identification by compression.

For each language a sample of its texts serves as a raw-content zstandard
dictionary. A text compresses best with the dictionary of its own language:
words and word parts it shares with the sample cost a reference instead of
their letters. Long texts are compressed in blocks, so that a text cannot
become its own dictionary. When the two smallest results are nearly equal the
language is uncertain and the document is marked as rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.text import hashed_sample

UNKNOWN = "und"
_BLOCK_CHARS = 3000


def fit(docs: DataFrame, sample_docs: int = 300, sample_chars: int = 1500) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``.

    The sample is bounded: from each language, the first ``sample_chars``
    characters of ``sample_docs`` documents, chosen by a hash of ``doc_id``.
    Rows without text or language teach nothing; those that repeat a ``doc_id``
    count as often as they occur.
    """
    taught = docs.where("text is not null and lang is not null and trim(text) != ''")
    # At most sample_docs ids of each language, so texts are picked where they lie.
    ids = hashed_sample(taught.select("doc_id", "lang"), "lang", sample_docs)
    chosen = taught.select("doc_id", "lang", F.substring("text", 1, sample_chars).alias("text")).join(F.broadcast(ids), ["doc_id", "lang"])
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place", "text").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(texts).lower().encode() for lang, texts in samples.items()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list:
    import zstandard

    out = []
    for _, sample in dictionaries:
        shared = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False))
    return out


def identifier(spark: SparkSession, dictionaries: dict[str, bytes], least_margin: float = 0.01,
               level: int = 6) -> Callable[[Column], Column]:
    """A function from a text column to a struct of lang_pred, score, margin and rejected.

    ``margin`` is how much larger the second-smallest result is, as a share of
    the smallest. Texts with a margin below ``least_margin`` are rejected, as are
    null texts and those without a letter, whose language is ``und``. Ties go to
    the language that comes first by name. With no dictionaries all is ``und``.
    """
    shipped = spark.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def one(text: str | None) -> tuple[str, float, float, bool]:
        known = shipped.value
        if not text or not known or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0, True
        text = text.lower()
        blocks = [text[at:at + _BLOCK_CHARS].encode() for at in range(0, len(text), _BLOCK_CHARS)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in _compressors(known, level)]
        best = int(np.argmin(sizes))
        others = sizes[:best] + sizes[best + 1:]
        margin = (min(others) - sizes[best]) / sizes[best] if others else 1.0
        score = 1 / sum(math.exp((sizes[best] - s) / math.sqrt(sizes[best])) for s in sizes)
        return known[best][0], score, margin, margin < least_margin

    @F.arrow_udf("struct<lang_pred: string, score: double, margin: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        columns = zip(*(one(t.as_py()) for t in texts)) if len(texts) else [()] * 4
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["lang_pred", "score", "margin", "rejected"])

    return identify


def classify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """doc_id, lang_pred, score, margin and rejected, one row per row of ``docs``; see ``identifier``."""
    identify = identifier(docs.sparkSession, dictionaries, least_margin)
    return docs.select("doc_id", identify(F.col("text")).alias("found")).select("doc_id", "found.*")


def recognised(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """The rows of ``docs`` whose language is certain."""
    identify = identifier(docs.sparkSession, dictionaries, least_margin)
    return docs.where(~identify(F.col("text"))["rejected"])
