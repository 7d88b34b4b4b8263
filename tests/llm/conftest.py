"""Small document tables that the operator tests share. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts (ids from 0 on) or from full rows, with extra columns of awkward names."""
    def build(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", f"s{i % 3}", len(r or "")) for i, r in enumerate(rows)]
        df = spark.createDataFrame(full, COLUMNS)
        clashing = ["id", "key", "hash", "size", "n", "of", "doc", "words", "runs", "rank", "digest", "start", "target", "host", "row"]
        return df.select("*", *[F.lit("x").alias(c) for c in clashing])
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very short and very long texts."""
    rng = random.Random(7)
    vocabulary = ["red", "green", "Blue", "pâté", "#tag", "x,y", "数据", "a", "of", "the"]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (3, 49, 50, 51, 400)]
    return [None, "", "  \t\n ", "one", "one", "two words", *prose, prose[4], prose[4].replace("red", "Red", 1),
            "\n".join(prose), "long " * 30_000, "a  b \n c\x0b\x0cd\r\n", " nbsp em"]
