"""From raw documents to training sequences, in stages that each write their result.

Documents in an uncertain language go; passages that an earlier document has
are cut; one document of each group of near copies stays; sources are mixed to
their weights; and the texts are encoded and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm import language, line_dedup, mixing, packing, simhash
from usagemart.llm.text import read_documents
from usagemart.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is certain, judged by samples of the languages that ``lang`` names."""
    return language.recognised(docs, language.fit(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; a text that is all repeated becomes empty."""
    clean = line_dedup.cut_repeated_lines(docs)
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return clean.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = simhash.find_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", cut_repeated_passages),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written to the shared folder and read again."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
