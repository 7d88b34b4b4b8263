"""One function per job on the documents table: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm import (exact_dedup, language, licenses, line_dedup, minhash, mixing, packing, quality, simhash, token_files,
                           toxicity, whitening)
from usagemart.llm.text import read_documents
from usagemart.session import scratch_path


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, given its host's failure rate."""
    return quality.judge(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed", "host_rate")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of four fifths of the documents."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    docs = read_documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs.where(~held_out), labels)
    return toxicity.score(docs, model).withColumn("held_out", held_out)


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to token files and read place, length and checksum of each back."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_documents(spark, root), path)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled texts of two thirds of the documents."""
    docs = read_documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return language.classify(docs, language.fit(docs.where(~held_out))).withColumn("held_out", held_out)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_notices(read_documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.find_near_copies(read_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Layout of all documents in training sequences of 1,024 tokens."""
    return packing.pack(read_documents(spark, root), with_ids=False)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return line_dedup.cut_repeated_lines(read_documents(spark, root)).select("doc.doc_id", "n_cut_lines", "clean_text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes."""
    return mixing.mix(read_documents(spark, root)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of those with an equal text."""
    return exact_dedup.find_copies(read_documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of those that share most of its five-word shingles."""
    return minhash.find_near_copies(read_documents(spark, root))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every embedding on the four components of largest variance."""
    return whitening.whiten(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
