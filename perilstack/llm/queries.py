"""Each operator over its whole table, as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilstack.llm import (
    embedding_dedup, hidden_markov, license_scan, minhash_dedup, mixing, packing, quality, token_counts,
    toxicity, web_archive, whitening,
)


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one to keep."""
    return minhash_dedup.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, with a checksum per piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.pack_sequences(docs, tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.chance(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.chance(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.GOOD_FROM).cast("int")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of each vector, scaled to variance one, a row per component."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal vectors within each label."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document; a seventh of the ids is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return hidden_markov.score_documents(docs.select("doc_id", "text", held_out.alias("held_out")), "held_out")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_scan.scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, weight`` of labelled documents for the draw of the training mix: good ones tend to come first."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document for the training mix; documents labelled good are drawn first."""
    return mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), quality_weights(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, as read back from its WARC archive."""
    chunks = web_archive.archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    number = lambda urn: F.substring_index(urn, ":", -1).cast("long")
    return chunks.where("is_last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
    )
