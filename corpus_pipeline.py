"""Prepare a training corpus: drop toxic documents and near copies, mix sources, pack sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of input
tables. Its result is written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilstack.llm.minhash_dedup import near_duplicates
from perilstack.llm.mixing import mix_sources
from perilstack.llm.packing import pack_sequences
from perilstack.llm.queries import quality_weights, tokenizer
from perilstack.llm.staging import stage
from perilstack.llm.toxicity import TOXIC_FROM, fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't count as toxic."""
    source = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_toxicity(source, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.chance(F.col("text")) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it, to the nearest whole copy.

    Where a source is taken in part, documents labelled good are drawn first. A document without
    words (null, empty or blank) has nothing to give to the mix and gets no copy.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    mixed = mix_sources(docs, quality_weights(spark, sf_dir)).select("doc_id", copies.alias("copies")).where("copies > 0")
    row = F.struct(*[docs[c] for c in docs.columns])  # as a whole, whatever the columns are called
    return docs.join(mixed, "doc_id").select(F.explode(F.array_repeat(row, mixed["copies"])).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row per piece of a document."""
    return pack_sequences(docs, tokenizer("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
