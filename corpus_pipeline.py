"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and is written as Parquet before the
next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from followgraph.llm.workspace import saved


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the limit for toxicity, learnt from all labels."""
    scores = toxicity.score_toxicity(spark, docs, queries.labelled_texts(spark, docs, tables_dir))
    return docs.join(scores.where(F.col("score") >= queries.TOXIC).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(spark, docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target shares, in training order; documents may repeat."""
    return mixing.mixed_documents(spark, docs, queries.rising_weights(docs), max_repeats=3)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [("toxicity", without_toxic), ("exact_duplicates", without_copies), ("near_duplicates", without_near_copies),
          ("source_mix", mixed), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
