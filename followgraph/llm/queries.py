"""Corpus-preparation jobs over the tables of a folder, with production parameters.

Each takes ``(spark, tables_dir)``.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm import (best_fit, exact_dedup, lexical_search, mixing, neighbours, packing, quality, repeats, runs, simhash, surrogates,
                             token_files, toxicity)
from followgraph.llm.workspace import saved
from followgraph.session import run_dir

#: Scores from here on count as toxic.
TOXIC = 0.3


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each document's ids start, how many they
    are, and their checksum."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(spark, _documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids: one row for each piece."""
    pieces = packing.pack(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 ids as possible, uncut if they fit one."""
    pieces = best_fit.pack(spark, _documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(spark, _documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one of its equals that stays."""
    found = exact_dedup.exact_duplicates(spark, _documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    sized = saved(spark, mixing.sizes(_documents(spark, tables_dir)), "sizes")
    taken = mixing.mix(spark, sized, rising_weights(sized), max_repeats=3)
    return (taken.groupBy("doc_id", "text_hash", "size", "source_size", "target", "row").agg(F.sum("words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def rising_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in the order of their names, null last."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # one row a source
    return docs.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels: those of documents
    whose id has a checksum that leaves another remainder than 2."""
    documents = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity.score_toxicity(spark, documents, labelled_texts(spark, documents, tables_dir, ~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def labelled_texts(spark: SparkSession, documents: DataFrame, tables_dir: str, condition: Column | str = "true", most: int = 12_000) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their id, with ``toxic`` and ``quality``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(condition).dropDuplicates(["doc_id"])
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(most)
    return documents.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)


def personal_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data.

    The environment variable ``SURROGATE_KEY`` holds the secret; without it surrogates can be
    recomputed by anybody.
    """
    documents = surrogates.replace_personal_data(spark, _documents(spark, tables_dir), os.environ.get("SURROGATE_KEY", ""))
    return documents.select("doc_id", "text", "n_replaced")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    scores = quality.score_quality(spark, _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scores.withColumn("kept", F.col("score") >= 0.5)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 400 bytes or more that occur elsewhere too.  In
    ``text``, what is left of a character that a cut went through is replaced."""
    cut = repeats.remove_repeats(spark, _documents(spark, tables_dir), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return lexical_search.search(spark, _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), most=50)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs of 24 words and three periods or more, the
    strongest of them, and checksums of all runs and of the text without repetitions."""
    found = runs.find_runs(documents, shortest=24, times=3)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
