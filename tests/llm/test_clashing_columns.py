"""Tables may have columns named like those that an operator works with."""

from pyspark.sql import functions as F

from followgraph.llm import exact_dedup, mixing, quality, surrogates

NAMES = ["quality", "n_replaced", "_id", "_hash", "_slot", "_place", "place", "doc", "views", "score"]


def test_clashing_columns(spark):
    rows = [(n, f"some text of {n % 30} for reading, call 10.1.2.{n % 30}", "s", "en") for n in range(60)]  # made-up addresses
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    for name in NAMES:
        docs = docs.withColumn(name, F.lit("kept"))
    unique = exact_dedup.without_exact_duplicates(spark, docs)
    assert unique.columns == docs.columns and unique.count() == 30 and unique.where("_place = 'kept'").count() == 30
    mixed = mixing.mixed_documents(spark, docs, docs.select("source").distinct().withColumn("weight", F.lit(1)))
    assert mixed.columns == docs.columns and mixed.where("_id = 'kept'").count() == 60
    replaced = surrogates.replace_personal_data(spark, docs, "key")
    assert replaced.columns.count("n_replaced") == 1 and replaced.where("n_replaced = 1 and _id = 'kept'").count() == 60
    labels = docs.select("doc_id", F.expr("int(doc_id div 4 % 2)").alias("quality"))
    assert quality.score_quality(spark, docs, labels).where("score is not null").count() == 60
