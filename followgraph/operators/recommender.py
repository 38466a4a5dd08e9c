"""Who will a user follow next: a link-prediction model trained on the follow history.

Candidates for user ``u`` are the accounts followed by the accounts ``u`` follows
(friends of friends), which ``u`` does not follow yet.  Each candidate pair gets
features from the graph: the number of paths ``u -> w -> v``, the candidate's followers,
the user's followings, and whether the candidate already follows the user.  Training
uses a time split: features come from the graph at a cutoff time, and the label says
whether the user connected to the candidate after the cutoff.  The model is a
logistic regression (Spark ML, trained on the executors); scoring applies it to the
candidates of the current graph.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.operators.analytics import degrees
from followgraph.operators.graph import connection_changes, live_graph, start_graph
from followgraph.operators.graph_algorithms import two_step_paths

FEATURES = ["paths", "log_candidate_followers", "log_user_followings", "follows_back"]


def candidate_features(edges: DataFrame) -> DataFrame:
    """Friend-of-friend candidates of a graph with their features:
    ``u, v, paths, log_candidate_followers, log_user_followings, follows_back``."""
    e = edges.select("user1", "user2").distinct()
    paths = two_step_paths(e).groupBy("u", "v").agg(F.count(F.lit(1)).alias("paths"))
    known = e.select(F.col("user1").alias("u"), F.col("user2").alias("v"))
    cands = paths.join(known, ["u", "v"], "left_anti")
    deg = degrees(e)
    vin = deg.select(F.col("userId").alias("v"), F.log1p("followers").alias("log_candidate_followers"))
    uout = deg.select(F.col("userId").alias("u"), F.log1p("followings").alias("log_user_followings"))
    back = e.select(F.col("user1").alias("v"), F.col("user2").alias("u"), F.lit(1.0).alias("follows_back"))
    return (cands.join(vin, "v", "left").join(uout, "u", "left").join(back, ["u", "v"], "left")
                 .select("u", "v", F.col("paths").cast("double").alias("paths"),
                         F.coalesce("log_candidate_followers", F.lit(0.0)).alias("log_candidate_followers"),
                         F.coalesce("log_user_followings", F.lit(0.0)).alias("log_user_followings"),
                         F.coalesce("follows_back", F.lit(0.0)).alias("follows_back")))


def training_set(start_edges: DataFrame, events: DataFrame, cutoff_ts: int) -> DataFrame:
    """Candidates of the graph at ``cutoff_ts`` with ``label`` = 1.0 when the user made a
    connecting follow to the candidate after the cutoff."""
    before = events.where(F.col("ts") <= F.lit(cutoff_ts))
    graph_then = live_graph(start_edges, before)
    feats = candidate_features(graph_then)
    later = (connection_changes(events, start_graph(start_edges))
             .where((F.col("op") == F.lit("follow")) & (F.col("ts") > F.lit(cutoff_ts)))
             .select(F.col("user1").alias("u"), F.col("user2").alias("v")).distinct()
             .withColumn("label", F.lit(1.0)))
    return feats.join(later, ["u", "v"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def held_out_users(df: DataFrame, share: float = 0.2, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows by user (a user's rows all land on one side)."""
    bucket = F.abs(F.xxhash64("u", F.lit(seed))) % F.lit(1000)
    return df.where(bucket >= F.lit(int(share * 1000))), df.where(bucket < F.lit(int(share * 1000)))


def train(train_rows: DataFrame, reg: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the logistic regression on labelled candidate rows; positives are weighted up
    to balance the classes."""
    counts = {r["label"]: r["count"] for r in train_rows.groupBy("label").count().collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    weight = (neg / pos) if pos else 1.0
    rows = train_rows.withColumn("w", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                                               regParam=reg, maxIter=max_iter)])
    return pipe.fit(rows)


def area_under_roc(model: PipelineModel, rows: DataFrame) -> float:
    """Held-out ranking quality of the model (0.5 is chance)."""
    scored = model.transform(rows)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def recommend(model: PipelineModel, edges: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-scored candidates per user of the current graph:
    ``userId, position, suggested, score``."""
    scored = model.transform(candidate_features(edges))
    scored = scored.select("u", "v", vector_to_array("probability")[1].alias("score"))
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("v").asc())
    top = scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select(F.col("u").alias("userId"), F.col("position").cast("int").alias("position"),
                      F.col("v").alias("suggested"), "score")
