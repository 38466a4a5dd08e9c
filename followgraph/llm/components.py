"""Connected components of a graph given by its links, for links that only fit a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.workspace import saved

#: Tasks that the links of one node can spread over before adaptive execution splits them further.
SPREAD = 8


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of ``links``.

    ``links``: two columns of one orderable type.  Links of a node to itself, with a null, or
    repeated ones do no harm; a node that only links to itself is left out.

    Two steps alternate until nothing changes: each node ties its larger neighbours to the
    smallest node it knows, then its smaller ones.  Links never grow in number, and every
    component becomes a star around its smallest node within a logarithmic number of rounds.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = saved(spark, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()) != before:
        both = links.union(links.select("low", "node"))
        larger = _with_smallest(both).where("low > node").select(F.col("low").alias("node"), F.least("node", "smallest").alias("low"))
        smaller = _with_smallest(larger.distinct())
        smaller = smaller.select(F.explode(F.array(F.struct("node", F.col("smallest").alias("low")), F.struct(F.col("low").alias("node"), F.col("smallest").alias("low")))).alias("link"))
        before, links = now, saved(spark, smaller.select("link.*").where("node <> low").distinct(), "links")
    return links.select("node", F.col("low").alias("component")).union(links.select("low", "low").distinct())


def _with_smallest(links: DataFrame) -> DataFrame:
    """Adds to each link the smallest ``low`` of its ``node``.  A node with very many links has
    them spread by a second key."""
    smallest = links.groupBy("node").agg(F.min("low").alias("smallest"))
    spread = smallest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return links.withColumn("part", F.pmod(F.xxhash64("low"), F.lit(SPREAD)).cast("int")).join(spread, ["node", "part"]).drop("part")
