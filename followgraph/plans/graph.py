"""Graph-store jobs: the live graph, edge admissions and upkeep, node upkeep, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import graph as G
from followgraph.operators.users import active_user_ids, enrich_users, new_user_nodes
from followgraph.plans.common import live_edges, shared_valid_events, tables, user_events, valid_events
from followgraph.session import run_dir
from followgraph.sources.store import write_batch

#: Default query of ``graph_sql_query``: in-edges per followed user that has a node.
DEFAULT_GRAPH_SQL = (
    "SELECT e.user2 AS userId, COUNT(*) AS in_edges, MIN(e.since_ts) AS first_since_ts "
    "FROM {edges} e LEFT SEMI JOIN {nodes} n ON e.user2 = n.userId "
    "GROUP BY e.user2"
)


def live_graph_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current who-follows-whom graph: stored edges replayed with the whole history
    of accepted follows and unfollows."""
    return live_edges(tables(spark, tables_dir))


def run_live_graph_backfill(spark: SparkSession, tables_dir: str, edges_out: str) -> DataFrame:
    """Batch entry point: rebuild the live graph and replace the edge table at
    ``edges_out`` with it (overwrite, so reruns give the same table)."""
    live_graph_backfill(spark, tables_dir).write.mode("overwrite").parquet(edges_out)
    return spark.read.parquet(edges_out)


def connection_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted follow and unfollow events that really connect or disconnect a pair,
    replayed from an empty graph."""
    ev = valid_events(tables(spark, tables_dir))
    return G.connection_changes(ev).select("topic", "partition", "offset", "op", "user1", "user2", "ts")


def admit_new_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first accepted follow of each pair not yet connected in the graph store."""
    t = tables(spark, tables_dir)
    follows = valid_events(t).where(F.col("op") == F.lit("follow"))
    return G.admit_new_follows(follows, t.graph_edges)


def admit_unfollows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted unfollows, flagged by whether they remove a stored follow."""
    t = tables(spark, tables_dir)
    unfollows = shared_valid_events(t).where(F.col("op") == F.lit("unfollow"))
    return G.admit_unfollows(unfollows, t.graph_edges)


def unfollow_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unfollows with nothing to remove, as the rejects report lists them."""
    return admit_unfollows(spark, tables_dir).where(~F.col("accepted"))


def insert_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table after adding an edge for each newly admitted follow."""
    t = tables(spark, tables_dir)
    follows = valid_events(t).where(F.col("op") == F.lit("follow"))
    admitted = G.admit_new_follows(follows, t.graph_edges)
    return G.insert_follow_edges(t.graph_edges, admitted, t.graph_nodes)


def delete_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table after removing every edge of an unfollowed pair."""
    t = tables(spark, tables_dir)
    unfollows = valid_events(t).where(F.col("op") == F.lit("unfollow"))
    return G.delete_follow_edges(t.graph_edges, unfollows)


def follow_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower, follow edge and followee with both profiles."""
    t = tables(spark, tables_dir)
    return G.follow_triplets(t.graph_nodes, t.graph_edges)


def graph_mutation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes created by onboarding, edges created and deleted by the history replay."""
    t = tables(spark, tables_dir)
    nodes = new_user_nodes(t.graph_nodes, user_events(t)).select(
        F.lit(1).alias("n"), F.lit(0).alias("c"), F.lit(0).alias("d"))
    changes = G.connection_changes(valid_events(t), G.start_graph(t.graph_edges)).select(
        F.lit(0).alias("n"), (F.col("op") == F.lit("follow")).cast("int").alias("c"),
        (F.col("op") == F.lit("unfollow")).cast("int").alias("d"))
    both = nodes.unionByName(changes)
    return both.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("nodes_created"),
                    F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("edges_created"),
                    F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("edges_deleted"))


def dedupe_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One node per user, the earliest of its duplicates."""
    return G.dedupe_graph_nodes(tables(spark, tables_dir).graph_nodes)


def run_dedupe_graph_nodes(spark: SparkSession, tables_dir: str, nodes_out: str) -> DataFrame:
    """Batch entry point: replace the node table at ``nodes_out`` with the deduplicated
    nodes."""
    dedupe_graph_nodes(spark, tables_dir).write.mode("overwrite").parquet(nodes_out)
    return spark.read.parquet(nodes_out)


def graph_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of self, dangling and parallel edges, repeated rows and duplicated nodes."""
    t = tables(spark, tables_dir)
    return G.graph_integrity_report(t.graph_nodes, t.graph_edges)


def nodes_by_labels(spark: SparkSession, tables_dir: str, labels: tuple[str, ...] = ("ActiveUsers",)) -> DataFrame:
    """Nodes carrying every given label."""
    return G.nodes_by_labels(tables(spark, tables_dir).graph_nodes, labels)


def graph_sql_query(spark: SparkSession, tables_dir: str, query: str = DEFAULT_GRAPH_SQL) -> DataFrame:
    """A caller's Spark SQL query over the node and edge tables, referenced as
    ``{nodes}`` and ``{edges}``."""
    t = tables(spark, tables_dir)
    return spark.sql(query, nodes=t.graph_nodes, edges=t.graph_edges)


def active_user_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every onboarded user id: node rows and decoded signup events."""
    t = tables(spark, tables_dir)
    return active_user_ids(t.graph_nodes, user_events(t))


def remove_follow_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow set (``user1, user2, ts`` members) after removing, for each accepted
    unfollow, the exact members of its pair that were followed before it."""
    t = tables(spark, tables_dir)
    members = t.graph_edges.select("user1", "user2", F.col("since_ts").alias("ts")).distinct()
    unfollows = valid_events(t).where(F.col("op") == F.lit("unfollow")).select(
        "user1", "user2", F.col("ts").alias("_uts"))
    gone = (members.join(unfollows, ["user1", "user2"])
                   .where(F.col("ts") <= F.col("_uts")).select("user1", "user2", "ts"))
    return G.remove_members(members, gone)


def write_labelled_nodes_to(df: DataFrame, dst: str, labels: tuple[str, ...] = ("ActiveUsers",),
                            mode: str = "overwrite") -> DataFrame:
    """Write a user table as labelled nodes under a save mode and read it back."""
    G.with_labels(df, labels).write.mode(mode).parquet(dst)
    return df.sparkSession.read.parquet(dst)


def write_labelled_nodes(spark: SparkSession, tables_dir: str, labels: tuple[str, ...] = ("ActiveUsers",),
                         mode: str = "overwrite", dst: str | None = None) -> DataFrame:
    """The city-enriched user table written as labelled nodes, as read back."""
    t = tables(spark, tables_dir)
    target = dst or run_dir(spark, "labelled-nodes")
    return write_labelled_nodes_to(enrich_users(t.accounts, t.cities), target, labels, mode)


def run_admit_unfollows(spark: SparkSession, tables_dir: str, report_out: str) -> DataFrame:
    """Entry point: write the unfollows with nothing to remove to a report table."""
    unfollow_rejects(spark, tables_dir).write.mode("overwrite").parquet(report_out)
    return spark.read.parquet(report_out)


def run_delete_follow_edges(spark: SparkSession, tables_dir: str, edges_out: str) -> DataFrame:
    """Entry point: rewrite the edge table at ``edges_out`` without the unfollowed pairs."""
    delete_follow_edges(spark, tables_dir).write.mode("overwrite").parquet(edges_out)
    return spark.read.parquet(edges_out)


def run_insert_follow_edges(spark: SparkSession, tables_dir: str, edges_dir: str, batch_id: int) -> DataFrame:
    """Entry point: append the new edges as batch ``batch_id`` of the edge table at
    ``edges_dir``; rerunning the same batch replaces its own rows instead of adding
    them again.  Returns the new edges."""
    t = tables(spark, tables_dir)
    follows = valid_events(t).where(F.col("op") == F.lit("follow"))
    admitted = G.admit_new_follows(follows, t.graph_edges)
    new = G.new_follow_edges(admitted, t.graph_nodes)
    write_batch(new, edges_dir, batch_id)
    return new
