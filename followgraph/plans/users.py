"""User jobs: profiles, admission, onboarding events and node exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.operators import events as E
from followgraph.operators import users as U
from followgraph.plans.common import tables
from followgraph.sources.relational import read_profile_tables
from followgraph.sources.store import KeyedTable
from followgraph.sources.topics import publish_topic
from followgraph.schemas import SIGNUP_TOPIC
from followgraph.session import run_dir


def enrich_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with their city and state."""
    t = tables(spark, tables_dir)
    return U.enrich_users(t.accounts, t.cities)


def label_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's two-valued gender label."""
    return U.label_gender(tables(spark, tables_dir).accounts).select("id", "gender", "gender_label")


def lookup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-event record for each requested id, with placeholders for a missed lookup."""
    t = tables(spark, tables_dir)
    return U.lookup_profiles(t.signup_requests, t.accounts, t.cities)


def relational_profile_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-enriched profiles of every user who requested a signup, read from the
    relational tables in one partitioned read and joined in Spark."""
    t = tables(spark, tables_dir)
    accounts, cities = read_profile_tables(spark, tables_dir, fmt="parquet")
    ids = t.signup_requests.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return U.enrich_users(accounts, cities).join(ids, "id", "left_semi")


def admit_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested id not yet active, once, with its first request."""
    t = tables(spark, tables_dir)
    return U.admit_new_users(t.signup_requests, t.graph_nodes.select("userId"))


def signup_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted signups as user events with their JSON message text."""
    t = tables(spark, tables_dir)
    return U.signup_events(t.signup_requests, t.graph_nodes.select("userId"), t.accounts, t.cities)


ACTIVE_SET_SCHEMA = T.StructType([T.StructField("userId", T.LongType())])


def run_signup_onboarding(spark: SparkSession, requests: DataFrame, nodes: DataFrame, accounts: DataFrame,
                          cities: DataFrame, active_dir: str, topic_dst: str, batch_id: int,
                          topic: str = SIGNUP_TOPIC, fmt: str = "parquet") -> DataFrame:
    """Entry point for one batch of signup requests (a batch job or one micro-batch of a
    request stream, called from ``foreachBatch``).

    Active ids are the node ids at the start plus the active-user set as of the batches before
    ``batch_id``, so a replayed batch admits the same ids again and its writes replace
    themselves; the admitted ids are then added to the set.  Events are published
    keyless on ``topic``.
    """
    active = KeyedTable(spark, active_dir, ["userId"], ACTIVE_SET_SCHEMA)
    active.start_with(nodes.select("userId").distinct())
    known = active.current(before=batch_id, keys=requests.select(F.col("user_id").alias("userId")))
    events = U.signup_events(requests, known, accounts, cities).persist()
    try:
        publish_topic(events.select("value"), topic_dst, topic=topic, fmt=fmt, batch_id=batch_id)
        active.write(events.select("userId"), batch_id)
        return events
    finally:
        events.unpersist()


def export_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user nodes rendered as user-event JSON messages."""
    return E.export_user_events(tables(spark, tables_dir).graph_nodes)


def run_admit_new_users(spark: SparkSession, tables_dir: str, active_dir: str, batch_id: int) -> DataFrame:
    """Entry point: admit the requests as batch ``batch_id`` against the active-user set
    at ``active_dir`` (graph node ids plus ids admitted by earlier batches) and add the
    admitted ids to the set; a replayed batch admits the same ids again."""
    t = tables(spark, tables_dir)
    active = KeyedTable(spark, active_dir, ["userId"], ACTIVE_SET_SCHEMA)
    known = t.graph_nodes.select("userId").unionByName(active.current(before=batch_id))
    admitted = U.admit_new_users(t.signup_requests, known).persist()
    try:
        active.write(admitted.select(F.col("user_id").alias("userId")), batch_id)
        return admitted
    finally:
        admitted.unpersist()


def node_profile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node table with profiles as the relational tables now hold them."""
    t = tables(spark, tables_dir)
    return U.refreshed_nodes(t.graph_nodes, U.enrich_users(t.accounts, t.cities))


def run_node_profile_refresh(spark: SparkSession, tables_dir: str, nodes_out: str) -> DataFrame:
    """Batch entry point: replace the node table at ``nodes_out`` (another folder than the one it is
    read from) with the refreshed one."""
    node_profile_refresh(spark, tables_dir).write.mode("overwrite").parquet(nodes_out)
    return spark.read.parquet(nodes_out)
