"""Dashboard jobs: rankings, trends, scorecards, graph measures and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import analytics as A
from followgraph.operators import graph_algorithms as GA
from followgraph.operators import recommender as R
from followgraph.operators import sketches as S
from followgraph.operators.graph import live_graph
from followgraph.operators.graph import connection_changes as replay_changes
from followgraph.operators.users import admit_new_users, enrich_users
from followgraph.plans.common import (
    live_edges,
    live_edges_materialized,
    materialized,
    shared_onboarding,
    shared_valid_events,
    tables,
    valid_events,
)
from followgraph.sources.hashes import stored_counters


def follower_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored user's followers divided by followings."""
    return A.follower_ratio(stored_counters(tables(spark, tables_dir).counter_hashes))


def rank_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` users by stored follower count."""
    return A.rank_top_k(stored_counters(tables(spark, tables_dir).counter_hashes), k)


def rank_users_by_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The top ``k`` users by stored follower count within each state."""
    t = tables(spark, tables_dir)
    states = enrich_users(t.accounts, t.cities).where(F.col("state").isNotNull()).select(
        F.col("id").alias("userId"), "state")
    users = stored_counters(t.counter_hashes).join(states, "userId")
    return A.rank_top_k_per_group(users, "state", k).select("state", "userId", "followers", "rank")


def _changes(t) -> DataFrame:
    return replay_changes(valid_events(t))


def follower_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per followed user and day: real followers gained and lost, net, running total."""
    return A.follower_trends(_changes(tables(spark, tables_dir)))


def trending_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` users with the largest net follower gain."""
    return A.trending_users(A.follower_trends(_changes(tables(spark, tables_dir))), k)


def daily_user_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every onboarded user's followers, followings, ratio and rank at the end of each day."""
    t = tables(spark, tables_dir)
    return A.daily_user_kpis(shared_onboarding(t), materialized(_changes(t)))


def follower_growth_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers gained per signup week and week since onboarding."""
    t = tables(spark, tables_dir)
    return A.follower_growth_by_cohort(shared_onboarding(t), _changes(t))


def audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow steps between each user and the most followed account of the live graph."""
    return GA.audience_reach(live_edges_materialized(tables(spark, tables_dir)))


def unfollow_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per followed user, connections gained and later lost."""
    return A.unfollow_churn(_changes(tables(spark, tables_dir)))


def _scorecard(t) -> DataFrame:
    return A.user_scorecard(shared_onboarding(t), live_edges(t))


def user_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per onboarded user with followers, followings, ratio and rank."""
    return _scorecard(tables(spark, tables_dir))


def counter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose stored counters disagree with the degrees of the live graph."""
    t = tables(spark, tables_dir)
    return A.counter_reconciliation(stored_counters(t.counter_hashes), live_edges(t))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of follower counts over onboarded users."""
    return A.degree_distribution(_scorecard(tables(spark, tables_dir)))


def time_to_first_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from onboarding to the first accepted follow, per user."""
    t = tables(spark, tables_dir)
    return A.time_to_first_follow(shared_onboarding(t), shared_valid_events(t))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs following each other in the live graph."""
    return A.mutual_follows(live_edges_materialized(tables(spark, tables_dir)))


def follow_back_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each user's followers the user follows back."""
    return A.follow_back_rate(live_edges_materialized(tables(spark, tables_dir)))


def state_follow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live edges counted between the states of their users."""
    t = tables(spark, tables_dir)
    return A.state_follow_matrix(live_edges(t), enrich_users(t.accounts, t.cities))


def influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the live graph."""
    return GA.pagerank(live_edges_materialized(tables(spark, tables_dir)))


def follower_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the live graph, direction ignored."""
    return GA.connected_components(live_edges_materialized(tables(spark, tables_dir)))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of the undirected live graph per user."""
    return GA.triangle_counts(live_edges_materialized(tables(spark, tables_dir)))


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` friend-of-friend suggestions per user."""
    return GA.follow_suggestions(live_edges_materialized(tables(spark, tables_dir)), k)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct acting users, follows and unfollows per day."""
    return A.daily_active_users(valid_events(tables(spark, tables_dir)))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct acting users per day, from mergeable daily sketches."""
    return S.approx_daily_active_users(valid_events(tables(spark, tables_dir)))


def approx_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct followers per followed user."""
    return S.approx_distinct_followers(valid_events(tables(spark, tables_dir)))


def approx_top_followed(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users receiving the most accepted follow events."""
    return S.approx_top_followed(valid_events(tables(spark, tables_dir)), k)


def follower_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of stored follower counts, plus the maximum."""
    stats = stored_counters(tables(spark, tables_dir).counter_hashes)
    return S.approx_quantiles(stats, "followers", [0.5, 0.9, 0.99, 0.999, 1.0])


def signup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup requests per day through admission and profile lookup."""
    t = tables(spark, tables_dir)
    admitted = admit_new_users(t.signup_requests, t.graph_nodes.select("userId"))
    return A.signup_funnel(t.signup_requests, admitted, enrich_users(t.accounts, t.cities))


def follow_recommender_model(spark: SparkSession, tables_dir: str, k: int = 5, train_share: float = 0.8) -> DataFrame:
    """Train the next-follow model on the history up to the time by which
    ``train_share`` of the accepted events had happened, then score the friend-of-friend
    candidates of the current graph: the ``k`` most likely follows per user."""
    t = tables(spark, tables_dir)
    events = shared_valid_events(t)
    cutoff = int(events.approxQuantile("ts", [train_share], 0.001)[0])
    rows = materialized(R.training_set(t.graph_edges, events, cutoff))
    model = R.train(rows)
    return R.recommend(model, live_graph(t.graph_edges, events), k)


def reciprocity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of live follows returned, between and within states."""
    t = tables(spark, tables_dir)
    return A.reciprocity_by_state(live_edges(t), enrich_users(t.accounts, t.cities))


def dormant_users(spark: SparkSession, tables_dir: str, idle_days: int = 7) -> DataFrame:
    """Onboarded users without an accepted follow or unfollow in the last ``idle_days``
    of the history (measured up to its latest accepted event)."""
    t = tables(spark, tables_dir)
    events = shared_valid_events(t)
    as_of = events.agg(F.max("ts")).first()[0]
    if as_of is None:
        return A.dormant_users(shared_onboarding(t).limit(0), events, 0, idle_days)
    return A.dormant_users(shared_onboarding(t), events, as_of, idle_days)
