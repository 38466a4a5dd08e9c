"""Dashboards over counters, the live graph and the history of real connection changes.

Rankings never use a window over all users: a global rank is read off the histogram
of follower counts (one row per distinct count), top-k lists use a sorted limit or a
per-group window whose row limit Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.timefmt import utc_day


def follower_ratio(stats: DataFrame) -> DataFrame:
    """Followers divided by followings as a double; null when followings is 0."""
    ratio = F.try_divide(F.col("followers").cast("double"), F.col("followings").cast("double"))
    return stats.withColumn("follower_ratio", F.when(F.col("followings") != F.lit(0), ratio))


def rank_by_more(df: DataFrame, score: str = "followers", out: str = "rank", within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly greater ``score`` (ties share), among
    the rows with equal columns ``within``.

    Built from the histogram of scores: its running count, in descending score order, is
    a window over one row per distinct score, which stays small however many users
    there are (distinct follower counts grow like the square root of the edge count).
    """
    hist = df.groupBy(*within, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*within).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*within, score, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(out))
    return df.join(hist, [*within, score], "left")


def rank_top_k(stats: DataFrame, k: int = 10, score: str = "followers", key: str = "userId") -> DataFrame:
    """The first ``k`` rows by ``score`` descending, then ``key``; ``rank`` = 1 + rows
    with a strictly greater score.  Every row with a greater score than a kept row is
    itself kept, so ranking the ``k`` kept rows is exact."""
    top = stats.select(key, score).orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc())
    return top.select(key, score, F.rank().over(w).cast("int").alias("rank"))


def rank_top_k_per_group(df: DataFrame, group: str, k: int = 3, score: str = "followers",
                         key: str = "userId") -> DataFrame:
    """Per group, the first ``k`` rows by ``score`` descending, then ``key``, with their
    rank within the group.  The ``row_number() <= k`` filter lets Spark keep only k rows
    per group in each task before the shuffle, so a very large group costs little.  Ties share a
    rank; every row with a greater score than a kept row is itself kept, so ranking the kept
    rows is exact."""
    top = top_k_per_group(df.select(group, key, score), [group], [F.col(score).desc(), F.col(key).asc()], k).drop("position")
    return top.withColumn("rank", F.rank().over(Window.partitionBy(group).orderBy(F.col(score).desc())).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, position: str = "position") -> DataFrame:
    """Rows at positions 1..k of each group in ``order``, with their 1-based position."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every user of an edge table: ``userId, followers,
    followings`` (one aggregate over role rows)."""
    roles = edges.select(F.inline(F.array(
        F.struct(F.col("user1").alias("userId"), F.lit(0).alias("fr"), F.lit(1).alias("fg")),
        F.struct(F.col("user2").alias("userId"), F.lit(1).alias("fr"), F.lit(0).alias("fg")),
    )))
    return roles.groupBy("userId").agg(F.sum("fr").cast("long").alias("followers"),
                                       F.sum("fg").cast("long").alias("followings"))


def user_scorecard(users: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per user of ``users`` (``userId, onboarded_ts``) with followers,
    followings, follower ratio and follower rank in the graph ``edges``."""
    deg = degrees(edges)
    card = users.join(deg, "userId", "left").select(
        "userId", "onboarded_ts",
        F.coalesce("followers", F.lit(0)).cast("long").alias("followers"),
        F.coalesce("followings", F.lit(0)).cast("long").alias("followings"))
    card = follower_ratio(card)
    card = rank_by_more(card, "followers", "followers_rank")
    return card.select("userId", "onboarded_ts", "followers", "followings", "follower_ratio", "followers_rank")


def counter_reconciliation(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """Users whose stored counters disagree with their degrees in the graph ``edges``;
    a user missing on one side counts 0 there.  Columns: ``userId, stored_followers,
    stored_followings, graph_followers, graph_followings``."""
    s = stored.select("userId", F.col("followers").alias("stored_followers"),
                      F.col("followings").alias("stored_followings"))
    g = degrees(edges).select("userId", F.col("followers").alias("graph_followers"),
                              F.col("followings").alias("graph_followings"))
    both = s.join(g, "userId", "full").select(
        "userId", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                    for c in ["stored_followers", "stored_followings", "graph_followers", "graph_followings"]])
    return both.where((F.col("stored_followers") != F.col("graph_followers"))
                      | (F.col("stored_followings") != F.col("graph_followings")))


def degree_distribution(card: DataFrame) -> DataFrame:
    """Histogram of follower counts: ``followers, users, share``."""
    hist = card.groupBy("followers").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return hist.select("followers", "users", (F.col("users") / total).cast("double").alias("share"))


def follower_trends(changes: DataFrame) -> DataFrame:
    """Per followed user and UTC day: followers gained and lost through real connection
    changes, the net change and the running total."""
    daily = changes.groupBy("user2", utc_day("ts").alias("day")).agg(
        F.count_if(F.col("op") == F.lit("follow")).cast("long").alias("gained"),
        F.count_if(F.col("op") == F.lit("unfollow")).cast("long").alias("lost"))
    daily = daily.withColumn("net", F.col("gained") - F.col("lost"))
    w = Window.partitionBy("user2").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("net").over(w).cast("long"))


def trending_users(trends: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` users with the largest positive net gain."""
    up = trends.where(F.col("net") > 0).select("day", "user2", "net")
    top = top_k_per_group(up, ["day"], [F.col("net").desc(), F.col("user2").asc()], k)
    return top.select("day", F.col("position").cast("int").alias("position"), "user2", "net")


def unfollow_churn(changes: DataFrame) -> DataFrame:
    """Per followed user: connecting follows, disconnecting unfollows and their ratio."""
    agg = changes.groupBy("user2").agg(
        F.count_if(F.col("op") == F.lit("follow")).cast("long").alias("connects"),
        F.count_if(F.col("op") == F.lit("unfollow")).cast("long").alias("disconnects"))
    return (agg.where(F.col("connects") > 0)
               .withColumn("churn_rate", (F.col("disconnects") / F.col("connects")).cast("double")))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Pairs following each other, ``user_a < user_b``, mutual since the later edge."""
    a = edges.where(F.col("user1") < F.col("user2")).select(
        F.col("user1").alias("user_a"), F.col("user2").alias("user_b"), F.col("since_ts").alias("_s1"))
    b = edges.where(F.col("user2") < F.col("user1")).select(
        F.col("user2").alias("user_a"), F.col("user1").alias("user_b"), F.col("since_ts").alias("_s2"))
    return a.join(b, ["user_a", "user_b"]).select("user_a", "user_b",
                                                  F.greatest("_s1", "_s2").alias("mutual_since"))


def follow_back_rate(edges: DataFrame) -> DataFrame:
    """Per user with followers: how many followers they follow back, and the share."""
    back = edges.select(F.col("user2").alias("user1"), F.col("user1").alias("user2"), F.lit(True).alias("_back"))
    flagged = edges.select("user1", "user2").join(back, ["user1", "user2"], "left")
    agg = flagged.groupBy(F.col("user2").alias("userId")).agg(
        F.count(F.lit(1)).alias("followers"),
        F.count_if(F.col("_back").isNotNull()).cast("long").alias("followed_back"))
    return agg.withColumn("follow_back_rate", (F.col("followed_back") / F.col("followers")).cast("double"))


def state_follow_matrix(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Live edges counted between the states of their two users (both states known)."""
    states = profiles.where(F.col("state").isNotNull()).select(F.col("id").alias("_uid"), "state")
    s1 = states.select(F.col("_uid").alias("user1"), F.col("state").alias("from_state"))
    s2 = states.select(F.col("_uid").alias("user2"), F.col("state").alias("to_state"))
    return (edges.select("user1", "user2").join(s1, "user1").join(s2, "user2")
                 .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("edges")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day of accepted edge events: distinct acting users, follows, unfollows."""
    return events.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("user1").alias("active_users"),
        F.count_if(F.col("op") == F.lit("follow")).cast("long").alias("follows"),
        F.count_if(F.col("op") == F.lit("unfollow")).cast("long").alias("unfollows"))


def time_to_first_follow(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per onboarded user who followed someone: onboarding time, first follow time and
    the delay between them."""
    first = (events.where(F.col("op") == F.lit("follow"))
                   .groupBy(F.col("user1").alias("userId")).agg(F.min("ts").alias("first_follow_ts")))
    return (users.where(F.col("onboarded_ts").isNotNull()).select("userId", "onboarded_ts")
                 .join(first, "userId")
                 .withColumn("delay_ms", F.col("first_follow_ts") - F.col("onboarded_ts")))


def signup_funnel(requests: DataFrame, admitted: DataFrame, profiles: DataFrame) -> DataFrame:
    """Signup requests per UTC day, followed through admission and profile lookup."""
    req = requests.where(F.col("ts").isNotNull()).dropDuplicates(["request_id"])
    per_day = req.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))
    hits = profiles.select(F.col("id").alias("user_id"), F.lit(True).alias("_hit")).distinct()
    adm = (admitted.join(hits, "user_id", "left")
                   .groupBy(utc_day("ts").alias("day")).agg(
                       F.count(F.lit(1)).alias("admitted"),
                       F.count_if(F.col("_hit").isNotNull()).cast("long").alias("profile_hits")))
    return per_day.join(adm, "day", "left").select(
        "day", "requests", "users",
        F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted"),
        F.coalesce("profile_hits", F.lit(0)).cast("long").alias("profile_hits"))


def reciprocity_by_state(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per (state of follower, state of followee): live edges, how many of them are
    returned (the reverse edge is live too) and that share.  Only users with a known
    state count.  Columns: ``from_state, to_state, edges, returned, reciprocity``."""
    back = edges.select(F.col("user2").alias("user1"), F.col("user1").alias("user2"), F.lit(True).alias("_back"))
    flagged = edges.select("user1", "user2").join(back, ["user1", "user2"], "left")
    states = profiles.where(F.col("state").isNotNull()).select(F.col("id").alias("_uid"), "state")
    s1 = states.select(F.col("_uid").alias("user1"), F.col("state").alias("from_state"))
    s2 = states.select(F.col("_uid").alias("user2"), F.col("state").alias("to_state"))
    agg = flagged.join(s1, "user1").join(s2, "user2").groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(F.col("_back").isNotNull()).cast("long").alias("returned"))
    return agg.withColumn("reciprocity", (F.col("returned") / F.col("edges")).cast("double"))


def dormant_users(users: DataFrame, events: DataFrame, as_of_ts: int, idle_days: int = 7) -> DataFrame:
    """Onboarded users (``userId, onboarded_ts`` with a known time) who made no accepted
    follow or unfollow in the ``idle_days`` before ``as_of_ts``: never active, or last
    active earlier.  Columns: ``userId, onboarded_ts, last_active_ts, idle_ms``."""
    last = events.groupBy(F.col("user1").alias("userId")).agg(F.max("ts").alias("last_active_ts"))
    since = F.coalesce(F.col("last_active_ts"), F.col("onboarded_ts"))
    cut = F.lit(int(as_of_ts)) - F.lit(int(idle_days) * 86_400_000)
    return (users.where(F.col("onboarded_ts").isNotNull() & (F.col("onboarded_ts") <= F.lit(int(as_of_ts))))
                 .join(last, "userId", "left")
                 .where(since < cut)
                 .select("userId", "onboarded_ts", "last_active_ts", (F.lit(int(as_of_ts)) - since).alias("idle_ms")))


def daily_user_kpis(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Each user's followers, followings, follower ratio and rank at the end of each UTC day on
    which anybody's connections changed, from the day of onboarding on.

    A user's counts are added up over the days on which they changed, and each sum then stands for
    all days until the next one, so no window runs over the rows of the result.  Columns: ``day,
    userId, followers, followings, follower_ratio, followers_rank``.
    """
    step = F.when(F.col("op") == F.lit("follow"), F.lit(1)).otherwise(F.lit(-1)).cast("long")
    none = F.lit(0).cast("long")
    moves = changes.select(utc_day("ts").alias("day"), F.inline(F.array(
        F.struct(F.col("user1").alias("userId"), none.alias("followers"), step.alias("followings")),
        F.struct(F.col("user2").alias("userId"), step.alias("followers"), none.alias("followings")))))
    start = users.where(F.col("onboarded_ts").isNotNull()).select(
        utc_day("onboarded_ts").alias("day"), "userId", none.alias("followers"), none.alias("followings"))
    days = sorted(r.day for r in changes.select(utc_day("ts").alias("day")).distinct().collect())  # one value a day of history
    until = Window.partitionBy("userId").orderBy("day")
    sums = (moves.unionByName(start).groupBy("userId", "day").agg(F.sum("followers").alias("followers"), F.sum("followings").alias("followings"))
            .select("userId", "day", *[F.sum(c).over(until).alias(c) for c in ("followers", "followings")], F.lead("day").over(until).alias("_next")))
    stands = F.filter(F.lit(days).cast("array<date>"), lambda d: (d >= F.col("day")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    daily = sums.select("userId", "followers", "followings", F.explode(stands).alias("day"))
    ranked = rank_by_more(follower_ratio(daily), "followers", "followers_rank", within=("day",))
    return ranked.select("day", "userId", "followers", "followings", "follower_ratio", "followers_rank")


def follower_growth_by_cohort(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Followers gained by the users onboarded in one week (from Monday, UTC), by the number of
    weeks since each user's onboarding.

    Only weeks with a gain have a row; ``users`` counts the whole cohort.  Columns: ``cohort_week,
    week_no, users, growing_users, gained``.
    """
    known = users.where(F.col("onboarded_ts").isNotNull()).withColumn(
        "cohort_week", F.date_trunc("week", F.timestamp_millis("onboarded_ts")).cast("date"))
    gains = changes.where(F.col("op") == F.lit("follow")).select(F.col("user2").alias("userId"), "ts")
    week_no = F.expr("(ts - onboarded_ts) div 604800000").cast("int")
    by_user = gains.join(known, "userId").groupBy("cohort_week", week_no.alias("week_no"), "userId").agg(F.count(F.lit(1)).alias("gained"))
    grown = by_user.groupBy("cohort_week", "week_no").agg(F.count(F.lit(1)).alias("growing_users"), F.sum("gained").alias("gained"))
    cohorts = known.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users"))
    return grown.join(cohorts, "cohort_week").select("cohort_week", "week_no", "users", "growing_users", "gained")
