"""The follow graph: nodes (users) and directed edges (``user1`` follows ``user2``).

The graph store is kept as two tables.  A pair's state is decided by replaying its
edge events in event order: a follow connects an unconnected pair, an unfollow
disconnects a connected pair, and every other event changes nothing.  The replay is a
"previous event of the same pair" lookup, so it is a per-pair window (split into time
buckets, see ``ordered``) rather than a loop, and the same function serves a backfill
over the whole history and a micro-batch merged into stored state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.operators.events import event_order
from followgraph.operators.ordered import DEFAULT_BUCKET_MS, with_previous_value
from followgraph.schemas import ACTIVE_LABEL

PAIR = ["user1", "user2"]
NODE_COLUMNS = ["userId", "cityId", "age", "gender", "city", "state", "ts", "isActive", "labels"]


def connected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs of an edge table."""
    return edges.select(*PAIR).distinct()


def start_graph(edges: DataFrame) -> DataFrame:
    """Stored edges as a simple graph: one row per pair (self-edges dropped), since its
    least ``since_ts``."""
    return (edges.where(F.col("user1") != F.col("user2"))
                 .groupBy(*PAIR).agg(F.min("since_ts").alias("since_ts")))


def connection_changes(events: DataFrame, start: DataFrame | None = None,
                       bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The events that really connect or disconnect a pair.

    Events are replayed per directed pair in event order, starting from the pairs of
    ``start`` connected (or from an empty graph).  A follow is kept when the pair's
    previous state is unconnected and an unfollow when it is connected, which is the
    case exactly when the event's op differs from the previous event's op (the start
    state counts as a follow).  Per pair, kept events alternate.  Returns the input
    columns of the kept events.
    """
    cols = events.columns
    ev = events
    if start is not None:
        flag = start.select(*PAIR, F.lit(True).alias("_started"))
        ev = ev.join(flag, PAIR, "left")
        default = F.when(F.col("_started"), F.lit("follow")).otherwise(F.lit("unfollow"))
    else:
        default = F.lit("unfollow")
    ev = with_previous_value(ev, PAIR, event_order(), "op", "ts", default, out="_prev_op", bucket_ms=bucket_ms)
    return ev.where(F.col("op") != F.col("_prev_op")).select(*cols)


def replayed_pairs(start_edges: DataFrame | None, events: DataFrame) -> DataFrame:
    """What a replay of edge events over stored edges (one per pair) has to tell of each pair.

    Columns: ``user1, user2``; ``stored`` and ``stored_since`` of its stored edge; the times of its
    ``first_follow``, ``last_follow`` and ``last_unfollow``, null without one.  Follows come before
    unfollows of the same time, so a pair ends connected if its last follow is later than its last
    unfollow, and events of the same time and kind need no order.  Numbers alone are compared, which
    keeps this a hash aggregate.
    """
    unfollow = F.col("op") == F.lit("unfollow")
    none = F.lit(None).cast("long")
    rows = events.select(*PAIR, F.lit(False).alias("stored"), none.alias("stored_since"),
                         F.when(~unfollow, F.col("ts")).alias("_follow"), F.when(unfollow, F.col("ts")).alias("_unfollow"))
    if start_edges is not None:
        rows = rows.unionByName(start_edges.select(*PAIR, F.lit(True).alias("stored"), F.col("since_ts").alias("stored_since"),
                                                   none.alias("_follow"), none.alias("_unfollow")))
    return rows.groupBy(*PAIR).agg(
        F.max("stored").alias("stored"), F.max("stored_since").alias("stored_since"), F.min("_follow").alias("first_follow"),
        F.max("_follow").alias("last_follow"), F.max("_unfollow").alias("last_unfollow"))


def _ends_connected() -> Column:
    return F.col("last_unfollow").isNull() | F.coalesce(F.col("last_follow") > F.col("last_unfollow"), F.lit(False))


def edge_changes(start_edges: DataFrame | None, events: DataFrame) -> DataFrame:
    """Each pair before and after a replay of edge events over stored edges (one per pair).

    Columns: ``user1, user2, since_ts, connected`` after it, ``stored, stored_since`` before it, and
    ``touched``: whether the pair has an event.
    """
    pairs = replayed_pairs(start_edges, events)
    again = _ends_connected() & (F.col("first_follow") <= F.col("last_unfollow"))
    ties = events.where(F.col("op") != F.lit("unfollow")).select(*PAIR, "ts")
    tied_again = (ties.join(pairs.where(again).select(*PAIR, "last_unfollow"), PAIR).where(F.col("ts") > F.col("last_unfollow"))
                      .groupBy(*PAIR).agg(F.min("ts").alias("_again")))
    since = (F.when(~_ends_connected(), F.lit(None)).when(again, F.col("_again"))
              .when(F.col("stored") & F.col("last_unfollow").isNull(), F.col("stored_since")).otherwise(F.col("first_follow")))
    return pairs.join(tied_again, PAIR, "left").select(
        *PAIR, since.cast("long").alias("since_ts"), _ends_connected().alias("connected"), "stored", "stored_since",
        F.coalesce("last_follow", "last_unfollow").isNotNull().alias("touched"))


def live_graph(start_edges: DataFrame | None, events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
               parallel: bool = False) -> DataFrame:
    """The graph left after replaying edge events over stored edges.

    ``start_edges`` are collapsed to one edge per pair (see ``start_graph``).  After a
    replay a pair's state is that of its last event: any unfollow leaves it
    unconnected, any follow leaves it connected.  A pair ending connected became so at
    the first follow after its last unfollow; a stored pair that was never unfollowed
    keeps its stored ``since_ts``.  So the graph needs no ordered replay
    (``replayed_pairs``).  Delivering the same events twice or in another order
    gives the same graph.  With ``parallel=True`` every follow after the last unfollow
    stays as its own edge (the multigraph of repeated follows; stored parallel edges of
    a never-unfollowed pair are kept as stored).  Columns: ``user1, user2, since_ts``.
    """
    start = start_graph(start_edges) if start_edges is not None else None
    if not parallel:
        return edge_changes(start, events).where("connected").select(*PAIR, "since_ts")
    connected = replayed_pairs(start, events).where(_ends_connected()).select(*PAIR, "last_unfollow")
    follows = events.where(F.col("op") != F.lit("unfollow")).select(*PAIR, F.col("ts").alias("since_ts")).join(connected, PAIR)
    out = follows.where(F.col("last_unfollow").isNull() | (F.col("since_ts") > F.col("last_unfollow")))
    if start_edges is not None:
        stored = start_edges.where(F.col("user1") != F.col("user2")).select(*PAIR, "since_ts")
        out = out.unionByName(stored.join(connected, PAIR).where(F.col("last_unfollow").isNull()))
    return out.select(*PAIR, "since_ts")


def admit_new_follows(follows: DataFrame, edges: DataFrame, with_position: bool = True) -> DataFrame:
    """Follows of pairs not yet connected in ``edges``, one per pair: its first follow in
    event order.  A pair connected only the other way round is not connected.  Without their
    log positions, the first follows are found by a hash aggregate, which sorts nothing."""
    if not with_position:
        return follows.groupBy(*PAIR).agg(F.min("ts").alias("ts")).join(connected_pairs(edges), PAIR, "left_anti")
    fresh = follows.join(connected_pairs(edges), PAIR, "left_anti")
    first = F.min(F.struct("ts", "partition", "offset", "topic")).alias("_first")
    return (fresh.groupBy(*PAIR).agg(first)
                 .select(F.col("_first.topic").alias("topic"), F.col("_first.partition").alias("partition"),
                         F.col("_first.offset").alias("offset"), *PAIR, F.col("_first.ts").alias("ts")))


def admit_unfollows(unfollows: DataFrame, edges: DataFrame) -> DataFrame:
    """Every unfollow with ``accepted``: true for the first unfollow (event order) of a
    connected pair, false for the rest (pair not connected, or already removed)."""
    key = F.struct("ts", "partition", "offset")
    firsts = (unfollows.join(connected_pairs(edges), PAIR, "left_semi")
                       .groupBy(*PAIR).agg(F.min(key).alias("_first")))
    out = unfollows.join(firsts, PAIR, "left")
    accepted = F.coalesce(F.col("_first") == key, F.lit(False))
    return out.select("topic", "partition", "offset", *PAIR, "ts", accepted.alias("accepted"))


def new_follow_edges(admitted: DataFrame, nodes: DataFrame) -> DataFrame:
    """One edge per admitted follow whose two users both exist as nodes, with the
    follow's time as ``since_ts``."""
    ids = nodes.select("userId").distinct()
    return (admitted.join(ids.withColumnRenamed("userId", "user1"), "user1", "left_semi")
                    .join(ids.withColumnRenamed("userId", "user2"), "user2", "left_semi")
                    .select(*PAIR, F.col("ts").alias("since_ts")))


def insert_follow_edges(edges: DataFrame, admitted: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored edges plus the new edges of the admitted follows (``new_follow_edges``)."""
    return edges.select(*PAIR, "since_ts").unionByName(new_follow_edges(admitted, nodes))


def delete_follow_edges(edges: DataFrame, unfollows: DataFrame) -> DataFrame:
    """Stored edges without every edge of a pair that has an unfollow, whatever its
    since time; the reverse edge stays unless it has its own unfollow."""
    return edges.join(unfollows.select(*PAIR).distinct(), PAIR, "left_anti")


def first_node_rows(nodes: DataFrame) -> DataFrame:
    """One node row per user: the row with the least ``ts`` (rows without a time last);
    rows tied on ``ts`` are interchangeable."""
    rank = F.struct(F.col("ts").isNull().alias("_no_ts"), F.col("ts").alias("_ts"),
                    F.struct(*[F.col(c) for c in NODE_COLUMNS]).alias("_row"))
    return nodes.groupBy("userId").agg(F.min(rank).alias("_m")).select("_m._row.*")


def dedupe_graph_nodes(nodes: DataFrame) -> DataFrame:
    """Collapse duplicated nodes, keeping one row per user (its earliest)."""
    return first_node_rows(nodes).select(*NODE_COLUMNS)


def follow_triplets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Follower, edge and followee with both profiles attached.

    One row per distinct pair whose users both have a node (its least ``since_ts``);
    each profile comes from the user's earliest node row.
    """
    prof = first_node_rows(nodes).select("userId", "age", "city", "state")
    pairs = edges.groupBy(*PAIR).agg(F.min("since_ts").alias("since_ts"))
    f = prof.select(F.col("userId").alias("user1"), F.col("age").alias("follower_age"),
                    F.col("city").alias("follower_city"), F.col("state").alias("follower_state"))
    g = prof.select(F.col("userId").alias("user2"), F.col("age").alias("followee_age"),
                    F.col("city").alias("followee_city"), F.col("state").alias("followee_state"))
    return pairs.join(f, "user1").join(g, "user2").select(
        *PAIR, "since_ts", "follower_age", "follower_city", "follower_state",
        "followee_age", "followee_city", "followee_state")


def nodes_by_labels(nodes: DataFrame, labels: list[str] | tuple[str, ...] = (ACTIVE_LABEL,)) -> DataFrame:
    """Node rows carrying every wanted label (exact match; other labels allowed).
    A null or empty label list matches only an empty wanted set."""
    wanted = list(labels)
    if not wanted:
        return nodes
    have = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    cond = F.size(F.array_except(F.array(*[F.lit(x) for x in wanted]), have)) == F.lit(0)
    return nodes.where(cond)


def with_labels(df: DataFrame, labels: list[str] | tuple[str, ...] = (ACTIVE_LABEL,)) -> DataFrame:
    """Attach a fixed label list to every row, as the graph store labels its nodes."""
    return df.withColumn("labels", F.array(*[F.lit(x) for x in labels]).cast("array<string>"))


def graph_integrity_report(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts of the graph store's defects, one row per check (all five present):
    ``self_edge``, ``dangling_edge``, ``parallel_pair``, ``repeated_edge_row``,
    ``duplicate_node``.  Columns: ``check, rows``."""
    ids = nodes.select("userId").distinct()
    self_edge = edges.where(F.col("user1") == F.col("user2")).agg(F.count(F.lit(1)).alias("rows"))
    has1 = edges.join(ids.withColumnRenamed("userId", "user1").withColumn("_n1", F.lit(True)), "user1", "left")
    has2 = has1.join(ids.withColumnRenamed("userId", "user2").withColumn("_n2", F.lit(True)), "user2", "left")
    dangling = has2.agg(F.count_if(F.col("_n1").isNull() | F.col("_n2").isNull()).alias("rows"))
    parallel = (edges.groupBy(*PAIR).agg(F.count_distinct("since_ts").alias("_n"))
                     .agg(F.count_if(F.col("_n") > 1).alias("rows")))
    repeated = (edges.groupBy(*PAIR, "since_ts").agg(F.count(F.lit(1)).alias("_n"))
                     .agg(F.sum(F.col("_n") - 1).alias("rows")))
    dup_nodes = (nodes.groupBy("userId").agg(F.count(F.lit(1)).alias("_n"))
                      .agg(F.count_if(F.col("_n") > 1).alias("rows")))
    parts = [("self_edge", self_edge), ("dangling_edge", dangling), ("parallel_pair", parallel),
             ("repeated_edge_row", repeated), ("duplicate_node", dup_nodes)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def remove_members(members: DataFrame, gone: DataFrame) -> DataFrame:
    """Remove exact members (every column must match, timestamp included); members that
    merely share a pair with a removed one stay."""
    return members.join(gone.distinct(), members.columns, "left_anti")
