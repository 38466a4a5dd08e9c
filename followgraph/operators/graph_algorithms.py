"""Graph algorithms over the live follow graph, as iterated DataFrame plans.

Iterative algorithms cut their lineage every round with ``checkpoint()`` into the
session's checkpoint folder (a shared folder on a cluster), so a lost executor costs
one round, not the whole history of rounds, and plans stay small.  Only single
numbers (a convergence measure, a total) travel to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.operators.analytics import degrees
from followgraph.session import work_dir
from followgraph.sources.store import Kept


def _undirected_simple(edges: DataFrame) -> DataFrame:
    """One row ``(a, b)`` with ``a < b`` per linked pair; self-links dropped."""
    return (edges.where(F.col("user1") != F.col("user2"))
                 .select(F.least("user1", "user2").alias("a"), F.greatest("user1", "user2").alias("b"))
                 .distinct())


def _kept_by_source(links: DataFrame) -> DataFrame:
    """Links spread by ``src`` and kept so on the executors: a round that joins them on
    ``src`` then only shuffles the other side.  What a lost executor held is dealt again
    from the checkpoint."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = links.checkpoint().repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # adaptive plans only know how kept rows lie once they are there
    return kept


def _vertices(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("user1").alias("userId"))
                 .unionByName(edges.select(F.col("user2").alias("userId"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4, max_iter: int = 1000,
             checkpoint_every: int = 1, check_every: int = 1) -> DataFrame:
    """PageRank of every user in ``edges`` (``user1`` links to ``user2``).

    The score is the fixed point of ``score(v) = (1-d)/N + d * (sum over u->v of
    score(u)/outdeg(u) + dangling/N)``, ``dangling`` being the total score of users
    without out-links.  Because dangling mass is spread like the teleport term, the
    score is proportional to the solution ``y`` of ``y = d * P^T y + 1/N`` (``P`` the
    link matrix without dangling rows), so the iteration needs no global sum per round:
    ``y`` is iterated with joins and aggregates only and normalised once at the end.
    Each round is kept on the executors (memory, spilling to disk) and every
    ``checkpoint_every`` rounds written to the checkpoint folder, which cuts the lineage.
    Every ``check_every`` rounds the largest change of any value in the last round,
    relative to that value, is compared with ``tol``; the loop stops below it, leaving
    an error of the order of ``tol``.  Scores that have not settled after ``max_iter`` rounds
    raise an error.  Columns: ``userId, score``.
    """
    spark = edges.sparkSession
    work_dir(spark)
    e = edges.select("user1", "user2").distinct()
    outdeg = e.groupBy("user1").agg(F.count(F.lit(1)).alias("_out"))
    links = _kept_by_source(e.join(outdeg, "user1").select(
        F.col("user1").alias("src"), F.col("user2").alias("dst"), (F.lit(damping) / F.col("_out")).alias("w")))
    verts = _vertices(e).checkpoint()
    n = verts.count()
    if n == 0:
        return verts.select("userId", F.lit(0.0).alias("score"))
    base = F.lit(1.0 / n)
    y = verts.select("userId", base.alias("y")).checkpoint()
    cached = []
    for i in range(max_iter):
        contrib = (links.join(y.select(F.col("userId").alias("src"), "y"), "src")
                        .groupBy(F.col("dst").alias("userId")).agg(F.sum(F.col("y") * F.col("w")).alias("_in")))
        step = y.join(contrib, "userId", "left").select(
            "userId", (base + F.coalesce("_in", F.lit(0.0))).alias("y"), F.col("y").alias("_prev"))
        if (i + 1) % checkpoint_every == 0:
            step = step.checkpoint()
            for old in cached:
                old.unpersist()
            cached = []
        else:
            step = step.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(step)
        y = step.select("userId", "y")
        if (i + 1) % check_every == 0:
            delta = step.agg(F.max(F.abs(F.col("y") - F.col("_prev")) / F.col("y"))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"PageRank did not settle to {tol} within {max_iter} rounds")
    total = y.agg(F.sum("y")).first()[0]
    links.unpersist()
    return y.select("userId", (F.col("y") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame, rounds_per_check: int = 2) -> DataFrame:
    """Connected groups of users, edge direction ignored.

    Min-label propagation: every user starts with its own id as label and repeatedly
    takes the least label among itself and its neighbours; a shortcut step (a label
    takes its own label's label) shortens long chains.  Labels only decrease, so once a
    round changes nothing they are final: every ``rounds_per_check`` rounds the labels
    are checkpointed and the last round is checked for changes, for as many rounds as it
    takes.  A round reads the labels before it several times, so they are kept until then.
    Columns: ``userId, community, size`` (community = least id of the group).
    """
    spark = edges.sparkSession
    work_dir(spark)
    und = _undirected_simple(edges)
    both = _kept_by_source(und.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        und.select(F.col("b").alias("src"), F.col("a").alias("dst"))))
    labels = _vertices(edges).select("userId", F.col("userId").alias("label")).checkpoint()
    kept = Kept()
    for _ in count():
        prev = labels
        for _ in range(rounds_per_check):
            prev = labels
            offered = both.join(labels.select(F.col("userId").alias("src"), "label"), "src").select(
                F.col("dst").alias("userId"), "label")
            best = kept(labels.unionByName(offered).groupBy("userId").agg(F.min("label").alias("label")))
            hop = best.select(F.col("userId").alias("label"), F.col("label").alias("_ll"))
            labels = kept(best.join(hop, "label", "left").select(
                "userId", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        step = labels.join(prev.select("userId", F.col("label").alias("_old")), "userId").checkpoint()
        kept.release()
        labels = step.select("userId", "label")
        if step.where(F.col("label") != F.col("_old")).isEmpty():
            break
    both.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("userId", F.col("label").alias("community"), "size")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Closed triangles of the undirected simple graph each user belongs to.

    Links are oriented from the lower to the higher (degree, id); every triangle is then
    found once, at its lowest vertex, as two out-links closed by a third.  A vertex has
    at most about sqrt(2m) out-links in this orientation, so even the most followed
    account adds few pairs.  Columns: ``userId, triangles`` (0 included).
    """
    und = _undirected_simple(edges)
    deg = (und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v")))
              .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
                             F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dy"))
    o1 = oriented.select("x", F.col("y").alias("y1"), F.col("dy").alias("d1"))
    o2 = oriented.select("x", F.col("y").alias("y2"), F.col("dy").alias("d2"))
    wedges = o1.join(o2, "x").where(F.struct("d1", "y1") < F.struct("d2", "y2")).select("x", "y1", "y2")
    closing = oriented.select(F.col("x").alias("y1"), F.col("y").alias("y2"))
    tri = wedges.join(closing, ["y1", "y2"], "left_semi")
    members = tri.select(F.explode(F.array("x", "y1", "y2")).alias("userId"))
    counts = members.groupBy("userId").agg(F.count(F.lit(1)).alias("triangles"))
    verts = _vertices(edges.where(F.col("user1") != F.col("user2")))
    return verts.join(counts, "userId", "left").select(
        "userId", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def two_step_paths(edges: DataFrame, paths_at_once: int = 1_000_000) -> DataFrame:
    """All paths ``u -> w -> v`` of distinct edges with ``u`` other than ``v``.

    An account with many followers that follows many others lies on followers times followings
    paths, which would all come from one task.  Such accounts are split by that number: followers
    into some groups, followings into others, and each pair of groups meets on its own, in about
    ``paths_at_once`` paths.
    """
    e = edges.select("user1", "user2").distinct()
    paths = F.col("followers") * F.col("followings")
    few = F.least("followers", F.ceil(paths / F.lit(paths_at_once)))
    busy = degrees(e).where(paths > F.lit(paths_at_once)).select(
        F.col("userId").alias("w"), few.alias("_from"), F.ceil(paths / (few * F.lit(paths_at_once))).alias("_to"))

    def groups(user: str, own: str, other: str) -> list[Column]:
        n, all_others = F.coalesce(own, F.lit(1)), F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)
        return ["w", user, F.pmod(F.xxhash64(user), n).alias(own), F.explode(all_others).alias(other)]

    first = e.select(F.col("user1").alias("u"), F.col("user2").alias("w")).join(busy, "w", "left").select(*groups("u", "_from", "_to"))
    second = e.select(F.col("user1").alias("w"), F.col("user2").alias("v")).join(busy, "w", "left").select(*groups("v", "_to", "_from"))
    return first.join(second, ["w", "_from", "_to"]).where(F.col("u") != F.col("v")).select("u", "w", "v")


def follow_suggestions(edges: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts for each user to follow: those followed by the accounts the
    user follows, scored by how many such accounts lead to them.

    Two-hop paths are counted with a map-side partial aggregate per (user, candidate);
    the top-``k`` filter is applied per task before the shuffle.  Columns: ``userId,
    position, suggested, score``.
    """
    e = edges.select("user1", "user2").distinct()
    scored = two_step_paths(e).groupBy("u", "v").agg(F.count(F.lit(1)).alias("score"))
    known = e.select(F.col("user1").alias("u"), F.col("user2").alias("v"))
    cands = scored.join(known, ["u", "v"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("v").asc())
    top = cands.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select(F.col("u").alias("userId"), F.col("position").cast("int").alias("position"),
                      F.col("v").alias("suggested"), F.col("score").cast("long").alias("score"))


def steps_to(edges: DataFrame, source: int) -> DataFrame:
    """The least number of follow steps from each user to ``source``: ``userId, hops``.

    Breadth-first search against the edges: each round joins only the users found in the round
    before, for as many rounds as it takes.  Users without a path are absent.
    """
    work_dir(edges.sparkSession)
    links = _kept_by_source(edges.select(F.col("user2").alias("src"), F.col("user1").alias("dst")).distinct())
    newest = edges.sparkSession.createDataFrame([(source, 0)], "userId long, hops int")
    reached = newest
    for hops in count(1):
        found = links.join(newest.select(F.col("userId").alias("src")), "src").select(F.col("dst").alias("userId")).distinct()
        newest = found.join(reached, "userId", "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        if newest.isEmpty():
            break
        reached = reached.unionByName(newest)
        if hops % 16 == 0:
            reached = reached.checkpoint()  # keeps the plan small on long chains
    links.unpersist()
    return reached


def audience_reach(edges: DataFrame) -> DataFrame:
    """How many follow steps separate each user from the most followed account (among equals,
    the least id): ``userId, hops``.  Without edges there are no rows."""
    most = edges.groupBy("user2").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "user2").first()
    if most is None:
        return edges.select(F.col("user2").alias("userId"), F.lit(0).alias("hops"))
    return steps_to(edges, most.user2)
