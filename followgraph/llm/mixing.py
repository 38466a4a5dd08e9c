"""Mixing the sources of a corpus to target weights, by a low-discrepancy schedule.

Each source's documents, in shuffled order, form one line of words.  The mix takes the source's
target from it to the word: whole passes and the start of the next one.  A row of slots gives the
order.  Slot ``i`` goes to the source into whose share the fractional part of ``i`` times the
golden ratio falls.  These points fill every interval evenly at every length, so each stretch of
the mix holds the sources in their shares.  A source's words are dealt evenly to its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.workspace import saved

WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_RATIO = (5 ** 0.5 - 1) / 2
#: Parts of the range 0 to 1 by which slots find their source.
_CELLS = 4096
#: Parts of a source that are shuffled and summed up on their own.
_PARTS = 4096


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (null text: 0) and a digest of the text."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("text_hash"))


def targets(source_sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Adds to ``source``, ``source_size`` and ``weight`` (over 0) the column ``target``.

    The sources share the sum of all sizes by weight.  None gets more than ``max_repeats`` times
    its size; what it cannot take goes to the others by weight.  One row a source.
    """
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "source")
    up_to, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(up_to), F.lit(0))) / F.sum("weight").over(rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most") * (1 + 1e-12), F.col("level"))
    return (source_sizes.withColumn("most", (max_repeats * F.col("source_size")).cast("double")).withColumn("level", level)
            .withColumn("level", F.first(fits, ignorenulls=True).over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))).drop("most", "level"))


def mix(spark: SparkSession, sized: DataFrame, weights: DataFrame, max_repeats: int = 3, max_slots: int = 1 << 20, seed: int = 0) -> DataFrame:
    """What a mix takes of every document: one row for each document and pass over its source,
    and one with null ``repeat`` for a document of which it takes nothing.

    ``sized``: a table (not a plan to compute) with ``doc_id``, ``source``, ``size`` and
    ``text_hash``, as ``sizes`` gives.  ``weights``: ``source`` and ``weight``, each source once;
    null is a source too.  Columns: ``doc_id``, ``text_hash``, ``source``, ``size``,
    ``source_size``, ``target``, ``row`` (differs for each input row), ``repeat`` (from 0), ``slot``
    (where it stands in the mix) and ``words``.  Each source's words add up to its target, rounded.
    The mix has as many words as all documents, in at most ``max_slots`` slots.  It depends on the
    rows and ``seed`` only, not on their order or partitions.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    slots = min(total, max_slots)
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (targets(totals, max_repeats).withColumn("source_no", F.row_number().over(by_name))
               .withColumn("until", F.sum("target").over(by_name) / F.greatest(F.lit(total), F.lit(1)))
               .withColumn("from", F.coalesce(F.lag("until").over(by_name), F.lit(0.0))))
    sources = saved(spark, sources, "sources")

    cells = sources.where("target > 0").select("source_no", "from", "until", F.explode(F.sequence(F.floor(F.col("from") * _CELLS), F.floor(F.col("until") * _CELLS))).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * _GOLDEN_RATIO % 1).alias("point"))
    schedule = (points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell").where("point >= from and point < until")
                .select("source_no", "slot", (F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1).alias("turn")))
    schedule = saved(spark, schedule, "schedule")
    sources = sources.join(schedule.groupBy("source_no").agg(F.count("*").alias("turns")), "source_no", "left")

    goal, length = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    passes = F.when(F.col("size") == 0, 1).otherwise(F.ceil((goal - F.col("start")) / length)).cast("int")
    taken = _in_line(sized, sources).select("*", F.explode_outer(F.when(passes > 0, F.sequence(F.lit(0), passes - 1))).alias("repeat"))
    before = F.col("repeat") * F.col("source_size") + F.col("start")
    taken = (taken.withColumn("words", F.when(F.col("repeat").isNull(), 0).otherwise(F.greatest(F.least("size", goal - before), F.lit(0))))
             .withColumn("turn", F.least(F.floor(before / F.greatest(goal, F.lit(1)) * F.col("turns")), F.col("turns") - 1)))
    # A source too small for a slot of its own shares one.
    shared = F.when(F.col("repeat").isNotNull(), F.floor(F.col("source_no") * _GOLDEN_RATIO % 1 * slots))
    return (taken.join(schedule, ["source_no", "turn"], "left").withColumn("slot", F.coalesce("slot", shared)).withColumn("row", F.struct("source_no", "part", "place"))
            .select("doc_id", "text_hash", "source", "size", "source_size", "target", "row", "repeat", "slot", "words"))


def _in_line(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Shuffles each source's documents and adds ``start``, the words of those before.

    A large source is spread over many parts; only their sums meet.
    """
    names = sources.select(F.col("source").alias("name"), "source_no", "source_size", "target", "turns")
    dealt = (sized.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("shuffled", F.xxhash64("doc_id", "text_hash")).withColumn("part", F.pmod("shuffled", F.lit(_PARTS))))
    order = Window.partitionBy("source_no", "part").orderBy("shuffled", "doc_id", "text_hash")
    dealt = (dealt.withColumn("place", F.row_number().over(order))
             .withColumn("start", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sized.join(names, F.col("source").eqNullSafe(F.col("name")))
             .groupBy("source_no", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_PARTS)).alias("part")).agg(F.sum("size").alias("n"))
             .select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return dealt.join(parts, ["source_no", "part"]).withColumn("start", F.col("start") + F.col("before")).drop("before", "shuffled")


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The documents of a mix, in its order, with the columns of ``docs``.

    A document stays whole: it appears once for each pass that takes at least half of it.
    Documents without words take no room and appear once.  Rows with equal ids and texts are
    taken equally often.
    """
    sized = saved(spark, sizes(docs), "sizes")
    chosen = mix(spark, sized, weights, max_repeats).where("size = 0 or 2 * words >= size").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.coalesce("repeat", F.lit(0)).alias("_repeat"), F.coalesce("slot", F.lit(0)).alias("_slot"))
    chosen = saved(spark, chosen.groupBy("_id", "_hash", "_repeat").agg(F.min("_slot").alias("_slot")), "mix")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = (chosen.agg(F.max("_slot")).first()[0] or 0) + 1
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))  # its columns may have any name
    placed = whole.join(chosen, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc.text") == F.col("_hash")))
    in_order = placed.repartitionById(parts, F.expr(f"cast(_slot * {parts} div {last} as int)")).sortWithinPartitions("_slot")
    return in_order.select("doc.*")
