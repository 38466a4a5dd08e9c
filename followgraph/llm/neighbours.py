"""Nearest vectors by inner product: probed lists, scanned a few dimensions at a time.

A vector gets one more component that gives all vectors the same length; the largest inner
product is then the smallest distance.  Vectors lie in lists around centres, and a query visits
the nearest lists.  Within a list, a random rotation makes any few dimensions a fair sample of a
distance: after each block of columns, candidates whose distance so far is too large to be among
the nearest, by a hypothesis test, are given up.  What remains is scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.workspace import saved

#: Columns that are added to the distances at once.
COLUMNS = 16
#: How sure the test must be, in standard deviations of the partial distance.
CERTAINTY = 2.1
#: Vectors and queries of a list that one task compares at most, about.
CHUNK, QUERY_BLOCK = 8192, 4096


@dataclass
class Lists:
    """Centres of the lists and how to find them."""

    length: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of equal length, rotated."""
        missing = np.sqrt(np.maximum(self.length ** 2 - (vectors * vectors).sum(1), 0))
        return np.column_stack([vectors, missing]) @ self.rotation

    def aim(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([queries, np.zeros(len(queries))]) @ self.rotation

    def distances(self, placed: np.ndarray) -> np.ndarray:
        """To each centre, squared, less what is equal for all centres."""
        return (self.centres ** 2).sum(1) - 2 * placed @ self.centres.T


def fit(sample: np.ndarray, length: float, n_lists: int, neighbours: int, recall: float, seed: int = 0) -> Lists:
    """Centres by k-means, and as many probes as reach ``recall`` among the sample itself."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    lists = Lists(length, rotation, np.zeros((0, 0)), 1)
    placed = lists.place(sample)
    lists.centres = placed[rng.permutation(len(placed))[:n_lists]]
    for _ in range(8):
        nearest = lists.distances(placed).argmin(1)
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, nearest, placed)
        sizes = np.bincount(nearest, minlength=len(lists.centres))
        lists.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], lists.centres)
    nearest, some = lists.distances(placed).argmin(1), rng.permutation(len(sample))[:256]
    products = sample[some] @ sample.T
    products[np.arange(len(some)), some] = -np.inf
    best = np.argsort(-products, 1)[:, :neighbours]
    rank = np.argsort(np.argsort(lists.distances(lists.aim(sample[some])), 1), 1)
    lists.probes = int(np.quantile(np.take_along_axis(rank, nearest[best], 1), recall, method="higher")) + 1
    return lists


def scan(query: np.ndarray, columns: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """Positions of the candidates that may be among the ``most`` nearest to a query.

    ``columns``: candidates as columns, one row a dimension; ``first``: squared distances over
    the first ``COLUMNS`` dimensions.
    """
    dimensions, n = columns.shape
    if n <= 2 * most:
        return np.arange(n)
    likely = np.argpartition(first, 2 * most)[:2 * most]
    limit = np.partition(((columns[:, likely] - query[:, None]) ** 2).sum(0), most - 1)[most - 1] * (1 + 1e-9) + 1e-12
    alive, partial, seen = np.arange(n), first, COLUMNS
    while True:
        share = min(1.0, seen / dimensions * (1 + CERTAINTY / np.sqrt(seen)) ** 2) if seen < dimensions else 1.0
        near = partial <= limit * share
        alive, partial = alive[near], partial[near]
        if seen >= dimensions:
            return alive
        block = slice(seen, seen + COLUMNS)
        partial = partial + ((columns[block, alive] - query[block, None]) ** 2).sum(0)
        seen += COLUMNS


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = 0.97, max_sample: int = 16_384) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.

    ``vectors`` and ``queries``: ``vec_id`` and ``embedding``; other columns are ignored.  A vector
    with the query's own id is no candidate; ties go to the smaller id.  Vectors that are null,
    zero, of an unusual length, or hold a null or non-finite number take no part.  Centres and the
    number of probes come from at most ``max_sample`` vectors; every vector is in a list, and each
    query visits lists until they hold ``neighbours`` candidates.
    """
    vectors, queries = _usable(vectors), _usable(queries).dropDuplicates(["vec_id"])
    sizes = vectors.groupBy(F.size("embedding").alias("dimensions")).agg(F.count("*").alias("n"), F.max(_squares()).alias("most"))
    usual = sizes.orderBy(F.desc("n"), "dimensions").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (x.where(F.size("embedding") == usual.dimensions) for x in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toPandas()["embedding"]
    sample = np.stack(sample.to_numpy()).astype(np.float64)
    lists = fit(sample, float(np.sqrt(usual.most)), max(1, min(int(usual.n ** 0.5), len(sample) // 8)), neighbours, recall)

    def into_lists(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            nearest = lists.distances(lists.place(_matrix(batch["embedding"]))).argmin(1) if len(batch) else []
            yield pa.record_batch([*batch.columns, pa.array(nearest, pa.int32())], names=["vec_id", "embedding", "list"])

    listed = saved(spark, vectors.mapInArrow(into_lists, "vec_id long, embedding array<float>, list int"), "vector-lists")
    held = np.zeros(len(lists.centres), np.int64)
    for row in listed.groupBy("list").count().collect():  # at most max_sample / 8 lists
        held[row["list"]] = row["count"]

    def to_probe(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            if len(batch):
                order = np.argsort(lists.distances(lists.aim(_matrix(batch["embedding"]))), 1, kind="stable")
                enough = (np.cumsum(held[order], 1) > neighbours).argmax(1)
                enough[held.sum() <= neighbours] = len(held) - 1
                visits = np.maximum(enough + 1, lists.probes)
                yield pa.record_batch([*batch.columns, pa.array([o[:n].tolist() for o, n in zip(order, visits)], pa.list_(pa.int32()))], names=["vec_id", "embedding", "lists"])

    probing = queries.mapInArrow(to_probe, "vec_id long, embedding array<float>, lists array<int>")
    probing = saved(spark, probing.select("vec_id", "embedding", F.explode("lists").alias("list")), "probes")

    # Large lists are cut into chunks and their queries into blocks; each pair is one group.
    counts = (listed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
              .join(probing.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")), "list"))
    candidates = listed.join(F.broadcast(counts), "list").select("vec_id", "embedding", "list", _part("chunks").alias("chunk"), _each("blocks").alias("block"))
    asked = probing.join(F.broadcast(counts), "list").select("vec_id", "embedding", "list", _each("chunks").alias("chunk"), _part("blocks").alias("block"))

    def compare(theirs: pa.Table, ours: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(theirs) and len(ours):
            ids, originals = theirs["vec_id"].to_numpy(), _matrix(theirs["embedding"])
            columns = np.ascontiguousarray(lists.place(originals).T)
            wanted = _matrix(ours["embedding"])
            aimed = lists.aim(wanted)
            head = (columns[:COLUMNS] ** 2).sum(0)
            for query_id, query, target in zip(ours["vec_id"].to_pylist(), wanted, aimed):
                first = head - 2 * target[:COLUMNS] @ columns[:COLUMNS] + (target[:COLUMNS] ** 2).sum()
                near = scan(target, columns, first, neighbours + 1)
                near = near[ids[near] != query_id]
                scores = originals[near] @ query
                best = np.lexsort((ids[near], -scores))[:neighbours]
                found += zip([query_id] * len(best), ids[near][best].tolist(), scores[best].tolist())
        query_ids, vec_ids, scores = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(query_ids, pa.int64()), pa.array(vec_ids, pa.int64()), pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])

    key = ["list", "chunk", "block"]
    found = candidates.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _part(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count))


def _squares() -> Column:
    return F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id and finite numbers, not all zero."""
    infinite = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(F.col("vec_id").isNotNull() & ~infinite & (_squares() > 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
