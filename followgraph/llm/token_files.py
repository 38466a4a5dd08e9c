"""Token files: the ids of a corpus in document order, in one to four bytes each.

The most frequent id of the corpus gets code 0, the next one code 1, and so on, so most codes
fit one byte.  A document's codes lie byte-aligned in ``data``, least significant byte first;
their lengths stand apart in ``control``, two bits each, four to a byte.  A reader thus finds
every length by looking up control bytes in a table and needs no branch per id.

A folder of token files holds ``codes`` (the id of each code) and ``tokens`` (Parquet files in
ascending order of ``doc_id``, one row a document).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.tokens import ids_of_rows
from followgraph.llm.workspace import saved

#: Lengths of the four codes that a control byte describes, for each control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode(codes: np.ndarray) -> tuple[bytes, bytes]:
    """``control`` and ``data`` of codes given as unsigned 32-bit integers."""
    codes = np.ascontiguousarray(codes, "<u4")
    extra = (codes > 0xFF).view(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    data = codes.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[:len(codes)] = extra
    return (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` codes that ``encode`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    raw, starts = np.frombuffer(data, np.uint8), ends - lengths
    codes = raw[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > k)
        codes[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return codes


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      shard_tokens: int = 1 << 23) -> None:
    """Tokenize ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored) and write
    token files to ``folder``, which must not exist yet.

    Every document ends with ``end_id``; a null text counts as empty.  Null ids come first; rows
    that share an id all stay, in a fixed order.  ``tokenizer``: path of the JSON file.
    ``shard_tokens``: about how many ids one file holds.
    """
    end = end_id.to_bytes(4, "little")

    def tokenize(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = IdCounts()
        out = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("used", pa.int32()), ("uses", pa.int64())])

        def rows() -> Iterator[tuple]:
            for doc, ids in ids_of_rows(incoming, tokenizer):
                ids += end
                counts.add(ids)
                yield doc, len(ids) // 4, _narrow(ids), None, None
            yield from ((None, None, None, used, uses) for used, uses in counts.rows())

        return batches(rows(), out)

    # Each task adds its counts as rows of their own, so that nothing has to read the ids again to count them.
    tokenized = saved(spark, docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary, used int, uses long"), "token-ids")
    ids = tokenized.where("used is null").select("doc_id", "n_tokens", "ids")

    # One entry for each id that occurs: bounded by the tokenizer's vocabulary.
    ranked = (tokenized.where("used is not null").groupBy("used").agg(F.sum("uses").alias("uses"))
              .orderBy(F.desc("uses"), "used").select("used").toPandas()["used"].to_numpy(np.int64))
    code_of = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    code_of[ranked] = np.arange(len(ranked))
    codes = spark.createDataFrame([(ranked.astype("<u4").tobytes(),)], "ids binary")
    codes.coalesce(1).write.parquet(f"{folder}/codes")

    total = ids.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_tokens))
    bounds = np.unique(np.array(ids.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else [], np.float64))

    def to_codes(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())])
        return batches(((0 if doc is None else int(np.searchsorted(bounds, doc)), doc, n, *encode(code_of[_wide(x, n)])) for doc, n, x in rows_of(incoming)), out)

    order = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "data").rowsBetween(Window.unboundedPreceding, -1)
    coded = ids.mapInArrow(to_codes, "shard int, doc_id long, n_tokens long, control binary, data binary")
    (coded.repartitionById(len(bounds) + 1, F.col("shard")).withColumn("position", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a folder of token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    id_of = np.frombuffer(spark.read.parquet(f"{folder}/codes").first()["ids"], "<u4")
    files = spark.read.parquet(f"{folder}/tokens")

    def to_ids(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("position", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        return batches(((shard, doc, position, n, id_of[decode(control, data, n)].tobytes()) for shard, doc, position, n, control, data in rows_of(incoming)), out)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    decoded = (files.select("shard", "doc_id", "position", "n_tokens", "control", "data")
               .mapInArrow(to_ids, "shard int, doc_id long, position long, n_tokens long, ids binary"))
    return (decoded.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids"))


def _narrow(ids: bytes) -> bytes:
    """Ids in two bytes each where all fit."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _wide(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")


class IdCounts:
    """How often each id occurs; ids are counted many documents at a time."""

    def __init__(self):
        self.counts, self.waiting, self.size = np.zeros(0, np.int64), [], 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size > 4 << 20:
            self._count()

    def _count(self) -> None:
        found = np.bincount(np.frombuffer(b"".join(self.waiting), "<u4"), minlength=len(self.counts))
        found[:len(self.counts)] += self.counts
        self.counts, self.waiting, self.size = found, [], 0

    def rows(self) -> Iterator[tuple[int, int]]:
        self._count()
        used = np.flatnonzero(self.counts)
        return zip(used.tolist(), self.counts[used].tolist())
