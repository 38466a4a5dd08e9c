"""Exact duplicates among documents that arrive as a stream.

The stream keeps one entry for every text it has seen, however long ago: the digest of the text,
the document that stays, and where that document's content lies.  Entries live in a disk-backed
state store.  Documents whose digest was met before are compared by their full bytes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.workspace import passing_folders, saved

#: The state lies on disk, without the 4 MB that each partition's store would otherwise reserve.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Bits of the filter that picks the documents to compare: 16 MB, whatever the corpus.
_FILTER_BITS = 1 << 27

FILE, ROW = "_metadata.file_path", "_metadata.row_index"


def without_space(text: Column) -> Column:
    """The text that is compared: null counts as empty, ASCII white space is left out."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def keepers(arrivals: DataFrame) -> DataFrame:
    """For each digest of a stream: how many documents had it, and which of them stays.

    ``arrivals``: ``digest``, ``n_chars``, ``doc_id``, ``file`` and ``row``, as a stream or a
    table.  The longest original text stays, then the smallest id, then the first by place.
    """
    order = F.struct((-F.col("n_chars")).alias("shortness"), F.isnull("doc_id").alias("no_id"), "doc_id", "file", "row")
    return arrivals.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("keep"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, files_per_batch: int = 10_000) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored):
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256 in lower-case hex), and
    its place: ``file`` and ``row``.

    Texts are equal if they are without their ASCII white space; null and empty texts are equal.
    Exactly one row of each group is kept, also if ids repeat or are null.  ``docs`` read straight
    from Parquet files keep their places; others are written to the work folder first.
    """
    placed = _in_files(spark, docs, "doc_id", "text").select("doc_id", "text", F.col(FILE).alias("file"), F.col(ROW).alias("row"))
    digested = placed.select("doc_id", "file", "row", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.sha2(without_space(F.col("text")), 256).alias("digest"))
    with passing_folders(spark) as new_folder:
        folder = new_folder("arrivals")
        digested.write.parquet(folder)
        stream = spark.readStream.schema(digested.schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        seen = _run_stream(spark, stream, new_folder("digest-state"), new_folder("digest-changes"))
        grouped = spark.read.schema(digested.schema).parquet(folder).join(seen, "digest").select(
            "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
            ((F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))).alias("kept"), "digest", "file", "row")
        grouped = saved(spark, grouped, "text-groups")
    _compare_bytes(placed, grouped)
    return grouped


def without_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, but one row for each text."""
    docs = _in_files(spark, docs, *docs.columns)
    dropped = exact_duplicates(spark, docs).where("not kept").select(F.struct("file", "row").alias("place"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(F.col(FILE).alias("file"), F.col(ROW).alias("row")).alias("place"))
    return whole.join(dropped, "place", "left_anti").select("doc.*")


def _in_files(spark: SparkSession, docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` if its rows have a place in Parquet files, else these columns of it, written."""
    try:
        docs.select(FILE, ROW)
        return docs
    except AnalysisException:
        return saved(spark, docs.select(*columns), "documents")


def _run_stream(spark: SparkSession, arrivals: DataFrame, state: str, changes: str) -> DataFrame:
    """Feed all arrivals to the keyed state and return its last word on each digest."""
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (keepers(arrivals).writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", state)
                 .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{changes}/batch={n}")).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    schema = "digest string, group_size long, keep struct<shortness: int, no_id: boolean, doc_id: long, file: string, row: long>, batch long"
    if query.lastProgress is None:
        return spark.createDataFrame([], schema)
    last = spark.read.schema(schema).parquet(changes).groupBy("digest").agg(F.max_by(F.struct("group_size", "keep"), "batch").alias("last"))
    return saved(spark, last.select("digest", "last.*"), "digests")


def _compare_bytes(placed: DataFrame, grouped: DataFrame) -> None:
    """Compare the full texts of all documents that share a digest.

    A filter of fixed size, with a bit set for the place of each such document, lets the scan
    leave out nearly all others without moving them.  Copies collapse where they are read.
    """
    bit = F.pmod(F.xxhash64("file", "row"), F.lit(_FILTER_BITS))
    shared = grouped.where("group_size > 1").select(bit.alias("bit"))
    bits = shared.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    position = F.bitmap_bit_position("bit")
    octet = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    texts = (placed.withColumn("bit", bit).withColumn("bucket", F.bitmap_bucket_number("bit"))
             .join(F.broadcast(bits), "bucket").where(F.getbit(octet, (position % 8).cast("int")) == 1)
             .select(without_space(F.col("text")).alias("bytes")).groupBy("bytes").agg(F.lit(1).alias("one")))
    if texts.groupBy(F.sha2("bytes", 256)).count().where("count > 1").head(1):
        raise ValueError("different texts share a SHA-256 digest")
