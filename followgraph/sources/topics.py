"""Topic sources and sinks.

In production the three topics live on a message broker and are read with the Kafka
source.  Offline, a topic is a folder of Parquet files in the envelope shape, which
the file source can also stream.  Either way the rest of the code sees the same
envelope columns: ``key, value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.schemas import ENVELOPE
from followgraph.sources.store import path_exists


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any file system that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def file_source(spark: SparkSession, reader, path: str) -> DataFrame:
    """Point a stream reader at a Parquet file or folder.

    The file stream source needs a folder, so a single file is read as its folder
    restricted to that file name.
    """
    if not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic_log(spark: SparkSession, src: str, topics: list[str] | None = None,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read topic messages as a batch, in the envelope shape.

    ``fmt="kafka"`` reads from a broker (``src`` is the bootstrap server list);
    ``fmt="parquet"`` reads an envelope dump.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", src)
        reader = reader.option("subscribe", ",".join(topics or []))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load().select(*[c.name for c in ENVELOPE.fields])
    else:
        df = spark.read.schema(ENVELOPE).parquet(src)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_topic_stream(spark: SparkSession, src: str, topics: list[str] | None = None,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to topics as a stream of envelopes.

    With Kafka only the wanted topics are subscribed; with an envelope dump the
    topic filter is applied to the rows.  No message is dropped here.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", src)
        reader = reader.option("subscribe", ",".join(topics or []))
        reader = reader.option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load().select(*[c.name for c in ENVELOPE.fields])
    else:
        reader = spark.readStream.schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = file_source(spark, reader, src)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def payload_text(value: Column | str = "value") -> Column:
    """A message value read as UTF-8 text; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


#: Rows per task and write that an envelope-folder offset can number (2^31).
_ROW_BITS = 31


def publish_topic(messages: DataFrame, dst: str, topic: Column | str | None = None,
                  fmt: str = "parquet", options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish keyless string messages.

    ``messages`` has a ``value`` text column and, unless ``topic`` is given, a
    ``topic`` column.  With Kafka the broker assigns partitions and offsets, and delivery is
    at least once: a replayed batch is sent again.  With an envelope folder each write
    appends files; a row's partition is its task's id and its offset is
    ``batch_id * 2^31 + row number within the task``, so writes with distinct batch ids
    (a stream's micro-batch ids) never reuse a log position.  A replayed batch only adds the
    messages that its earlier attempt did not store.  Without a ``batch_id`` the write time
    in seconds takes its place, and every call appends.
    """
    topic_col = F.col("topic") if topic is None else (F.lit(topic) if isinstance(topic, str) else topic)
    out = messages.select(F.lit(None).cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"),
                          topic_col.alias("topic"))
    if fmt == "kafka":
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", dst)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if batch_id is None:
        first = F.shiftleft(F.unix_seconds(F.current_timestamp()), _ROW_BITS)
    else:
        offset = int(batch_id) << _ROW_BITS
        spark = messages.sparkSession
        if path_exists(spark, dst):
            stored = spark.read.schema(ENVELOPE).parquet(dst).where(F.col("offset").between(offset, offset + (1 << _ROW_BITS) - 1))
            last = stored.agg(F.max("offset")).first()[0]
            if last is not None:
                stored = stored.select(F.col("topic").alias("_topic"), F.col("value").alias("_value"))
                out = out.join(stored, F.col("topic").eqNullSafe(F.col("_topic")) & F.col("value").eqNullSafe(F.col("_value")), "left_anti")
                offset = last + 1
        first = F.lit(offset).cast("long")
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    envelope = out.select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (first + row_in_task).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    envelope.write.mode("append").parquet(dst)
