"""Event-time formatting is UTC whatever the session zone; the command line runs a job."""

import os

from pyspark.sql import functions as F

from followgraph.__main__ import main
from followgraph.functions.timefmt import format_epoch_ms, utc_day


def test_formatting_ignores_session_zone(spark):
    df = spark.createDataFrame([(1772719629250,), (0,), (None,)], "ts long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(format_epoch_ms("ts").alias("t"), utc_day("ts").cast("string").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.t, r.d) for r in rows] == [("2026-03-05 14:07:09.250", "2026-03-05"),
                                         ("1970-01-01 00:00:00.000", "1970-01-01"), (None, None)]


def test_cli_counter_backfill(spark, data_root, tmp_path):
    out = str(tmp_path / "counter_store")
    main(["counter-backfill", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    store = spark.read.parquet(out)
    counters = store.where(F.col("key").rlike("^followstats:[0-9]+$"))
    assert counters.count() > 0
    assert store.select("key").distinct().count() == store.count()
