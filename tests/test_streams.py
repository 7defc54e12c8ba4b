"""Streaming jobs equal their batch counterparts, across several files and a restart."""

from pyspark.sql import functions as F
from indicio.sources.tables import read_table
from tests.compare import diff


def _split(spark, data_dir, table, folder, parts=3):
    """Write a table as several files, each a later chunk of the stream."""
    df = read_table(spark, data_dir, table)
    df.repartition(parts).write.parquet(folder)
    return folder


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    from indicio.streaming.sinks import UpdateLog

    sink = UpdateLog(spark, f"{scratch}/log")
    df = spark.range(3).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 10)
    assert sink.write(df, 0) is True
    assert sink.write(df, 0) is False  # the same micro-batch delivered again after a restart
    sink.write(df.withColumn("v", F.col("v") + 1), 1)
    latest = {r.k: r.v for r in sink.latest(["k"], ["v"]).collect()}
    assert latest == {0: 1, 1: 11, 2: 21}
    assert sink.rows().count() == 6


def test_update_log_compaction_keeps_latest_rows(spark, scratch):
    from indicio.streaming.sinks import UpdateLog

    sink = UpdateLog(spark, f"{scratch}/log", keys=["k"], compact_every=2)
    for batch in range(5):
        sink.write(spark.range(3).withColumnRenamed("id", "k").withColumn("v", F.col("k") + batch * 10), batch)
    assert {r.k: r.v for r in sink.latest(["k"], ["v"]).collect()} == {0: 40, 1: 41, 2: 42}
    assert sink.rows().count() < 15  # reads a base plus the parts after it, not all five batches
    assert sink.write(spark.range(1).withColumnRenamed("id", "k").withColumn("v", F.lit(-1)), 3) is False
