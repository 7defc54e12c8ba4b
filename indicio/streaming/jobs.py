"""Streaming jobs over landed files.

Sources are file streams (a folder or glob of Parquet files); every job
checkpoints its progress under a folder it is given and writes through an
exactly-once sink, so it can be stopped and restarted at any point.
``run_available`` processes everything present and stops, which is how the
jobs are run in batch-like schedules and tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio import schemas
from indicio.functions.dates import utc_date
from indicio.operators import cleaning, loads
from indicio.plans.upsert import upsert_batch
from indicio.plans.warehouse import Warehouse
from indicio.sources.payloads import arrival_seq, ingest_payloads
from indicio.streaming.sinks import UpdateLog, stream_id


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files (`source` may be a folder or a glob)."""
    reader = spark.readStream.schema(schemas.BY_NAME[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return schemas.conform(reader.parquet(source), table)


def run_available(df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Run a stream over all data available now, through `sink`, then stop."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ----------------------------------------------------------------- payloads -> monthly means

def latest_points_stream(payloads: DataFrame) -> DataFrame:
    """The last received value per series and day, kept current in Spark's own state."""
    points = cleaning.coerce_values(cleaning.drop_bad_dates(arrival_seq(ingest_payloads(payloads))))
    return points.groupBy("series_id", "obs_date").agg(F.max_by("value", "seq").alias("value"))


def stream_payload_ingest(spark: SparkSession, source: str, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the points of landed payloads current as they arrive; return their monthly means.

    The stream only keeps the latest value per series and day. Gaps are filled and months averaged on reading, by
    the same steps as in batch.
    """
    keys, checkpoint = ["series_id", "obs_date"], f"{root}/checkpoint"
    sink = UpdateLog(spark, f"{root}/points", keys, checkpoint)
    run_available(latest_points_stream(read_stream(spark, source, "api_payloads", files_per_batch)), sink, checkpoint)
    points = sink.latest(keys, ["value"])
    if points is None:
        points = spark.createDataFrame([], "series_id string, obs_date date, value decimal(28,10)")
    return cleaning.latest_to_monthly(points)


# ----------------------------------------------------------------- load log monitor

def load_state_stream(load_rows: DataFrame) -> DataFrame:
    """Streaming current state per load_id (same rule as current_load_status)."""
    return loads.current_load_status(load_rows)


def stream_load_monitor(spark: SparkSession, source: str, root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per-day load counts and totals over the current state of every load seen so far."""
    sink = UpdateLog(spark, f"{root}/loads", ["load_id"], f"{root}/checkpoint")
    run_available(load_state_stream(read_stream(spark, source, "load_audit", files_per_batch)),
                  sink, f"{root}/checkpoint")
    current = sink.latest(["load_id"], [c for c in loads.LOAD_COLUMNS if c != "load_id"])
    if current is None:
        return spark.createDataFrame([], "day date, loads bigint, running bigint, total_inserted bigint, "
                                         "total_failed bigint")
    return current.groupBy(utc_date("started_at").alias("day")).agg(
        F.count_distinct("load_id").alias("loads"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.coalesce(F.sum("records_inserted"), F.lit(0)).cast("bigint").alias("total_inserted"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("total_failed"),
    )


# ----------------------------------------------------------------- change-log feed

def audit_counts_stream(audit_rows: DataFrame) -> DataFrame:
    """Streaming row counts per (UTC day, operation, fact)."""
    return audit_rows.groupBy(utc_date("event_time").alias("day"), "operation_type", "record_pk").agg(
        F.count(F.lit(1)).alias("events"))


def stream_audit_feed(spark: SparkSession, source: str, root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Changes per day and operation: audit rows and distinct facts touched."""
    sink = UpdateLog(spark, f"{root}/audit", ["day", "operation_type", "record_pk"], f"{root}/checkpoint")
    run_available(audit_counts_stream(read_stream(spark, source, "audit_log", files_per_batch)),
                  sink, f"{root}/checkpoint")
    per_fact = sink.latest(["day", "operation_type", "record_pk"], ["events"])
    if per_fact is None:
        return spark.createDataFrame([], "day date, operation_type string, events bigint, facts bigint")
    return per_fact.groupBy("day", "operation_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("facts"))


# ----------------------------------------------------------------- chunked upserts

class ChunkUpsert:
    """foreachBatch handler: validate and merge each chunk into the warehouse exactly once."""

    def __init__(self, warehouse: Warehouse, catalog: DataFrame, clock=None, checkpoint: str | None = None):
        self.warehouse = warehouse
        self.catalog = catalog
        self.checkpoint = checkpoint
        self.stream: str | None = None
        self.clock = clock or (lambda: datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"))

    def __call__(self, chunk: DataFrame, batch_id: int) -> None:
        self.stream = self.stream or stream_id(self.warehouse.spark, self.checkpoint)
        state = self.warehouse.state()
        done = state.info.get("chunks", {})
        if batch_id > done.get(self.stream, -1):
            upsert_batch(self.warehouse, chunk, self.catalog, self.clock(), state, chunks={**done, self.stream: batch_id})


def stream_upsert_batches(spark: SparkSession, source: str, warehouse: Warehouse, catalog: DataFrame,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply monthly values arriving as a stream to the fact table; return the final snapshot."""
    chunks = read_stream(spark, source, "monthly_batch", files_per_batch)
    run_available(chunks, ChunkUpsert(warehouse, catalog, checkpoint=checkpoint), checkpoint, output_mode="append")
    return warehouse.table("observation")
