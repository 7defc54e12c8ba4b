"""What is still to be requested from the remote source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicio.functions.parsing import parse_iso_date
from indicio.operators.cleaning import DEFAULT_END, DEFAULT_START
from indicio.sources.payloads import answered


def fetch_plan(payloads: DataFrame, catalog: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The date ranges within [start, end] that no successful response of a catalog series covers yet.

    A payload that gives a point covers all days it asked for. `failed_requests` counts the others that asked for a
    day of the range. Payloads without real dates, or with reversed ones, neither cover nor count. Requests are
    combined by their dates before they meet, so a series costs by days, not by how often it was asked for.
    """
    first, last = (F.to_date(F.lit(day)) for day in (start, end))
    asked = (answered(payloads).select("series_id", "has_points", parse_iso_date("start_date").alias("a"), parse_iso_date("end_date").alias("b"))
             .where((F.col("a") <= F.col("b")) & (F.col("a") <= last) & (F.col("b") >= first))
             .groupBy("series_id", "has_points", F.greatest("a", first).alias("a"), F.least("b", last).alias("b"))
             .agg(F.count(F.lit(1)).alias("requests")))
    series = catalog.select("series_id").distinct()
    # A gap ends where a covered range begins after all earlier ones; a last row per series closes the whole range.
    covered = (asked.where("has_points").join(series, "series_id", "left_semi").select("series_id", "a", "b")
               .unionByName(series.select("series_id", F.date_add(last, 1).alias("a"), F.date_add(last, 1).alias("b"))))
    earlier = Window.partitionBy("series_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (covered.withColumn("start_date", F.coalesce(F.date_add(F.max("b").over(earlier), 1), first))
            .where(F.col("start_date") < F.col("a")).select("series_id", "start_date", F.date_sub("a", 1).alias("end_date")))
    failed = asked.where(~F.col("has_points")).select(F.col("series_id").alias("failed_id"), "a", "b", "requests")
    meets = (F.col("series_id") == F.col("failed_id")) & (F.col("a") <= F.col("end_date")) & (F.col("b") >= F.col("start_date"))
    days = (F.datediff("end_date", "start_date") + 1).cast("bigint")
    return (gaps.join(failed, meets, "left").groupBy("series_id", "start_date", "end_date")
            .agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("failed_requests"))
            .select("series_id", "start_date", "end_date", days.alias("days"), "failed_requests"))
