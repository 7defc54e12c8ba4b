"""Per-series summaries: extraction figures, coverage and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicio.operators.cleaning import DEFAULT_END, DEFAULT_START, clean_to_monthly
from indicio.operators.loads import current_load_status
from indicio.sources.payloads import ingest_payloads


def extract_long(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Points of catalog series (exact id match) with the series' name and category."""
    points = ingest_payloads(payloads)
    names = catalog.select("series_id", "name", "category", "ord")
    return points.join(names, "series_id").select(
        "payload_id", "position", "series_id", "name", "category", "raw_date", "raw_value", "fetched_at", "ord")


def extraction_summary(points: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per series of an extract (see `extract_long`): count, first and last point by arrival, as raw text."""
    arrival = F.struct("fetched_at", "payload_id", "position")
    point = F.struct("raw_date", "raw_value")
    summary = points.groupBy("series_id", "name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(point, arrival).alias("_first"),
        F.max_by(point, arrival).alias("_last"),
    )
    return summary.select(
        "series_id", "name", "records",
        F.col("_first.raw_date").alias("first_date"), F.col("_first.raw_value").alias("first_value"),
        F.col("_last.raw_date").alias("last_date"), F.col("_last.raw_value").alias("last_value"),
        F.date_format(F.to_date(F.lit(start)), "yyyy-MM-dd").alias("range_start"),
        F.date_format(F.to_date(F.lit(end)), "yyyy-MM-dd").alias("range_end"),
    )


def series_coverage(monthly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Months per catalog series and the number of series with data; fails when none has any."""
    months = monthly.groupBy("series_id").agg(F.count(F.lit(1)).alias("months"))
    per_series = catalog.select("series_id").join(months, "series_id", "left").select(
        "series_id", F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"))
    with_data = catalog.select("series_id").join(months, "series_id", "left_semi") \
        .agg(F.count(F.lit(1))).scalar()
    guarded = F.when(with_data == 0, F.raise_error(F.lit("no catalog series has any monthly data"))) \
        .otherwise(with_data).cast("bigint")
    # As a row filter the check holds even when only the rows are counted.
    return per_series.where(guarded.isNotNull()).select(
        "series_id", "months", (F.col("months") > 0).alias("has_data"), guarded.alias("series_with_data"))


def series_freshness(series_dim: DataFrame, observation: DataFrame, period_dim: DataFrame,
                     load_audit: DataFrame) -> DataFrame:
    """Per stored series: usable facts, latest month and load time, and latest load outcome."""
    facts = (
        observation.where(F.col("value").isNotNull())
        .join(period_dim.select("period_id", "period_date"), "period_id")
        .groupBy("series_id").agg(
            F.count(F.lit(1)).alias("facts"),
            F.max("period_date").alias("last_period_date"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    loads = current_load_status(load_audit).groupBy("series_id").agg(
        F.max_by("status", F.struct("started_at", "load_id")).alias("last_load_status"))
    return (
        series_dim.select("series_id")
        .join(facts, "series_id", "left")
        .join(loads, "series_id", "left")
        .select("series_id", F.coalesce(F.col("facts"), F.lit(0)).cast("bigint").alias("facts"),
                "last_period_date", "last_loaded_at", "last_load_status")
    )


def series_gaps(observation: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Months without a usable fact inside each series' first-to-last month span.

    The expected months of a series are generated from its own span (at most
    twelve a year), so the work per series is bounded by the calendar.
    """
    facts = (
        observation.where(F.col("value").isNotNull())
        .join(period_dim.select("period_id", "period_date"), "period_id")
        .select("series_id", "period_date")
    )
    spans = facts.groupBy("series_id").agg(F.min("period_date").alias("_first"), F.max("period_date").alias("_last"))
    expected = spans.select(
        "series_id",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("period_date"),
    )
    return expected.join(facts, ["series_id", "period_date"], "left_anti")


def warehouse_drift(api_points: DataFrame, observation: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Stored facts that disagree with the monthly values recomputed from the received points.

    `problem` is missing (a value without a fact), no_source (a fact without a recomputed row) or different.
    Facts of unknown periods drop out; a pair stored twice is compared copy by copy.
    """
    source = clean_to_monthly(api_points).select(
        "series_id", "period_date", F.col("value").alias("source_value"), F.lit(True).alias("_received"))
    stored = observation.join(period_dim.select("period_id", "period_date"), "period_id").select(
        "series_id", "period_date", "observation_id", F.col("value").alias("stored_value"))
    problem = (
        F.when(F.col("observation_id").isNull(), F.when(F.col("source_value").isNotNull(), F.lit("missing")))
        .when(F.col("_received").isNull(), F.lit("no_source"))
        .when(~F.col("stored_value").eqNullSafe(F.col("source_value")), F.lit("different"))
    )
    return (stored.join(source, ["series_id", "period_date"], "full_outer").withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select("series_id", "period_date", "problem", "observation_id", "stored_value", "source_value"))
