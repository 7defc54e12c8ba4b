"""Dimension upkeep: series attributes, calendar attributes and seeding.

Seeding only ever adds rows: a catalog series or a month already present is
left exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicio.operators.keys import count_rows, max_id

# Unit and frequency labels by exact category text; any other category
# (other case or extra spaces included) gets the fallback pair.
CATEGORY_LABELS = {
    "Inflation": ("Index 2018=100", "Monthly"),
    "Rates": ("Percentage", "Daily"),
    "ExchangeRates": ("Pesos per Unit", "Daily"),
    "Indicators": ("Various", "Daily"),
}
OTHER_LABELS = ("Various", "Monthly")


def _label(category, position: int) -> F.Column:
    expr = None
    for cat, labels in CATEGORY_LABELS.items():
        cond = category == F.lit(cat)
        expr = F.when(cond, F.lit(labels[position])) if expr is None else expr.when(cond, F.lit(labels[position]))
    return expr.otherwise(F.lit(OTHER_LABELS[position]))


def series_attributes(catalog: DataFrame) -> DataFrame:
    """Each catalog series with unit and frequency derived from its category."""
    cat = F.col("category")
    return catalog.select("series_id", "name", "category",
                          _label(cat, 0).alias("unit"), _label(cat, 1).alias("frequency"))


def distinct_months(monthly: DataFrame) -> DataFrame:
    """Distinct first-of-month dates present for any series."""
    return monthly.select("period_date").distinct()


def period_attributes(months: DataFrame) -> DataFrame:
    """Year, month, quarter and YYYY-MM label of each month."""
    d = F.col("period_date")
    return months.select(
        d.alias("period_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "yyyy-MM").alias("label"),
    )


def missing_months(months: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Months of the batch whose date is not yet in the period dimension."""
    return months.select("period_date").join(period_dim.select("period_date"), "period_date", "left_anti")


def new_periods(months: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Rows to add to the period dimension, ids continuing from the largest in date order.

    The missing months are bounded by the calendar (twelve a year), so the
    ordering window is small whatever the data volume.
    """
    missing = missing_months(months, period_dim)
    base = max_id(period_dim, "period_id")
    ordered = Window.orderBy("period_date")
    return (
        period_attributes(missing)
        .withColumn("period_id", (base + F.row_number().over(ordered)).cast("int"))
        .select("period_id", "period_date", "year", "month", "quarter", "label")
    )


def seed_periods(months: DataFrame, period_dim: DataFrame) -> DataFrame:
    """The period dimension plus every absent month of the batch."""
    return period_dim.unionByName(new_periods(months, period_dim))


def new_series(catalog: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Catalog series whose id is not in the series dimension, with derived labels."""
    missing = catalog.join(series_dim.select("series_id"), "series_id", "left_anti")
    return series_attributes(missing).select("series_id", "name", "unit", "frequency", "category")


def seed_series(catalog: DataFrame, series_dim: DataFrame) -> DataFrame:
    """The series dimension plus every catalog series it lacks; existing rows untouched."""
    return series_dim.unionByName(new_series(catalog, series_dim))


def seeding_stats(catalog: DataFrame, series_dim: DataFrame, months: DataFrame,
                  period_dim: DataFrame) -> DataFrame:
    """New and existing rows per dimension, and the distinct months of the batch.

    One aggregate per dimension: the batch months are computed once and
    flagged by a left join against the stored periods.
    """
    stored_series = series_dim.select("series_id").distinct().withColumn("_stored", F.lit(True))
    series_row = catalog.select("series_id").join(stored_series, "series_id", "left").agg(
        F.count_if(F.col("_stored").isNull()).alias("new_rows"), F.count(F.lit(1)).alias("_total"),
    ).select(
        F.lit("series").alias("dimension"),
        F.col("new_rows").cast("bigint"),
        (F.col("_total") - F.col("new_rows")).cast("bigint").alias("existing_rows"),
        F.lit(None).cast("bigint").alias("batch_months"),
    )
    stored_months = period_dim.select("period_date").distinct().withColumn("_stored", F.lit(True))
    period_row = distinct_months(months).join(stored_months, "period_date", "left").agg(
        F.count_if(F.col("_stored").isNull()).alias("new_rows"), F.count(F.lit(1)).alias("batch_months"),
    ).select(
        F.lit("period").alias("dimension"),
        F.col("new_rows").cast("bigint"),
        count_rows(period_dim).cast("bigint").alias("existing_rows"),
        F.col("batch_months").cast("bigint"),
    )
    return series_row.unionByName(period_row)


def resolve_periods(monthly: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Attach the period_id of each row's month (null when the month is unknown)."""
    periods = period_dim.select(F.col("period_date").alias("_pd"), "period_id")
    joined = monthly.join(periods, F.trunc(monthly["period_date"], "month") == F.col("_pd"), "left")
    return joined.drop("_pd").withColumn("matched", F.col("period_id").isNotNull())
