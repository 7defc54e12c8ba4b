"""The six warehouse reports and the helpers behind them.

Each report filters ``observation`` on a constant series id (pushed into the
Parquet scan), joins the period dimension and projects rounded columns.
Rounding is half away from zero; labels are decided on unrounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADLINE = "SP1"
CORE = "SP74665"
UDI = "SP68257"
TBILL = "SF43936"
USD = "SF43718"

# The report names, in publishing order.
REPORT_NAMES = (
    "inflation_thermometer",
    "purchasing_power",
    "savings_advice",
    "currency_strength",
    "seasonal_profile",
    "inflation_origin",
)


def _dec(c: Column, scale: int) -> Column:
    """Round half away from zero to `scale` places as decimal(18, scale); null if it does not fit."""
    return F.round(c, scale).try_cast(f"decimal(18,{scale})")


def series_slice(observation: DataFrame, period_dim: DataFrame, series_id: str = HEADLINE) -> DataFrame:
    """One series' facts with calendar attributes; facts of unknown periods drop out."""
    facts = observation.where(F.col("series_id") == F.lit(series_id)).select("observation_id", "period_id", "value")
    periods = period_dim.select("period_id", F.col("label").alias("period"), "year", "month", "period_date")
    return facts.join(periods, "period_id").select(
        "observation_id", "period", "year", "month", "period_date", "value")


def series_pair(observation: DataFrame, period_dim: DataFrame, series_a: str = HEADLINE,
                series_b: str = CORE) -> DataFrame:
    """Two series aligned by period; a month missing from either gives no row."""
    a = observation.where(F.col("series_id") == F.lit(series_a)).select("period_id", F.col("value").alias("value_a"))
    b = observation.where(F.col("series_id") == F.lit(series_b)).select("period_id", F.col("value").alias("value_b"))
    periods = period_dim.select("period_id", F.col("label").alias("period"), "year", "period_date")
    return a.join(b, "period_id").join(periods, "period_id").select(
        "period", "year", "period_date", "value_a", "value_b")


def _known(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def inflation_thermometer(observation: DataFrame, period_dim: DataFrame, series_id: str = HEADLINE) -> DataFrame:
    """Headline index, growth since the 2018 base (index - 100) and an alert label."""
    facts = _known(series_slice(observation, period_dim, series_id), "value")
    growth = F.col("value") - F.lit(100)
    status = (
        F.when(growth <= 15, F.lit("Under Control"))
        .when(growth <= 30, F.lit("Moderate Alert"))
        .otherwise(F.lit("Red Alert: High Prices"))
    )
    return facts.orderBy("period_date").select(
        "period", "year",
        _dec(F.col("value"), 2).alias("cpi_index"),
        _dec(growth, 2).alias("accumulated_inflation_since_2018_pct"),
        status.alias("price_status"),
    )


def purchasing_power(observation: DataFrame, period_dim: DataFrame, series_id: str = UDI) -> DataFrame:
    """Inflation-indexed unit value and what a ten-peso coin buys in those units."""
    facts = _known(series_slice(observation, period_dim, series_id), "value")
    return facts.orderBy("period_date").select(
        "period", "year",
        _dec(F.col("value"), 6).alias("udi_value"),
        _dec(F.try_divide(F.lit(10), F.col("value")), 4).alias("purchasing_power_10_pesos_coin"),
    )


def savings_advice(observation: DataFrame, period_dim: DataFrame, rate_series: str = TBILL,
                   index_series: str = HEADLINE, threshold: float = 5.0) -> DataFrame:
    """Treasury bill rate beside the price index, with advice on whether saving pays."""
    pair = _known(series_pair(observation, period_dim, rate_series, index_series), "value_a", "value_b")
    advice = F.when(F.col("value_a") > F.lit(threshold), F.lit("Good time to invest")).otherwise(
        F.lit("The bank pays very little, look for other options"))
    return pair.orderBy("period_date").select(
        "period", "year",
        _dec(F.col("value_a"), 4).alias("cetes_rate_28d_pct"),
        _dec(F.col("value_b"), 2).alias("cpi_index"),
        advice.alias("advice"),
    )


def currency_strength(observation: DataFrame, period_dim: DataFrame, series_id: str = USD) -> DataFrame:
    """Pesos per US dollar and the US cents one peso buys (inverse of the monthly mean)."""
    facts = _known(series_slice(observation, period_dim, series_id), "value")
    return facts.orderBy("period_date").select(
        "period", "year",
        _dec(F.col("value"), 4).alias("pesos_per_dollar"),
        _dec(F.try_divide(F.lit(100), F.col("value")), 2).alias("us_cents_per_one_peso"),
    )


def seasonal_profile(observation: DataFrame, period_dim: DataFrame, series_id: str = HEADLINE) -> DataFrame:
    """Average index per month of the year across years, most expensive month first."""
    facts = _known(series_slice(observation, period_dim, series_id), "value")
    by_month = facts.groupBy(F.col("month").alias("month_number")).agg(
        _dec(F.avg("value"), 4).alias("historical_cpi_average"),
        F.count(F.lit(1)).alias("years_averaged"),
    )
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM")
    return by_month.orderBy(F.desc("historical_cpi_average"), F.asc("month_number")).select(
        F.col("month_number").cast("int"), name.alias("month_name"), "historical_cpi_average",
        F.col("years_averaged").cast("bigint"))


def inflation_origin(observation: DataFrame, period_dim: DataFrame, headline: str = HEADLINE,
                     core: str = CORE) -> DataFrame:
    """Headline against core index per month, telling volatile from structural inflation."""
    pair = _known(series_pair(observation, period_dim, headline, core), "value_a", "value_b")
    h, c = F.col("value_a"), F.col("value_b")
    origin = (
        F.when(h > c, F.lit("Driven by gasoline or fresh foods"))
        .when(c > h, F.lit("Generalized structural inflation"))
        .otherwise(F.lit("Balance between both components"))
    )
    return pair.orderBy("period_date").select(
        "period", "year",
        _dec(h, 2).alias("headline_cpi"),
        _dec(c, 2).alias("core_cpi"),
        _dec(h - c, 2).alias("difference_headline_minus_core"),
        origin.alias("inflation_origin"),
    )


def real_interest_rate(observation: DataFrame, period_dim: DataFrame, rate_id: str = "SF43936",
                       index_id: str = HEADLINE) -> DataFrame:
    """Treasury bill rate minus the year-over-year change of prices, per month.

    A month without the rate, its index or the index a year before gives no row; the inflation columns
    are null when that earlier index is 0.
    """
    rate = _known(series_slice(observation, period_dim, rate_id), "value").select("period", "year", "period_date", F.col("value").alias("r"))
    index = _known(series_slice(observation, period_dim, index_id), "value")
    now = index.select("period_date", F.col("value").alias("c"))
    before = index.select(F.add_months("period_date", 12).alias("period_date"), F.col("value").alias("b"))
    inflation = F.try_divide(F.lit(100) * (F.col("c") - F.col("b")), F.col("b"))
    wide = lambda c: F.round(c, 2).try_cast("decimal(28,2)")
    return rate.join(now, "period_date").join(before, "period_date").orderBy("period_date").select(
        "period", "year", _dec(F.col("r"), 4).alias("cetes_rate_28d_pct"), wide(inflation).alias("yearly_inflation_pct"),
        wide(F.col("r") - inflation).alias("real_rate_pct"), (F.col("r") > inflation).alias("saving_beats_prices"))


def inflation_rate(observation: DataFrame, period_dim: DataFrame, series_id: str = HEADLINE) -> DataFrame:
    """Year-over-year change of a price index: each month against the same month a year before.

    Months are matched by date (twelve months back), so a missing month gives
    no row rather than a comparison with the wrong month. Percent change is
    (v / v_year_ago - 1) * 100 rounded to two places; null when the earlier
    index is 0.
    """
    facts = _known(series_slice(observation, period_dim, series_id), "value")
    now = facts.select("period", "year", "period_date", F.col("value").alias("v"))
    before = facts.select(F.add_months("period_date", 12).alias("period_date"), F.col("value").alias("v_prev"))
    change = (F.try_divide(F.col("v"), F.col("v_prev")) - F.lit(1)) * F.lit(100)
    return now.join(before, "period_date").orderBy("period_date").select(
        "period", "year",
        _dec(F.col("v"), 2).alias("cpi_index"),
        _dec(F.col("v_prev"), 2).alias("cpi_index_year_ago"),
        _dec(change, 2).alias("annual_inflation_pct"),
    )


REPORTS = {
    "inflation_thermometer": inflation_thermometer,
    "purchasing_power": purchasing_power,
    "savings_advice": savings_advice,
    "currency_strength": currency_strength,
    "seasonal_profile": seasonal_profile,
    "inflation_origin": inflation_origin,
}


def all_reports(observation: DataFrame, period_dim: DataFrame) -> dict[str, DataFrame]:
    """Every report with default parameters, by name."""
    return {name: REPORTS[name](observation, period_dim) for name in REPORT_NAMES}


def register_report_views(spark: SparkSession, observation: DataFrame, period_dim: DataFrame) -> list[str]:
    """Register each report as a temporary view under its name; return the names."""
    for name, df in all_reports(observation, period_dim).items():
        df.createOrReplaceTempView(name)
    return list(REPORT_NAMES)


def report_views(spark: SparkSession, observation: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Register the report views and count the rows each name returns."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name in register_report_views(spark, observation, period_dim)
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def display_order(report: str, columns: list[str]) -> list[Column]:
    """Sort keys of a report for display; remaining columns break ties ascending."""
    if report == "seasonal_profile":
        head = [F.col("historical_cpi_average").desc(), F.col("month_number").asc()]
        used = {"historical_cpi_average", "month_number"}
    else:
        head = [F.col("period").asc()]
        used = {"period"}
    return head + [F.col(c).asc() for c in columns if c not in used]


def report_preview(report_df: DataFrame, report: str = "inflation_thermometer", n: int = 15) -> DataFrame:
    """First `n` rows of a report in display order, without ``year``, with position and remaining.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps n
    rows); only the n winners are numbered.
    """
    order = display_order(report, report_df.columns)
    shown = [c for c in report_df.columns if c != "year"]
    total = report_df.agg(F.count(F.lit(1))).scalar()
    top = report_df.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", *shown,
                         F.greatest(total - F.lit(n), F.lit(0)).cast("bigint").alias("remaining")) \
        .orderBy("position")


def annual_summary(observation: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Facts, average, lowest and highest value per series and year, and the average's change in percent.

    The change is from the calendar year before: null if the series has no row for it or its average is 0.
    Null values are ignored; a pair stored twice counts twice.
    """
    yearly = (_known(observation, "value").join(period_dim.select("period_id", "year"), "period_id")
              .groupBy("series_id", "year").agg(
                  F.count(F.lit(1)).alias("facts"),
                  _dec(F.sum("value") / F.count(F.lit(1)), 6).alias("average"),
                  F.min("value").alias("lowest"), F.max("value").alias("highest")))
    before = F.lag(F.struct("year", "average")).over(Window.partitionBy("series_id").orderBy("year"))
    previous = F.when(before["year"] == F.col("year") - 1, F.nullif(before["average"], F.lit(0)))
    change = F.round(100 * (F.col("average") / previous - 1), 2).try_cast("decimal(28,2)")
    return yearly.withColumn("change_pct", change).select("series_id", "year", "facts", "average", "lowest", "highest", "change_pct")
