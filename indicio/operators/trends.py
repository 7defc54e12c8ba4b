"""Looking ahead: forecasts of stored series, and series that move before another one.

Both reduce their input to one value per series and month first, so the windows over a series are bounded by the
calendar, whatever the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicio.operators.cleaning import clean_to_monthly
from indicio.operators.reports import HEADLINE

AHEAD = 12  # months to forecast, and facts held back to measure the error
LEAST_FACTS = 24
LONGEST_LAG = 12
LEAST_PAIRS = 12


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_changes(monthly: DataFrame) -> DataFrame:
    """series_id, month (its number) and change from the calendar month before; months without that one drop out."""
    numbered = monthly.where(F.col("value").isNotNull()).select("series_id", _month_number("period_date").alias("month"), "value")
    before = F.lag(F.struct("month", "value")).over(Window.partitionBy("series_id").orderBy("month"))
    return (numbered.withColumn("before", before).where(F.col("before.month") == F.col("month") - 1)
            .select("series_id", "month", (F.col("value") - F.col("before.value")).alias("change")))


def leading_indicators(api_points: DataFrame, target: str = HEADLINE) -> DataFrame:
    """Correlation of each series' monthly changes with those of `target` 0 to 12 months later.

    A series and lag with fewer than 12 common months give no row. The correlation is null if either side
    changes by the same amount in all of them.
    """
    is_target = F.col("series_id").eqNullSafe(F.lit(target))
    moves = monthly_changes(clean_to_monthly(api_points.where(~is_target)))
    later = monthly_changes(clean_to_monthly(api_points.where(is_target))).select("month", F.col("change").alias("target_change"))
    lagged = moves.withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_LAG))))
    pairs = lagged.withColumn("month", F.col("month") + F.col("lag_months")).join(later, "month")
    varies = (F.min("change") < F.max("change")) & (F.min("target_change") < F.max("target_change"))
    a, b = (F.col(name).cast("double") for name in ("change", "target_change"))
    # Not F.corr, which fails on a side without any variation.
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (pairs.groupBy("series_id", "lag_months")
            .agg(F.count(F.lit(1)).alias("months"), F.when(varies, correlation).alias("correlation"))
            .where(F.col("months") >= LEAST_PAIRS))


def series_forecast(observation: DataFrame, period_dim: DataFrame) -> DataFrame:
    """The next twelve months of each series with at least 24 facts, and the errors on its last twelve facts.

    A straight line and a line with a yearly pattern are fitted to each series, each taken as it is or moved to go
    through the last fact. They compete with repeating that fact: the one with the least mean absolute error on the
    last twelve facts, forecast from those before, is used. On a tie the fact is repeated. Null values are
    ignored; of several facts of a month the latest loaded counts.
    """
    facts = (observation.where(F.col("value").isNotNull()).join(period_dim.select("period_id", "period_date"), "period_id")
             .groupBy("series_id", _month_number("period_date").alias("month"))
             .agg(F.max(F.struct("loaded_at", "observation_id", "value"))["value"].cast("double").alias("value")))
    series = Window.partitionBy("series_id")
    facts = (facts.withColumn("from_end", F.row_number().over(series.orderBy(F.desc("month"))))
             .withColumn("facts", F.count(F.lit(1)).over(series)).where(F.col("facts") >= LEAST_FACTS))
    # Each fact is known to the forecast; an earlier one also to the test, which asks for the last ones.
    row = lambda test, month, known, actual: F.struct(
        F.lit(test).alias("test"), month.alias("month"), known.cast("double").alias("known"), actual.cast("double").alias("actual"))
    month, value, nothing, held = F.col("month"), F.col("value"), F.lit(None), F.col("from_end") <= AHEAD
    ahead = F.when(F.col("from_end") == 1, F.transform(
        F.sequence(F.lit(1), F.lit(AHEAD)), lambda i: row(False, month + i, nothing, nothing))).otherwise(F.array())
    rows = F.concat(F.array(row(False, month, value, nothing),
                            row(True, month, F.when(~held, value), F.when(held, value))), ahead)
    forecasts = _forecasts(facts.select("series_id", F.explode(rows).alias("row")).select("series_id", "row.*"))

    errors = [F.avg(F.abs(F.col("actual") - F.col("forecasts")[i])).over(series) for i in range(5)]
    best = F.array_min(F.array(*[F.struct(error.alias("error"), F.lit(i).alias("method")) for i, error in enumerate(errors)]))
    first_day = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return (forecasts.withColumn("naive_error", errors[0]).withColumn("best", best).where(~F.col("test"))
            .select("series_id", first_day.alias("period_date"), F.get("forecasts", F.col("best.method")).alias("forecast"),
                    F.col("best.error").alias("test_error"), "naive_error"))


def _forecasts(rows: DataFrame) -> DataFrame:
    """The rows without a `known` value, with `forecasts`: the last known value first, then the fitted ones."""
    known_month = F.when(F.col("known").isNotNull(), F.col("month"))
    fold = Window.partitionBy("series_id", "test")
    alike = Window.partitionBy("series_id", "test", F.col("month") % 12)
    rows = (rows.withColumn("line", F.avg("known").over(fold) + F.regr_slope("known", known_month).over(fold)
                            * (F.col("month") - F.avg(known_month).over(fold)))
            .withColumn("usual", F.avg("known").over(alike)).withColumn("centre", F.avg(known_month).over(alike)))
    # Least squares with a level per month of the year: the slope comes from deviations within each of them.
    apart = known_month - F.col("centre")
    slope = F.try_divide(F.sum(apart * (F.col("known") - F.col("usual"))).over(fold), F.sum(apart * apart).over(fold))
    rows = rows.withColumn("yearly", F.coalesce(F.col("usual") + slope * (F.col("month") - F.col("centre")), F.col("line")))
    last = F.max(F.when(F.col("known").isNotNull(), F.struct("month", "known", "line", "yearly"))).over(fold)
    moved = lambda fit: F.col("last.known") + F.col(fit) - F.col(f"last.{fit}")
    return rows.withColumn("last", last).where(F.col("known").isNull()).select(
        "series_id", "test", "month", "actual",
        F.array(F.col("last.known"), F.col("line"), F.col("yearly"), moved("line"), moved("yearly")).alias("forecasts"))
