"""Reading history back: the change log as typed records, facts as of a past
time, and value revisions between re-fetches of the same point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicio.operators.cleaning import coerce_values, drop_bad_dates, keep_last

_NUMBER = r"(-?\d+(?:\.\d+)?)"


def _field(text: Column, pattern: str) -> Column:
    """First group of `pattern` in `text`, or null when it does not match."""
    found = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern), found)


def audit_trail(audit_log: DataFrame) -> DataFrame:
    """Typed change records: operation, series, period, old and new value, parsed from descriptions."""
    d = F.col("description")
    op = F.col("operation_type")
    value = _field(d, r"value=" + _NUMBER).try_cast("decimal(18,6)")
    old = _field(d, r"old=" + _NUMBER).try_cast("decimal(18,6)")
    new = _field(d, r"new=" + _NUMBER).try_cast("decimal(18,6)")
    return audit_log.select(
        "audit_id",
        F.col("record_pk").try_cast("bigint").alias("observation_id"),
        "operation_type",
        "event_time",
        _field(d, r"series=([^,]*)").alias("series_id"),
        _field(d, r"period=(-?\d+)").try_cast("int").alias("period_id"),
        F.when(op == "UPDATE", old).when(op == "DELETE", value).cast("decimal(18,6)").alias("old_value"),
        F.when(op == "UPDATE", new).when(op == "INSERT", value).cast("decimal(18,6)").alias("new_value"),
    )


def facts_as_of(audit_log: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each fact's value as of `as_of` from its latest change record (deleted facts drop out).

    Without `as_of` the latest event time in the log is used, which rebuilds
    the facts the log knows of today.
    """
    records = audit_trail(audit_log)
    cutoff = F.to_timestamp(F.lit(as_of)) if as_of else audit_log.agg(F.max("event_time")).scalar()
    latest = F.max_by(
        F.struct("operation_type", "series_id", "period_id", "new_value"),
        F.struct("event_time", "audit_id"),
    )
    return (
        records.where(F.col("event_time") <= cutoff)
        .where(F.col("observation_id").isNotNull())
        .groupBy("observation_id").agg(latest.alias("_last"))
        .where(F.col("_last.operation_type") != "DELETE")
        .select("observation_id", "_last.series_id", "_last.period_id",
                F.col("_last.new_value").alias("value"))
    )


def unlogged_changes(observation: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Facts whose stored state the latest record of the change log does not explain.

    `problem` is not_logged (stored, never logged), deleted (stored, last logged as deleted), absent (not stored,
    last logged otherwise) or value (stored with another value than last logged). A record without a
    readable value explains any.
    """
    records = audit_trail(audit_log.where(F.col("table_name") == "observation")).where(F.col("observation_id").isNotNull())
    latest = F.max_by(F.struct("operation_type", "new_value"), F.struct("event_time", "audit_id"))
    logged = records.groupBy("observation_id").agg(latest.alias("_last"))
    stored = observation.select("observation_id", F.col("value").alias("stored_value"), F.lit(True).alias("_stored"))
    deleted = F.col("_last.operation_type") == "DELETE"
    problem = (
        F.when(F.col("_last").isNull(), F.lit("not_logged"))
        .when(F.col("_stored").isNull(), F.when(~deleted, F.lit("absent")))
        .when(deleted, F.lit("deleted"))
        .when(F.col("_last.new_value").isNotNull() & ~F.col("stored_value").eqNullSafe(F.col("_last.new_value")), F.lit("value"))
    )
    return (stored.join(logged, "observation_id", "full_outer").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("observation_id", "problem", "stored_value",
                    F.when(F.col("problem").isin("absent", "value"), F.col("_last.new_value")).alias("logged_value")))


def value_revisions(api_points: DataFrame) -> DataFrame:
    """Series dates whose value changed between re-fetches, with first and last values received.

    Two grouped aggregates, both combined on the map side: first per
    (series, date, value) - its receipts and its first and last arrival -
    then per (series, date). Distinct values are the non-null groups of the
    first step, so no distinct-count expansion is needed and a hot date is
    still reduced before each shuffle.
    """
    parsed = coerce_values(drop_bad_dates(api_points))
    per_value = parsed.groupBy("series_id", "obs_date", "value").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("seq").alias("_first_seq"),
        F.max("seq").alias("_last_seq"),
    )
    known = F.col("value").isNotNull()
    return (
        per_value.groupBy("series_id", "obs_date").agg(
            F.count_if(known).alias("versions"),
            F.sum("_rows").alias("receipts"),
            F.min_by("value", F.when(known, F.col("_first_seq"))).alias("first_value"),
            F.max_by("value", F.when(known, F.col("_last_seq"))).alias("last_value"),
        )
        .where(F.col("versions") >= 2)
    )


def suspect_points(api_points: DataFrame, neighbours: int = 5, factor: int = 5) -> DataFrame:
    """Last received values more than `factor` times above or below the median of the points around them.

    The points around are up to `neighbours` before and after in the series, by date; with fewer than four a value
    isn't judged. Missing values are neither judged nor counted.
    """
    received = drop_bad_dates(api_points.where(F.col("seq").isNotNull())).withColumn("received", F.struct("seq", "raw_value"))
    last = keep_last(received, ["series_id", "obs_date"], "received", []).select("series_id", "obs_date", "received.*")
    # Values are read after the move to their series, so that both shuffles carry the shorter text only.
    last = coerce_values(last.repartition("series_id")).where(F.col("value").isNotNull())
    by_date = Window.partitionBy("series_id").orderBy("obs_date")
    around = F.sort_array(F.concat(F.collect_list("value").over(by_date.rowsBetween(-neighbours, -1)),
                                   F.collect_list("value").over(by_date.rowsBetween(1, neighbours))))
    n = F.size("_around")
    middle = lambda place: F.get("_around", place.cast("int"))
    twice = middle(F.floor((n - 1) / 2)) + middle(F.floor(n / 2))  # exact, unlike the median itself
    size = F.abs("value")
    return (last.withColumn("_around", around).where(n >= 4).withColumn("_twice", twice)
            .where((2 * size > factor * F.abs("_twice")) | (2 * factor * size < F.abs("_twice")))
            .select("seq", "series_id", "obs_date", "raw_value", "value", F.round(F.col("_twice") / 2, 10).cast("decimal(28,10)").alias("usual_value")))
