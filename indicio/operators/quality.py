"""Constraint checks the Parquet warehouse cannot enforce on write.

Every rule is a grouped count or an anti join; each table is scanned once
for its not-null and length rules by exploding the violations of a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that may be null.
NULLABLE = {"description", "error_message", "finished_at"}
# Maximum text length per column name.
LENGTH_LIMITS = {
    "series_id": 20, "label": 10, "name": 200, "unit": 50, "frequency": 20, "category": 50,
    "status": 20, "operation_type": 10, "record_pk": 50, "description": 255, "user_name": 50,
    "table_name": 50,
}
PRIMARY_KEYS = {"period_dim": "period_id", "series_dim": "series_id", "observation": "observation_id",
                "audit_log": "audit_id"}


def _violations(table: str, rule: str, keys: DataFrame) -> DataFrame:
    return keys.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                       F.col("row_key").cast("string").alias("row_key"))


def _repeated(table: str, rule: str, df: DataFrame, key: Column) -> DataFrame:
    counted = df.select(key.alias("row_key")).where(F.col("row_key").isNotNull()) \
        .groupBy("row_key").count().where(F.col("count") > 1)
    return _violations(table, rule, counted)


def _row_rules(table: str, df: DataFrame) -> DataFrame:
    """not_null and length violations of every row, one output row per row and column."""
    first = df.columns[0]
    checks = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name not in NULLABLE:
            checks.append(F.when(c.isNull(), F.lit(f"not_null:{field.name}")))
        if field.name in LENGTH_LIMITS and field.dataType.simpleString() == "string":
            checks.append(F.when(F.length(c) > LENGTH_LIMITS[field.name], F.lit(f"length:{field.name}")))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(F.col(first).cast("string").alias("row_key"), F.explode(broken).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_key")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation: table_name, rule, row_key.

    `tables` maps period_dim, series_dim, observation, audit_log and
    load_audit to their DataFrames.
    """
    obs, period, series = tables["observation"], tables["period_dim"], tables["series_dim"]
    parts = [_repeated(t, "primary_key", tables[t], F.col(k)) for t, k in PRIMARY_KEYS.items()]
    parts.append(_repeated("observation", "unique", obs,
                           F.when(F.col("period_id").isNotNull() & F.col("series_id").isNotNull(),
                                  F.concat_ws(",", F.col("period_id").cast("string"), F.col("series_id")))))
    parts.append(_repeated("period_dim", "unique", period, F.date_format("period_date", "yyyy-MM-dd")))
    parts.append(_repeated("period_dim", "unique", period, F.col("label")))
    known_p = period.select("period_id").distinct().withColumn("_p", F.lit(True))
    known_s = series.select("series_id").distinct().withColumn("_s", F.lit(True))
    orphans = (
        obs.select("observation_id", "period_id", "series_id")
        .join(known_p, "period_id", "left").join(known_s, "series_id", "left")
        .where(F.col("_p").isNull() | F.col("_s").isNull())
        .select(F.col("observation_id").alias("row_key"))
    )
    parts.append(_violations("observation", "foreign_key", orphans))
    parts.extend(_row_rules(name, tables[name])
                 for name in ("period_dim", "series_dim", "observation", "audit_log", "load_audit"))
    return reduce(DataFrame.unionByName, parts).distinct()
