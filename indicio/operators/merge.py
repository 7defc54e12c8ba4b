"""Validating, upserting and auditing monthly facts.

The fact table is keyed by (period_id, series_id). A batch is validated,
merged with one full outer join on that key (one shuffle of each side) and
turned into a change set from which the new snapshot and the change-log
rows are both projected, so facts and audit always agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicio.functions.parsing import quantize, six_decimals
from indicio.operators.dimensions import resolve_periods
from indicio.operators.keys import max_id, number_rows

NULL_VALUE = "Observation value cannot be NULL"
UNKNOWN_PERIOD = "The specified period does not exist"
UNKNOWN_SERIES = "The specified series does not exist"
DUPLICATE = "duplicate"

OBSERVATION_COLUMNS = ["observation_id", "period_id", "series_id", "value", "loaded_at"]
AUDIT_COLUMNS = ["audit_id", "table_name", "operation_type", "record_pk", "description", "user_name", "event_time"]


def quantize_values(batch: DataFrame) -> DataFrame:
    """Round incoming values half away from zero to decimal(18,6); overflow and null give null."""
    return batch.select("series_id", "period_date", quantize("value").alias("value"))


def validate_observations(batch: DataFrame, period_dim: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Each batch row with its period_id and the reason of the first guard it fails (or null)."""
    resolved = resolve_periods(quantize_values(batch), period_dim)
    known = series_dim.select("series_id").distinct().withColumn("_known", F.lit(True))
    checked = resolved.join(known, "series_id", "left")
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("period_id").isNull(), F.lit(UNKNOWN_PERIOD))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_SERIES))
    )
    return checked.select("series_id", "period_date", "period_id", "value", reason.alias("reject_reason"))


def id_base(observation: DataFrame, audit_log: DataFrame) -> Column:
    """Largest fact id ever used: stored ids and ids named in the change log (deleted ones too)."""
    stored = observation.select(F.col("observation_id").alias("id"))
    logged = audit_log.select(F.col("record_pk").try_cast("bigint").alias("id"))
    return max_id(stored.unionByName(logged), "id")


def _catalog_order(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog ``ord`` (null for series outside the catalog)."""
    return df.join(catalog.select("series_id", F.col("ord").alias("_ord")), "series_id", "left")


def _series_order() -> list[Column]:
    return [F.col("_ord").asc_nulls_last(), F.col("series_id").asc()]


def merge_batch(validated: DataFrame, observation: DataFrame) -> DataFrame:
    """Full outer join of accepted rows with the stored facts on (period_id, series_id).

    Batch copies of one pair are identical by contract; min/max (not an
    arbitrary pick) keep the result the same when a task is retried.
    Returns one row per stored fact and per new pair with: observation_id
    (null when new), period_id, series_id, period_date (batch rows only),
    old_value, new_value, old_loaded_at and ``in_batch``. A pair stored twice
    matches on every copy.
    """
    accepted = (
        validated.where(F.col("reject_reason").isNull())
        .groupBy("period_id", "series_id")
        .agg(F.min("period_date").alias("period_date"), F.max("value").alias("new_value"))
        .withColumn("in_batch", F.lit(True))
    )
    stored = observation.select(
        "observation_id", "period_id", "series_id",
        F.col("value").alias("old_value"), F.col("loaded_at").alias("old_loaded_at"),
    )
    merged = stored.join(accepted, ["period_id", "series_id"], "full_outer")
    return merged.withColumn("in_batch", F.coalesce(F.col("in_batch"), F.lit(False)))


def change_set(merged: DataFrame, catalog: DataFrame, id_floor: Column) -> DataFrame:
    """Classify merged rows and give new pairs their ids.

    ``operation`` is INSERT (new pair), UPDATE (stored value differs at six
    decimals), UNCHANGED (matched with an equal value, or with a null stored
    value, which the value comparison of the change log cannot tell apart)
    or KEEP (not in the batch). UNCHANGED facts still take the new value and
    load time; only UPDATE is logged.
    New ids follow `id_floor` in catalog order (series outside it last, by
    id), then month.
    """
    operation = (
        F.when(F.col("observation_id").isNull(), F.lit("INSERT"))
        .when(~F.col("in_batch"), F.lit("KEEP"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("UPDATE"))
        .otherwise(F.lit("UNCHANGED"))
    )
    classified = merged.withColumn("operation", operation)
    existing = classified.where(F.col("operation") != "INSERT")
    inserts = _catalog_order(classified.where(F.col("operation") == "INSERT").drop("observation_id"), catalog)
    numbered = number_rows(inserts, "observation_id", id_floor, ["series_id"], _series_order(),
                           [F.col("period_date").asc()], ("_ord",)).drop("_ord")
    return existing.unionByName(numbered)


def snapshot_from_changes(changes: DataFrame, run_ts: Column) -> DataFrame:
    """The new fact table: batch rows take the new value and load time, others stay as stored."""
    touched = F.col("operation") != "KEEP"
    return changes.select(
        "observation_id",
        "period_id",
        "series_id",
        F.when(touched, F.col("new_value")).otherwise(F.col("old_value")).cast("decimal(18,6)").alias("value"),
        F.when(touched, run_ts).otherwise(F.col("old_loaded_at")).cast("timestamp").alias("loaded_at"),
    )


def change_audit(changes: DataFrame, catalog: DataFrame, audit_log: DataFrame, run_ts: Column,
                 audit_floor: Column | None = None) -> DataFrame:
    """INSERT and UPDATE change-log rows of a change set, ids above every stored audit_id.

    `audit_floor`, when known (a recorded high-water mark), saves scanning the log for it.
    """
    floor = audit_floor if audit_floor is not None else max_id(audit_log, "audit_id")
    logged = changes.where(F.col("operation").isin("INSERT", "UPDATE")).withColumn(
        "operation_type", F.col("operation"))
    s, p = F.col("series_id"), F.col("period_id").cast("string")
    description = F.when(
        F.col("operation") == "INSERT",
        F.concat(F.lit("New observation. series="), s, F.lit(", period="), p,
                 F.lit(", value="), six_decimals("new_value")),
    ).otherwise(
        F.concat(F.lit("Value updated. series="), s, F.lit(", period="), p,
                 F.lit(", old="), six_decimals("old_value"), F.lit(", new="), six_decimals("new_value")),
    )
    rows = _catalog_order(logged, catalog).withColumn("description", description)
    numbered = number_rows(rows, "audit_id", floor, ["series_id"], _series_order(),
                           [F.col("period_id").asc(), F.col("observation_id").asc()], ("_ord",))
    return numbered.select(
        "audit_id",
        F.lit("observation").alias("table_name"),
        "operation_type",
        F.col("observation_id").cast("string").alias("record_pk"),
        "description",
        F.lit("system").alias("user_name"),
        run_ts.cast("timestamp").alias("event_time"),
    )


def upsert_plan(batch: DataFrame, period_dim: DataFrame, series_dim: DataFrame, catalog: DataFrame,
                observation: DataFrame, audit_log: DataFrame,
                materialize: Callable[[DataFrame], DataFrame] | None = None,
                id_floor: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(validated rows, change set) for a monthly batch against the stored facts.

    The change set reads the merged rows three times (kept facts, new facts
    and their per-series counts); `materialize` (a checkpoint or a written
    table) makes the join run once.
    """
    validated = validate_observations(batch, period_dim, series_dim)
    merged = merge_batch(validated, observation)
    if materialize is not None:
        merged = materialize(merged)
    floor = id_floor if id_floor is not None else id_base(observation, audit_log)
    changes = change_set(merged, catalog, floor)
    return validated, changes


def assign_keys(changes: DataFrame) -> DataFrame:
    """The new facts of a change set with their ids."""
    return changes.where(F.col("operation") == "INSERT").select("observation_id", "series_id", "period_id")


def delete_facts(observation: DataFrame, requests: DataFrame, audit_log: DataFrame,
                 run_ts: Column, audit_floor: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(snapshot without the requested facts, DELETE change-log rows).

    Repeated requests count once; unknown ids do nothing. A null stored value
    gives a null description.
    """
    wanted = requests.select("observation_id").distinct()
    kept = observation.join(wanted, "observation_id", "left_anti")
    removed = observation.join(wanted, "observation_id", "left_semi")
    return kept, deletion_audit(removed, audit_log, run_ts, audit_floor)


def deletion_audit(removed: DataFrame, audit_log: DataFrame, run_ts: Column, audit_floor: Column | None = None) -> DataFrame:
    """DELETE change-log rows of removed facts, ids above every stored audit_id."""
    description = F.concat(
        F.lit("Observation deleted. series="), F.col("series_id"), F.lit(", period="),
        F.col("period_id").cast("string"), F.lit(", value="), six_decimals("value"),
    )
    rows = removed.withColumn("description", description)
    floor = audit_floor if audit_floor is not None else max_id(audit_log, "audit_id")
    numbered = number_rows(rows, "audit_id", floor, ["series_id"],
                           [F.col("series_id").asc()], [F.col("observation_id").asc()])
    return numbered.select(
        "audit_id",
        F.lit("observation").alias("table_name"),
        F.lit("DELETE").alias("operation_type"),
        F.col("observation_id").cast("string").alias("record_pk"),
        "description",
        F.lit("system").alias("user_name"),
        run_ts.cast("timestamp").alias("event_time"),
    )


def removal_reasons(observation: DataFrame, period_dim: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Stored facts with `reason`: why a store with constraints would not hold them, null if it would.

    The first guard a fact fails counts; of facts that pass all, only the latest loaded of each
    (period, series) stays (ties: the larger id), and the others are duplicates.
    """
    known = lambda table, key: table.select(key).distinct().withColumn(f"_{key}", F.lit(True))
    checked = (observation.join(known(period_dim, "period_id"), "period_id", "left")
               .join(known(series_dim, "series_id"), "series_id", "left"))
    guard = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
             .when(F.col("_period_id").isNull(), F.lit(UNKNOWN_PERIOD))
             .when(F.col("_series_id").isNull(), F.lit(UNKNOWN_SERIES)))
    checked = checked.select(*OBSERVATION_COLUMNS, guard.alias("reason"))
    # A pair stored many times is combined before the shuffle; the join is on the unique id.
    latest = (checked.where(F.col("reason").isNull()).groupBy("period_id", "series_id")
              .agg(F.max(F.struct("loaded_at", "observation_id"))["observation_id"].alias("observation_id"))
              .select("observation_id", F.lit(True).alias("_latest")))
    duplicate = F.when(F.col("_latest").isNull(), F.lit(DUPLICATE))
    return (checked.join(latest, "observation_id", "left")
            .select(*OBSERVATION_COLUMNS, F.coalesce("reason", duplicate).alias("reason")))
