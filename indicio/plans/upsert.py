"""Upsert of monthly values into a warehouse: one commit holds the new facts and their change log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicio.operators import merge
from indicio.plans.warehouse import Warehouse, lit_floor, write_parquet
from indicio.sources.commits import State


@dataclass
class UpsertRun:
    facts: DataFrame
    audit: DataFrame
    rejected: DataFrame


def upsert_batch(warehouse: Warehouse, batch: DataFrame, catalog: DataFrame, run_ts: str,
                 state: State | None = None, **info) -> UpsertRun:
    """Merge a batch into the committed facts and return the new ones, what was logged and what was rejected.

    `state` is the warehouse's current one, if already read; `info` is kept with the commit. Raises StaleBase
    if another writer changes the facts meanwhile.
    """
    ts = F.to_timestamp(F.lit(run_ts))
    state = state or warehouse.state()
    tables, marks, folder = warehouse.tables(state), warehouse.marks(state), warehouse.new_folder()
    validated, changes = merge.upsert_plan(
        batch, tables["period_dim"], tables["series_dim"], catalog, tables["observation"], tables["audit_log"],
        materialize=lambda df: write_parquet(df, f"{folder}/staging/merged"), id_floor=lit_floor(marks["observation_id"]))
    changes = write_parquet(changes, f"{folder}/staging/changes")
    facts = write_parquet(merge.snapshot_from_changes(changes, ts), f"{folder}/observation", "series_id", "period_id")
    audit = write_parquet(merge.change_audit(changes, catalog, tables["audit_log"], ts, lit_floor(marks["audit_id"])),
                          f"{folder}/audit_log")
    marks = {**marks, "observation_id": marks["observation_id"] + changes.where(F.col("operation") == "INSERT").count(),
             "audit_id": marks["audit_id"] + audit.count()}
    warehouse.commit(state, {"observation": f"{folder}/observation"}, {"audit_log": f"{folder}/audit_log"}, marks, **info)
    return UpsertRun(facts, audit, validated.where(F.col("reject_reason").isNotNull()))
