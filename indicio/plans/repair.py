"""Removal of facts from a warehouse, by request or because they break a rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicio.operators import merge
from indicio.plans.warehouse import Warehouse, lit_floor, write_parquet

REMOVED = "removed_facts"


@dataclass
class Repair:
    facts: DataFrame
    removed: DataFrame  # with the reason of each
    audit: DataFrame


def repair_warehouse(warehouse: Warehouse, run_ts: str) -> Repair:
    """Keep only facts that obey the rules of the fact table; see `merge.removal_reasons`.

    One commit holds the remaining facts, the DELETE rows of the change log, and the removed facts with their
    reasons, which collect in the table `removed_facts`. A second run removes nothing.
    """
    state = warehouse.state()
    tables, marks, folder = warehouse.tables(state), warehouse.marks(state), warehouse.new_folder()
    checked = write_parquet(merge.removal_reasons(tables["observation"], tables["period_dim"], tables["series_dim"]),
                            f"{folder}/staging/checked")
    facts = write_parquet(checked.where(F.col("reason").isNull()).drop("reason"), f"{folder}/observation", "series_id", "period_id")
    removed = write_parquet(checked.where(F.col("reason").isNotNull()), f"{folder}/{REMOVED}")
    audit = write_parquet(merge.deletion_audit(removed, tables["audit_log"], F.to_timestamp(F.lit(run_ts)), lit_floor(marks["audit_id"])),
                          f"{folder}/audit_log")
    warehouse.commit(state, {"observation": f"{folder}/observation"}, {name: f"{folder}/{name}" for name in ("audit_log", REMOVED)},
                     {**marks, "audit_id": marks["audit_id"] + audit.count()})
    return Repair(facts, removed, audit)


def delete_facts(warehouse: Warehouse, requests: DataFrame, run_ts: str) -> DataFrame:
    """Delete requested facts and return their DELETE rows of the change log."""
    state = warehouse.state()
    tables, marks, folder = warehouse.tables(state), warehouse.marks(state), warehouse.new_folder()
    kept, audit = merge.delete_facts(tables["observation"], requests, tables["audit_log"], F.to_timestamp(F.lit(run_ts)),
                                     audit_floor=lit_floor(marks["audit_id"]))
    write_parquet(kept, f"{folder}/observation", "series_id", "period_id")
    written = write_parquet(audit, f"{folder}/audit_log")
    warehouse.commit(state, {"observation": f"{folder}/observation"}, {"audit_log": f"{folder}/audit_log"},
                     {**marks, "audit_id": marks["audit_id"] + written.count()})
    return written
