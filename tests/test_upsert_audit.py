"""Upsert, change audit, deletes and load records on a small warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicio.operators import merge
from tests.helpers import d, frame, period_rows

T = "2025-06-01 12:00:00"


@pytest.fixture()
def warehouse(spark):
    """A made-up warehouse: three months, two series, two facts and one logged delete."""
    periods = frame(spark, "period_dim", period_rows([(1, "2022-01-01"), (2, "2022-02-01"), (3, "2022-03-01")]))
    series = frame(spark, "series_dim", [("A", "a", "u", "f", "c"), ("B", "b", "u", "f", "c")])
    catalog = frame(spark, "series_catalog", [("A", "0", "a", "Rates"), ("B", "1", "b", "Rates")])
    obs = frame(spark, "observation", [("1", "1", "A", "10", "2024-01-01 00:00:00"),
                                       ("2", "2", "A", "20", "2024-01-01 00:00:00")])
    audit = frame(spark, "audit_log", [("7", "observation", "DELETE", "5", None, "system", "2024-01-01 00:00:00")])
    batch = frame(spark, "monthly_batch", [("A", "2022-01-01", "10.0000004"), ("A", "2022-02-01", "21"),
                                           ("A", "2022-03-01", "30"), ("A", "2022-09-01", "1"),
                                           ("Z", "2022-01-01", "1"), ("Z", "2022-09-01", None)])
    return periods, series, catalog, obs, audit, batch


def test_validation_reasons(warehouse):
    periods, series, _, _, _, batch = warehouse
    got = {(r.series_id, r.period_date.month): r.reject_reason
           for r in merge.validate_observations(batch, periods, series).collect()}
    assert got[("A", 9)] == "The specified period does not exist"
    assert got[("Z", 1)] == "The specified series does not exist"
    assert got[("Z", 9)] == "Observation value cannot be NULL"
    assert got[("A", 1)] is None


def test_upsert_snapshot_and_audit(spark, warehouse):
    periods, series, catalog, obs, audit, batch = warehouse
    validated, changes = merge.upsert_plan(batch, periods, series, catalog, obs, audit)
    ts = F.to_timestamp(F.lit(T))
    snap = {r.observation_id: (r.period_id, r.series_id, r.value, r.loaded_at)
            for r in merge.snapshot_from_changes(changes, ts).collect()}
    at = dt.datetime(2025, 6, 1, 12)
    # The new fact's id follows id 5, named by the change log, not only the stored ids 1 and 2.
    assert snap == {1: (1, "A", d("10.000000"), at), 2: (2, "A", d("21.000000"), at),
                    6: (3, "A", d("30.000000"), at)}
    rows = merge.change_audit(changes, catalog, audit, ts).collect()
    got = sorted((r.operation_type, r.record_pk, r.description) for r in rows)
    assert got == [("INSERT", "6", "New observation. series=A, period=3, value=30.000000"),
                   ("UPDATE", "2", "Value updated. series=A, period=2, old=20.000000, new=21.000000")]
    assert sorted(r.audit_id for r in rows) == [8, 9]
    assert {r.user_name for r in rows} == {"system"}


def test_new_ids_skip_ids_named_in_the_log(spark, warehouse):
    periods, series, catalog, obs, _, batch = warehouse
    audit = frame(spark, "audit_log", [("1", "observation", "DELETE", "40", None, "system", "2024-01-01 00:00:00")])
    _, changes = merge.upsert_plan(batch, periods, series, catalog, obs, audit)
    assert [r.observation_id for r in merge.assign_keys(changes).collect()] == [41]


def test_pair_stored_twice_updates_every_copy(spark, warehouse):
    periods, series, catalog, _, audit, batch = warehouse
    obs = frame(spark, "observation", [("1", "2", "A", "20", "2024-01-01 00:00:00"),
                                       ("2", "2", "A", "20", "2024-01-01 00:00:00")])
    _, changes = merge.upsert_plan(batch, periods, series, catalog, obs, audit)
    updates = merge.change_audit(changes, catalog, audit, F.to_timestamp(F.lit(T))) \
        .where("operation_type = 'UPDATE'").collect()
    assert sorted(r.record_pk for r in updates) == ["1", "2"]


def test_deletes(spark, warehouse):
    _, _, _, obs, audit, _ = warehouse
    requests = frame(spark, "delete_requests", [("1", "2025-01-01 00:00:00", "ops"), ("1", "2025-01-01 00:00:00", "ops"),
                                                ("99", "2025-01-01 00:00:00", "ops")])
    kept, rows = merge.delete_facts(obs, requests, audit, F.to_timestamp(F.lit(T)))
    assert [r.observation_id for r in kept.collect()] == [2]
    got = rows.collect()
    assert [(r.audit_id, r.operation_type, r.record_pk, r.description) for r in got] == [
        (8, "DELETE", "1", "Observation deleted. series=A, period=1, value=10.000000")]
