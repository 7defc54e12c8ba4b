"""Constraint checks and change-log history on small made-up warehouses."""

from indicio.operators import history, quality
from tests.helpers import d, frame, period_rows


def test_each_rule_reports_its_rows(spark):
    periods = frame(spark, "period_dim", period_rows([(1, "2022-01-01"), (1, "2022-02-01"), (3, "2022-02-01")]))
    series = frame(spark, "series_dim", [("A", "a", "u", "f", "c"), ("B" * 21, "b", "u", "f", "c")])
    obs = frame(spark, "observation", [
        ("10", "1", "A", "1", "2025-01-01 00:00:00"),
        ("11", "1", "A", "2", "2025-01-01 00:00:00"),   # same (period, series) as 10
        ("11", "3", "A", None, "2025-01-01 00:00:00"),  # repeated id, null value
        ("12", "9", "Z", "1", "2025-01-01 00:00:00"),   # unknown period and series
    ])
    audit = frame(spark, "audit_log", [("1", "observation", "INSERT_TOO_LONG", "10", "x" * 300, "system",
                                        "2025-01-01 00:00:00")])
    loads = frame(spark, "load_audit", [("5", "A", "2022-01-01", "2024-12-31", "0", "0", "0", "RUNNING", None,
                                         "2025-01-01 00:00:00", None)] * 2)
    got = {tuple(r) for r in quality.check_constraints({
        "period_dim": periods, "series_dim": series, "observation": obs, "audit_log": audit,
        "load_audit": loads}).collect()}
    assert got == {
        ("period_dim", "primary_key", "1"),
        ("period_dim", "unique", "2022-02-01"),
        ("period_dim", "unique", "2022-02"),
        ("series_dim", "length:series_id", "B" * 21),
        ("observation", "primary_key", "11"),
        ("observation", "unique", "1,A"),
        ("observation", "foreign_key", "12"),
        ("observation", "not_null:value", "11"),
        ("audit_log", "length:operation_type", "1"),
        ("audit_log", "length:description", "1"),
    }


def test_audit_trail_and_facts_as_of(spark):
    log = frame(spark, "audit_log", [
        ("1", "observation", "INSERT", "7", "New observation. series=A, period=3, value=30.000000", "system",
         "2025-01-01 00:00:00"),
        ("2", "observation", "UPDATE", "7", "Value updated. series=A, period=3, old=30.000000, new=-0.500000",
         "system", "2025-02-01 00:00:00"),
        ("3", "observation", "INSERT", "8", "New observation. series=B, period=3, value=1.000000", "system",
         "2025-01-15 00:00:00"),
        ("4", "observation", "DELETE", "8", "Observation deleted. series=B, period=3, value=1.000000", "system",
         "2025-03-01 00:00:00"),
        ("5", "observation", "UPDATE", "9", None, "system", "2025-01-01 00:00:00"),
    ])
    trail = {r.audit_id: (r.observation_id, r.series_id, r.period_id, r.old_value, r.new_value)
             for r in history.audit_trail(log).collect()}
    assert trail[1] == (7, "A", 3, None, d("30"))
    assert trail[2] == (7, "A", 3, d("30"), d("-0.5"))
    assert trail[4] == (8, "B", 3, d("1"), None)
    assert trail[5] == (9, None, None, None, None)
    early = {r.observation_id: r.value for r in history.facts_as_of(log, "2025-01-20 00:00:00").collect()}
    assert early == {7: d("30"), 8: d("1"), 9: None}
    late = {r.observation_id: r.value for r in history.facts_as_of(log, "2025-06-01 00:00:00").collect()}
    assert late == {7: d("-0.5"), 9: None}
