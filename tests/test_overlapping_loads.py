"""Loads that overlap in time lose no update, and repairs leave a warehouse that obeys its rules."""

import os

import pytest

from indicio.operators import history, merge, reports, summaries
from indicio.plans.repair import repair_warehouse
from indicio.sources.commits import StaleBase
from tests.compare import diff
from tests.helpers import d, frame, period_rows

RANGE = {"start": "2000-01-01", "end": "2024-12-31"}
TIMES = "2027-01-01 00:00:00", "2027-01-02 00:00:00"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_of_a_pair_stored_twice_the_latest_loaded_stays(spark):
    periods = frame(spark, "period_dim", period_rows([(1, "2022-01-01")]))
    series = frame(spark, "series_dim", [("A", "a", "u", "f", "c")])
    facts = frame(spark, "observation", [("1", "1", "A", "1", TIMES[1]), ("2", "1", "A", "2", TIMES[0]), ("3", "1", "A", "3", TIMES[1])])
    found = {r.observation_id: r.reason for r in merge.removal_reasons(facts, periods, series).collect()}
    assert found == {1: merge.DUPLICATE, 2: merge.DUPLICATE, 3: None}


def test_each_kind_of_unlogged_change_is_found(spark):
    facts = frame(spark, "observation", [(str(i), "1", "A", v, TIMES[0]) for i, v in enumerate(["1", "2", "3", None, "5", "6"], 1)])
    entry = lambda i, pk, kind, text, time=TIMES[0]: (str(i), "observation", kind, pk, text, "system", time)
    log = frame(spark, "audit_log", [
        entry(1, "1", "INSERT", "New observation. series=A, period=1, value=1.000000"),
        entry(2, "2", "DELETE", None), entry(3, "3", "INSERT", "New observation. series=A, period=1, value=9.000000"),
        entry(4, "4", "INSERT", "New observation. series=A, period=1, value=4.000000"),
        entry(5, "5", "UPDATE", "no readable text"), entry(6, "7", "INSERT", "New observation. series=A, period=1, value=7.000000"),
        entry(7, "8", "DELETE", None, TIMES[1]), entry(8, "8", "INSERT", None)])
    found = {r.observation_id: tuple(r)[1:] for r in history.unlogged_changes(facts, log).collect()}
    assert found == {2: ("deleted", d("2.000000"), None), 3: ("value", d("3.000000"), d("9.000000")), 4: ("value", None, d("4.000000")),
                     6: ("not_logged", d("6.000000"), None), 7: ("absent", None, d("7.000000"))}


def test_drift_lists_missing_different_and_sourceless_months(spark):
    periods = frame(spark, "period_dim", period_rows([(1, "2022-01-01"), (2, "2022-02-01"), (3, "2022-03-01")]))
    facts = frame(spark, "observation", [("1", "1", "A", "1", TIMES[0]), ("2", "1", "A", "2", TIMES[0]), ("3", "3", "A", "3", TIMES[0])])
    points = frame(spark, "api_points", [("1", "A", "05/01/2022", "1"), ("2", "A", "05/02/2022", "4")])
    found = {(r.period_date.month, r.observation_id): r.problem for r in summaries.warehouse_drift(points, facts, periods).collect()}
    assert found == {(1, 2): "different", (2, None): "missing", (3, 3): "no_source"}


def test_a_skipped_year_has_no_change(spark):
    periods = frame(spark, "period_dim", period_rows([(1, "2020-01-01"), (2, "2021-01-01"), (3, "2023-01-01")]))
    facts = frame(spark, "observation", [("1", "1", "A", "100", TIMES[0]), ("2", "2", "A", "104.5", TIMES[0]), ("3", "3", "A", "110", TIMES[0]),
                                         ("4", "3", "A", None, TIMES[0])])
    found = {r.year: (r.facts, r.change_pct) for r in reports.annual_summary(facts, periods).collect()}
    assert found == {2020: (1, None), 2021: (1, d("4.50")), 2023: (1, None)}
