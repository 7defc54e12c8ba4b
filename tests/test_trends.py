"""Forecasts and leading series, against known patterns and plain-Python versions."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from indicio import jobs
from indicio.operators.trends import leading_indicators, series_forecast
from tests.helpers import frame, period_rows

MONTHS = [f"{2000 + i // 12}-{i % 12 + 1:02}-01" for i in range(240)]


def stored(spark, series):
    """Facts of {series: values}, one a month from January 2000; None leaves a month out."""
    facts = [(str(i), s, v) for s, values in series.items() for i, v in enumerate(values) if v is not None]
    rows = [(str(n), i, s, str(v), "2025-01-01 00:00:00") for n, (i, s, v) in enumerate(facts)]
    return frame(spark, "observation", rows), frame(spark, "period_dim", period_rows(enumerate(MONTHS)))


def test_lines_and_yearly_patterns_go_on(spark):
    pattern = [0, 3, -2, 5, 8, 1, -4, 0, 2, 2, -7, 9]
    expected = {
        "line": [100 + 0.5 * i for i in range(156)],
        "yearly": [100 - 0.25 * i + pattern[i % 12] for i in range(156)],
        "flat": [7.5] * 156,
    }
    rows = series_forecast(*stored(spark, {s: v[:144] for s, v in expected.items()})).orderBy("series_id", "period_date").collect()
    assert len(rows) == 36
    for s, values in expected.items():
        mine = [r for r in rows if r.series_id == s]
        assert [str(r.period_date) for r in mine] == MONTHS[144:156]
        assert [r.forecast for r in mine] == pytest.approx(values[144:], abs=1e-6)
        assert max(r.test_error for r in mine) < 1e-6


def test_short_series_have_no_forecast(spark):
    values = [1.0, None] * 12
    out = series_forecast(*stored(spark, {"short": [1.0] * 23, "gaps": values + values, "none": []}))
    assert {r.series_id for r in out.collect()} == {"gaps"}


def test_naive_error_on_stored_facts(spark, sf001):
    facts = defaultdict(dict)
    joined = jobs._t(spark, sf001, "observation").where("value is not null").join(jobs._t(spark, sf001, "period_dim"), "period_id")
    for r in joined.orderBy("loaded_at", "observation_id").collect():
        facts[r.series_id][r.period_date] = float(r.value)
    expected = {}
    for s, by_month in facts.items():
        values = [by_month[m] for m in sorted(by_month)]
        if len(values) >= 24:
            expected[s] = (max(by_month), np.mean(np.abs(np.array(values[-12:]) - values[-13])))
    out = defaultdict(list)
    for r in jobs.series_forecast(spark, sf001).collect():
        out[r.series_id].append(r)
    assert out.keys() == expected.keys() and out
    for s, rows in out.items():
        last, error = expected[s]
        number = last.year * 12 + last.month - 1
        assert sorted(r.period_date for r in rows) == [date((number + i) // 12, (number + i) % 12 + 1, 1) for i in range(1, 13)]
        assert all(r.naive_error == pytest.approx(error, abs=1e-9) and r.test_error <= r.naive_error for r in rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_leading_series_equal_a_plain_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values = defaultdict(dict)
    for r in jobs.clean_to_monthly(spark, folder).where("value is not null").collect():
        values[r.series_id][r.period_date.year * 12 + r.period_date.month] = r.value
    changes = {s: {m: v[m] - v[m - 1] for m in v if m - 1 in v} for s, v in values.items()}
    target, expected = changes.pop("SP1", {}), {}
    for s, own in changes.items():
        for lag in range(13):
            pairs = [(c, target[m + lag]) for m, c in own.items() if m + lag in target]
            if len(pairs) >= 12:
                a, b = np.array(pairs, float).T
                expected[s, lag] = len(pairs), np.corrcoef(a, b)[0, 1] if len(set(a)) > 1 and len(set(b)) > 1 else None
    found = {(r.series_id, r.lag_months): (r.months, r.correlation) for r in jobs.leading_indicators(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, (months, correlation) in expected.items():
        assert found[key][0] == months and found[key][1] == (correlation and pytest.approx(correlation, abs=1e-9)), key


def test_lead_is_found(spark):
    moves = np.random.default_rng(5).integers(-9, 10, 60).cumsum() + 500
    rows = [("SP1", i + 3, v) for i, v in enumerate(moves)] + [("early", i, v) for i, v in enumerate(moves)] + [("still", i, 4) for i in range(60)]
    points = frame(spark, "api_points", [(str(n), s, f"1/{i % 12 + 1}/{2000 + i // 12}", str(v)) for n, (s, i, v) in enumerate(rows)])
    found = {(r.series_id, r.lag_months): r.correlation for r in leading_indicators(points).collect()}
    assert found["early", 3] == pytest.approx(1) and found["early", 0] < 0.9 and found["still", 3] is None
