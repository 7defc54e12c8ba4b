"""Report boundaries: rounding half away from zero, labels on unrounded values, pairing."""

import pytest

from indicio.operators import reports
from tests.helpers import d, frame, period_rows

# Made-up months and index values around the report boundaries.
PERIODS = period_rows([(1, "2022-01-01"), (2, "2022-02-01"), (3, "2022-03-01"), (4, "2022-04-01"),
                       (5, "2023-01-01"), (6, "2023-02-01")])


def _facts(spark, series_values):
    rows = []
    oid = 0
    for series, values in series_values.items():
        for pid, v in values:
            oid += 1
            rows.append((str(oid), str(pid), series, v, "2025-01-01 00:00:00"))
    return frame(spark, "observation", rows), frame(spark, "period_dim", PERIODS)


def test_thermometer_boundaries(spark):
    obs, per = _facts(spark, {"SP1": [(1, "99.995"), (2, "115"), (3, "115.000001"), (4, "130"),
                                      (5, "130.000001"), (6, None)]})
    got = [(r.cpi_index, r.accumulated_inflation_since_2018_pct, r.price_status)
           for r in reports.inflation_thermometer(obs, per).collect()]
    assert got == [
        (d("100.00"), d("-0.01"), "Under Control"),
        (d("115.00"), d("15.00"), "Under Control"),
        (d("115.00"), d("15.00"), "Moderate Alert"),
        (d("130.00"), d("30.00"), "Moderate Alert"),
        (d("130.00"), d("30.00"), "Red Alert: High Prices"),
    ]


def test_purchasing_power_and_currency(spark):
    values = [(1, "8"), (2, "64"), (3, "7.123456"), (4, "0")]
    obs, per = _facts(spark, {"SP68257": values, "SF43718": [(1, "20"), (2, "32"), (3, "17.123456"), (4, "0")]})
    pp = [r.purchasing_power_10_pesos_coin for r in reports.purchasing_power(obs, per).collect()]
    assert pp == [d("1.2500"), d("0.1563"), d("1.4038"), None]
    cs = [r.us_cents_per_one_peso for r in reports.currency_strength(obs, per).collect()]
    assert cs == [d("5.00"), d("3.13"), d("5.84"), None]


def test_savings_advice_pairs_months(spark):
    obs, per = _facts(spark, {"SF43936": [(1, "5"), (2, "5.000001"), (3, "7")], "SP1": [(1, "100"), (2, "101")]})
    got = [(r.period, r.advice) for r in reports.savings_advice(obs, per).collect()]
    assert got == [("2022-01", "The bank pays very little, look for other options"),
                   ("2022-02", "Good time to invest")]


def test_seasonal_profile_order(spark):
    obs, per = _facts(spark, {"SP1": [(1, "110"), (5, "120"), (2, "118")]})
    got = [(r.month_name, r.historical_cpi_average, r.years_averaged)
           for r in reports.seasonal_profile(obs, per).collect()]
    assert got == [("February", d("118.0000"), 1), ("January", d("115.0000"), 2)]


def test_inflation_origin_labels(spark):
    obs, per = _facts(spark, {"SP1": [(1, "120.001"), (2, "119"), (3, "120")],
                              "SP74665": [(1, "120"), (2, "120"), (3, "120")]})
    got = [(r.difference_headline_minus_core, r.inflation_origin) for r in reports.inflation_origin(obs, per).collect()]
    assert got == [(d("0.00"), "Driven by gasoline or fresh foods"),
                   (d("-1.00"), "Generalized structural inflation"),
                   (d("0.00"), "Balance between both components")]


def test_pair_stored_twice_multiplies_rows(spark):
    obs, per = _facts(spark, {"SP1": [(1, "100"), (1, "100")], "SP74665": [(1, "99")]})
    assert reports.series_pair(obs, per).count() == 2


@pytest.mark.parametrize("rows,shown,remaining", [(36, 15, 21), (12, 12, 0)])
def test_report_preview_counts(spark, rows, shown, remaining):
    periods = period_rows([(i + 1, f"{2000 + i // 12}-{i % 12 + 1:02d}-01") for i in range(rows)])
    obs = frame(spark, "observation", [(str(i + 1), str(i + 1), "SP1", str(100 + i), "2025-01-01 00:00:00")
                                       for i in range(rows)])
    preview = reports.report_preview(reports.inflation_thermometer(obs, frame(spark, "period_dim", periods)))
    got = preview.collect()
    assert len(got) == shown
    assert [r.position for r in got] == list(range(1, shown + 1))
    assert {r.remaining for r in got} == {remaining}
    assert "year" not in preview.columns
    assert got[0].period == "2000-01"


def test_inflation_rate_overflow_is_null_not_an_error(spark):
    obs, per = _facts(spark, {"SP1": [(1, "0.000001"), (5, "900000000000")]})
    got = [(r.period, r.annual_inflation_pct) for r in reports.inflation_rate(obs, per).collect()]
    assert got == [("2023-01", None)]


def test_real_rate_is_the_rate_less_yearly_inflation(spark):
    period = spark.sql("select * from values (1, date'2020-01-01', '2020-01', 2020, 1), (2, date'2021-01-01', '2021-01', 2021, 1) "
                       "as t(period_id, period_date, label, year, month)")
    facts = spark.sql("select id observation_id, p period_id, s series_id, cast(v as decimal(18,6)) value from values "
                      "(1, 1, 'SP1', 120), (2, 2, 'SP1', 126), (3, 2, 'SF43936', 7), (4, 1, 'SF43936', 9) as t(id, p, s, v)")
    found = [tuple(map(str, r)) for r in reports.real_interest_rate(facts, period).collect()]
    assert found == [("2021-01", "2021", "7.0000", "5.00", "2.00", "True")]
