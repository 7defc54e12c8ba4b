"""Hand-built cleaning cases: parsing, keep-last, fills and monthly means."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicio.operators import cleaning
from tests.helpers import d, frame

# Made-up raw points covering padding, commas, N/E, an impossible date,
# an unpadded date, a re-fetch with a missing value and a late arrival.
POINTS = [
    ("0", "A", "03/01/2022", "N/E"),
    ("1", "A", "04/01/2022", " 1,000.50 "),
    ("2", "A", "05/01/2022", "7"),
    ("3", "A", "05/01/2022", "N/E"),
    ("4", "A", "31/02/2022", "9"),
    ("5", "A", "1/2/2022", ""),
    ("6", "A", "02/02/2022", "2000"),
    ("7", "A", "06/01/2022", "1002.5"),
    ("8", "A", "01/04/2022", "3"),
    ("9", "B", "03/01/2022", "N/E"),
    ("10", "B", "04/01/2022", "N/E"),
    ("11", "C", "03/01/2022", "1.000000"),
    ("12", "C", "04/01/2022", "1.000001"),
]


@pytest.fixture()
def points(spark):
    return frame(spark, "api_points", POINTS)


def test_monthly_means(points):
    got = {(r.series_id, r.period_date): r.value for r in cleaning.clean_to_monthly(points).collect()}
    assert got == {
        ("A", dt.date(2022, 1, 1)): d("1001.000000"),
        ("A", dt.date(2022, 2, 1)): d("1501.250000"),
        ("A", dt.date(2022, 4, 1)): d("3.000000"),
        ("C", dt.date(2022, 1, 1)): d("1.000001"),  # a tie rounds away from zero
    }


def test_keep_last_keeps_missing_value(points):
    parsed = cleaning.coerce_values(cleaning.drop_bad_dates(points))
    deduped = {(r.series_id, r.obs_date): (r.seq, r.value) for r in cleaning.dedup_keep_last(parsed).collect()}
    assert deduped[("A", dt.date(2022, 1, 5))] == (3, None)
    assert ("A", dt.date(2022, 2, 28)) not in deduped  # 31/02 dropped, never rolled over
    assert len(deduped) == 7 + 2 + 2


def test_fills_and_imputed_flags(points):
    parsed = cleaning.coerce_values(cleaning.drop_bad_dates(points))
    filled = cleaning.backward_fill(cleaning.dedup_keep_last(parsed))
    rows = {(r.series_id, r.obs_date): (r.value, r.imputed) for r in filled.collect()}
    assert rows[("A", dt.date(2022, 1, 3))] == (d("1000.5"), True)   # leading gap, filled backward
    assert rows[("A", dt.date(2022, 1, 5))] == (d("1000.5"), True)   # forward, not the earlier 7
    assert rows[("A", dt.date(2022, 2, 1))] == (d("1002.5"), True)   # across the month end
    assert rows[("B", dt.date(2022, 1, 3))] == (None, False)          # no number at all: stays null
    assert sum(1 for v in rows.values() if v[1]) == 3
    forward = {(r.series_id, r.obs_date): r.value
               for r in cleaning.forward_fill(cleaning.dedup_keep_last(parsed)).collect()}
    assert forward[("A", dt.date(2022, 1, 3))] is None


@pytest.mark.parametrize("text,value", [
    ("1,000.50", "1000.5"), ("1,2", "12"), (" 7 ", "7"), ("\t0.2\n", "0.2"), (" 58,366.6 ", "58366.6"),
    ("-0.5", "-0.5"), ("1e3", "1000"), ("0.00000000005", "0.0000000001"),
    ("N/E", None), ("", None), (None, None), ("n.d.", None), ("-", None), ("inf", None), ("NaN", None),
    ("1e400", None), ("1.2.3", None), ("—", None),
])
def test_coerce_values(spark, text, value):
    df = frame(spark, "api_points", [("1", "S", "01/01/2022", text)])
    got = cleaning.coerce_values(df).first().value
    assert got == (d(value) if value is not None else None)


@pytest.mark.parametrize("text,date", [
    ("3/1/2005", dt.date(2005, 1, 3)), ("03/01/2005", dt.date(2005, 1, 3)), ("29/02/2020", dt.date(2020, 2, 29)),
    ("31/02/2003", None), ("00/01/2005", None), ("15/13/2010", None), ("29/02/2019", None), ("2005-01-03", None),
    ("3-1-2005", None), (" 03/01/2005", None), ("", None), (None, None), ("1/2/22", None),
])
def test_day_month_year_dates(spark, text, date):
    df = frame(spark, "api_points", [("1", "S", text, "1")])
    got = df.select(cleaning.parse_dmy_date("raw_date").alias("d")).first().d
    assert got == date


def test_normalize_dates_is_strict(spark):
    good = frame(spark, "api_points", [("1", "S", "3/1/2005", "1")])
    assert cleaning.normalize_dates(good).first().iso_date == "2005-01-03"
    bad = frame(spark, "api_points", [("1", "S", "3/1/2005", "1"), ("2", "S", "31/02/2005", "1")])
    with pytest.raises(Exception, match="invalid day/month/year date"):
        cleaning.normalize_dates(bad).collect()
    with pytest.raises(Exception, match="invalid day/month/year date"):
        cleaning.normalize_dates(bad).count()


def test_select_range_inclusive(spark):
    pts = frame(spark, "api_points", [("1", "SP1", "01/01/2022", "1"), ("2", "SP1", "31/12/2024", "1"),
                                      ("3", "SP1", "31/12/2021", "1"), ("4", "sp1", "01/06/2022", "1")])
    catalog = frame(spark, "series_catalog", [("SP1", "0", "n", "Inflation")])
    assert sorted(r.seq for r in cleaning.select_range(pts, catalog).collect()) == [1, 2]


def test_trim_text_is_idempotent_and_keeps_nulls(spark):
    # Made-up extract rows with padded ids, a no-break space and a null name.
    rows = frame(spark, "extract_rows", [("1", " SP1 ", None, "\tInflation\n", " 2022-01-01", " 5 ")])
    once = cleaning.trim_text(rows)
    twice = cleaning.trim_text(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.id_serie, r.nombre_serie, r.categoria, r.fecha, r.valor) == ("SP1", None, "Inflation", " 2022-01-01", " 5 ")


def test_clean_long_null_id_is_one_series(spark):
    rows = frame(spark, "extract_rows", [
        ("1", None, "n", "c", "2022-01-01", "5"),
        ("2", None, "n", "c", "2022-01-02", "N/E"),
        ("3", "a", "n", "c", "2022-01-01", "N/E"),
        ("4", "A", "n", "c", "2022-01-01", "9"),
        ("5", "A", "m", "c", "2022-01-01", "10"),
        ("6", "A", "n", "c", "2022-13-01", "10"),
    ])
    got = {(r.id_serie, r.fecha): (r.nombre_serie, r.valor) for r in cleaning.clean_points(rows).collect()}
    assert got[(None, dt.date(2022, 1, 2))] == ("n", d("5"))
    assert got[("a", dt.date(2022, 1, 1))] == ("n", None)   # case matters: "a" is not "A"
    assert got[("A", dt.date(2022, 1, 1))] == ("m", d("10"))  # name of the kept row
    stats = cleaning.cleaning_stats(rows).first()
    assert (stats.rows_in, stats.bad_dates, stats.duplicates_removed, stats.values_imputed, stats.rows_out) == \
        (6, 1, 1, 1, 4)


def test_sort_points_binary_order_nulls_first(spark):
    rows = frame(spark, "extract_rows", [("1", "b", "n", "c", "2022-01-02", "1"), ("2", "B", "n", "c", "2022-01-01", "1"),
                                         ("3", None, "n", "c", "2022-01-01", "1"), ("4", "b", "n", "c", "2022-01-01", "1")])
    got = [(r.id_serie, r.fecha.day) for r in cleaning.sort_points(cleaning.clean_points(rows)).collect()]
    assert got == [(None, 1), ("B", 1), ("b", 1), ("b", 2)]


def test_results_do_not_depend_on_partitioning(spark, points):
    one = sorted(cleaning.clean_to_monthly(points.coalesce(1)).collect())
    many = sorted(cleaning.clean_to_monthly(points.repartition(7, F.col("seq"))).collect())
    assert one == many


def test_series_coverage_counts_and_fails_without_data(spark, points):
    from indicio.operators.summaries import series_coverage

    catalog = frame(spark, "series_catalog", [("A", "0", "a", "Rates"), ("B", "1", "b", "Rates"),
                                              ("Q", "2", "q", "Rates")])
    got = {r.series_id: (r.months, r.has_data, r.series_with_data)
           for r in series_coverage(cleaning.clean_to_monthly(points), catalog).collect()}
    assert got == {"A": (3, True, 1), "B": (0, False, 1), "Q": (0, False, 1)}
    empty = frame(spark, "series_catalog", [("Q", "2", "q", "Rates")])
    with pytest.raises(Exception, match="no catalog series has any monthly data"):
        series_coverage(cleaning.clean_to_monthly(points), empty).collect()
