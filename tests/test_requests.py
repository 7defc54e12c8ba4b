"""What is still to be fetched, and loading what has been fetched since."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from indicio import jobs
from indicio.operators.requests import fetch_plan
from tests.helpers import frame

GOOD = '{"bmx":{"series":[{"datos":[{"fecha":"01/01/2022","dato":"1"}]}]}}'


def real_date(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_equals_a_search_by_days(spark, request, tables):
    folder = request.getfixturevalue(tables)
    first, last = date(2022, 1, 1), date(2024, 12, 31)
    days = [first + timedelta(i) for i in range((last - first).days + 1)]
    good = {r.payload_id for r in jobs.ingest_payloads(spark, folder).select("payload_id").distinct().collect()}
    asked = defaultdict(list)
    for r in jobs._t(spark, folder, "api_payloads").drop("body").collect():
        a, b = real_date(r.start_date), real_date(r.end_date)
        if a and b and a <= b:
            asked[r.series_id].append((a, b, r.payload_id in good))
    expected = set()
    for (s,) in jobs._t(spark, folder, "series_catalog").select("series_id").distinct().collect():
        covered = {d for a, b, ok in asked[s] if ok for d in days if a <= d <= b}
        open_days = [d for d in days if d not in covered]
        starts = [d for d in open_days if d - timedelta(1) not in open_days]
        ends = [d for d in open_days if d + timedelta(1) not in open_days]
        for a, b in zip(starts, ends):
            failed = sum(not ok and x <= b and y >= a for x, y, ok in asked[s])
            expected.add((s, a, b, (b - a).days + 1, failed))
    rows = [tuple(r) for r in jobs.fetch_plan(spark, folder).collect()]
    assert set(rows) == expected and len(rows) == len(expected) and rows


def test_gaps_between_overlapping_requests(spark):
    requests = [("2021-06-01", "2022-01-31", GOOD), ("2022-01-10", "2022-01-20", GOOD), ("2022-03-01", "2022-03-31", GOOD),
                ("2022-02-10", "2022-03-05", "{}"), ("2022-02-30", "2022-12-31", GOOD), ("2022-12-01", "2022-01-01", GOOD)]
    payloads = frame(spark, "api_payloads", [(str(i), "A", a, b, "2025-01-01 00:00:00", "200", body) for i, (a, b, body) in enumerate(requests)])
    catalog = frame(spark, "series_catalog", [("A", "1", "a", "x"), ("B", "2", "b", "x")])
    rows = fetch_plan(payloads, catalog, "2022-01-01", "2022-04-30").orderBy("series_id", "start_date").collect()
    assert [(r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in rows] == [
        ("A", "2022-02-01", "2022-02-28", 28, 1), ("A", "2022-04-01", "2022-04-30", 30, 0), ("B", "2022-01-01", "2022-04-30", 120, 0)]


def body(*points):
    data = ",".join(f'{{"fecha":"{day}","dato":"{value}"}}' for day, value in points)
    return f'{{"bmx":{{"series":[{{"datos":[{data}]}}]}}}}'
