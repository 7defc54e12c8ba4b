"""Values out of line with their neighbours, against a plain-Python search."""

import re
from decimal import Decimal
from statistics import median

from indicio import jobs
from indicio.operators.history import suspect_points
from tests.helpers import d, frame


def test_misread_decimal_comma_is_found(spark):
    values = ["17.9", "17.8", "17,9403", "18.0", "n.d.", "18.1", "18.0"]
    points = frame(spark, "api_points", [(str(i), "A", f"{i:02}/01/2022", v) for i, v in enumerate(values, 1)])
    assert [tuple(r)[3:] for r in suspect_points(points).collect()] == [("17,9403", d("179403"), d("18.0000000000"))]


def test_copies_and_points_without_keys(spark):
    values = ["17.9", "17.8", None, "17,9403", "18.0", "n.d.", "", "18.1", "18.0"]
    rows = [(str(i), series, f"{i:02}/01/2022", v) for series in ("A", None) for i, v in enumerate(values, 1)]
    # A later point replaces the text of a day even if it has none; one without a seq never does.
    rows += [("20", "A", "04/01/2022", None), (None, None, "04/01/2022", "18"), (None, None, "10/01/2022", "900"), ("21", "A", None, "900")]
    found = suspect_points(frame(spark, "api_points", rows + rows)).collect()
    assert [(r.seq, r.series_id, r.raw_value) for r in found] == [(4, None, "17,9403")]


def test_shuffles_carry_no_parsed_values(spark, odd):
    plan = jobs.suspect_points(spark, odd)._jdf.queryExecution()
    text = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", text)
    # The last point per series and day as one value, then its two parts.
    assert sorted(len(columns.split(", ")) for columns in moved) == [3, 4], text


def test_equals_a_plain_search(spark, odd):
    series = {}
    for r in jobs.dedup_keep_last(spark, odd).where("value is not null").orderBy("series_id", "obs_date").collect():
        series.setdefault(r.series_id, []).append(r)
    expected = {}
    for rows in series.values():
        for i, r in enumerate(rows):
            around = [x.value for x in rows[max(i - 5, 0) : i] + rows[i + 1 : i + 6]]
            if len(around) >= 4 and (abs(r.value) > 5 * abs(median(around)) or 5 * abs(r.value) < abs(median(around))):
                expected[r.seq] = median(around)
    found = {r.seq: r.usual_value for r in jobs.suspect_points(spark, odd).collect()}
    assert found.keys() == expected.keys() and found
    assert all(abs(found[seq] - expected[seq]) <= Decimal("1e-10") for seq in found)
