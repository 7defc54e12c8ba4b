"""CSV round trips, document exports, manifests and the dashboard."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicio.operators import reports
from indicio.plans import files as file_plan
from indicio.sources import csv_files
from tests.helpers import d, frame, period_rows

# Made-up extract rows with padding, quotes, commas, a newline, empty text and nulls.
ROWS = [
    ("1", " SP1", "Índice \"general\"", "Inflation", "2022-01-03", " 1,000.50 "),
    ("2", "SP1", "a,b", "Inflation", "2022-01-04", "\t0.2\n"),
    ("3", "SP1", None, None, "bad", ""),
    ("4", "SF1 ", "x", "Rates", "2022-01-05", None),
    ("5", "SF1", "x", "Rates", "2022-01-05", "N/E"),
]


def test_csv_round_trip_keeps_text_and_file_order(spark, scratch):
    rows = frame(spark, "extract_rows", ROWS)
    path = f"{scratch}/long"
    rows.repartitionByRange(3, "row_no").sortWithinPartitions("row_no").select(*csv_files.HEADER) \
        .write.options(**csv_files.CSV_OPTIONS).csv(path)
    back = csv_files.read_long_csv(spark, path).orderBy("row_no").collect()
    assert [tuple(r)[1:] for r in back] == [tuple(r[1:]) for r in ROWS]
    assert len({r.row_no for r in back}) == len(ROWS)


def test_clean_csv_is_sorted_with_empty_missing_values(spark, scratch):
    rows = frame(spark, "extract_rows", ROWS + [("6", "B", "b", "c", "2022-01-01", "N/E")])
    figures = file_plan.clean_csv(spark, rows, f"{scratch}/clean")
    text = spark.read.text(f"{scratch}/clean").collect()
    lines = [r.value for r in text]
    assert lines[0] == "id_serie,nombre_serie,categoria,fecha,valor"
    back = csv_files.read_csv_text(spark, f"{scratch}/clean").collect()
    assert [(r.id_serie, r.fecha) for r in back] == sorted((r.id_serie, r.fecha) for r in back)
    assert ("B", "b", "c", "2022-01-01", None) in [tuple(r) for r in back]
    # SF1 and B never had a number, so nothing is imputed; SF1's padded copy is a duplicate.
    assert figures == {"rows_in": 6, "rows_out": 4, "values_imputed": 0, "bad_dates": 1, "duplicates_removed": 1}
    assert d(next(r.valor for r in back if r.id_serie == "SP1" and r.fecha == "2022-01-03")) == d("1000.5")


def _warehouse_tables(spark):
    periods = frame(spark, "period_dim", period_rows([(1, "2022-01-01"), (2, "2022-02-01")]))
    obs = frame(spark, "observation", [("1", "1", "SP1", "1.500000", "2025-01-01 00:00:00"),
                                       ("2", "2", "SP1", None, "2025-01-01 00:00:00"),
                                       ("3", "2", "SP1", "101", "2025-01-01 00:00:00")])
    return {"period_dim": periods, "observation": obs,
            "series_dim": frame(spark, "series_dim", []),
            "audit_log": frame(spark, "audit_log", []), "load_audit": frame(spark, "load_audit", [])}


def test_report_views_by_name(spark):
    tables = _warehouse_tables(spark)
    counts = {r.report: r.row_count for r in reports.report_views(spark, tables["observation"],
                                                                  tables["period_dim"]).collect()}
    assert counts["inflation_thermometer"] == 2 and counts["savings_advice"] == 0
    assert spark.table("seasonal_profile").count() == 2
    assert spark.sql("SELECT * FROM inflation_thermometer").where(F.col("period") == "2022-02").count() == 1


def test_clean_csv_read_back_in_file_order(spark, sf001):
    from indicio import jobs

    lines = [(r.id_serie, r.fecha) for r in jobs.write_clean_csv(spark, sf001).collect()]
    assert lines == sorted(lines, key=lambda k: (k[0] is not None, k[0] or "", k[1]))
    assert len(lines) == len(set(lines))


# Made-up landed responses whose point dates are all valid, with padded and quoted value text.
FLOW_BODIES = [
    ('{"bmx":{"series":[{"datos":[{"fecha":"03/01/2022","dato":" 1,000.5 "},'
     '{"fecha":"4/1/2022","dato":"N/E"},{"fecha":"05/01/2022","dato":"say \\"hi\\""}]}]}}'),
    '{"bmx":{"series":[{"datos":[{"fecha":"03/01/2022","dato":"7"},{"fecha":"01/02/2022","dato":null}]}]}}',
    '<html>503</html>',
]


def test_file_flow_end_to_end(spark, scratch):
    payloads = frame(spark, "api_payloads", [
        ("1", "SP1", "2022-01-01", "2024-12-31", "2025-01-01 00:00:00", "200", FLOW_BODIES[0]),
        ("2", "SP1", "2022-01-01", "2024-12-31", "2025-01-02 00:00:00", "200", FLOW_BODIES[1]),
        ("3", "SF1", "2022-01-01", "2024-12-31", "2025-01-03 00:00:00", "503", FLOW_BODIES[2]),
    ])
    catalog = frame(spark, "series_catalog", [("SP1", "0", "Headline", "Inflation"), ("SF1", "1", "Rate", "Rates")])
    cleaned, figures = file_plan.extract_and_clean_files(spark, payloads, catalog, f"{scratch}/files")
    raw = csv_files.read_long_csv(spark, commits_path(spark, f"{scratch}/files", "raw_csv")).collect()
    assert sorted((r.fecha, r.valor) for r in raw) == sorted([
        ("2022-01-03", " 1,000.5 "), ("2022-01-04", "N/E"), ("2022-01-05", 'say "hi"'),
        ("2022-01-03", "7"), ("2022-02-01", None)])
    got = {r.fecha: r.valor for r in cleaned.collect()}
    # The later payload re-sent 03/01 as 7; the quoted text and N/E are filled forward from it.
    assert got == {dt.date(2022, 1, 3): d("7"), dt.date(2022, 1, 4): d("7"), dt.date(2022, 1, 5): d("7"),
                   dt.date(2022, 2, 1): d("7")}
    assert figures["duplicates_removed"] == 1 and figures["rows_out"] == 4 and figures["values_imputed"] == 3


def commits_path(spark, base, name):
    from indicio.sources import commits

    return commits.current(spark, base).tables[name][0]


def test_command_line_lists_every_job():
    from indicio.__main__ import available_jobs

    names = set(available_jobs())
    assert {"clean_to_monthly", "load_warehouse", "stream_payload_ingest", "inflation_rate"} <= names
    assert "delete_facts" not in names


def test_states_follow_each_other_and_a_stale_one_is_refused(spark, scratch):
    from indicio.sources import commits

    base = f"{scratch}/states"
    start = commits.current(spark, base)
    assert start == commits.State()
    first = commits.commit(spark, base, start.next({"a": ["p1"]}, tag="t"))
    commits.commit(spark, base, first.next({"b": ["p2", "p3"]}))
    with pytest.raises(commits.StaleBase):
        commits.commit(spark, base, first.next({"a": ["lost"]}))
    assert commits.current(spark, base) == commits.State(2, {"a": ["p1"], "b": ["p2", "p3"]}, {"tag": "t"})


def test_invalid_point_date_fails_and_commits_nothing(spark, scratch):
    from indicio.sources import commits

    # Made-up response with one impossible date among valid ones.
    body = '{"bmx":{"series":[{"datos":[{"fecha":"03/01/2022","dato":"1"},{"fecha":"31/02/2022","dato":"2"}]}]}}'
    payloads = frame(spark, "api_payloads", [("1", "SP1", "2022-01-01", "2024-12-31", "2025-01-01 00:00:00",
                                              "200", body)])
    catalog = frame(spark, "series_catalog", [("SP1", "0", "Headline", "Inflation")])
    base = f"{scratch}/files"
    try:
        file_plan.extract_to_csv(spark, payloads, catalog, base)
        raised = False
    except Exception as exc:
        raised = "invalid day/month/year date: 31/02/2022" in str(exc)
    assert raised
    assert commits.current(spark, base).number == 0


def test_raw_lines_follow_catalog_order_then_arrival(spark, scratch):
    # Made-up responses: the series first in the catalog arrives last.
    body = '{"bmx":{"series":[{"datos":[{"fecha":"02/01/2022","dato":"%s"},{"fecha":"01/01/2022","dato":"%s"}]}]}}'
    payloads = frame(spark, "api_payloads", [
        ("1", "B", "2022-01-01", "2024-12-31", "2025-01-01 00:00:00", "200", body % (1, 2)),
        ("2", "A", "2022-01-01", "2024-12-31", "2025-01-03 00:00:00", "200", body % (5, 6)),
        ("3", "A", "2022-01-01", "2024-12-31", "2025-01-02 00:00:00", "200", body % (3, 4))])
    catalog = frame(spark, "series_catalog", [("B", "1", "b", "Rates"), ("A", "0", "a", "Rates")])
    run = file_plan.extract_to_csv(spark, payloads, catalog, f"{scratch}/files")
    lines = csv_files.read_long_csv(spark, run.raw_path).orderBy("row_no").collect()
    assert [(r.id_serie, r.valor) for r in lines] == [("A", "3"), ("A", "4"), ("A", "5"), ("A", "6"), ("B", "1"), ("B", "2")]
