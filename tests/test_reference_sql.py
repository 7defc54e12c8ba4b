"""Each query against its reference SQL run in DuckDB, on the regular and the odd tables."""

import pytest

from indicio import jobs
from indicio.operators import cleaning_sql, history_sql, loads_sql, merge_sql, quality_sql, reports_sql
from indicio.sources import payloads_sql
from tests.compare import diff, duck_rows

CASES = {
    "drop_bad_dates": (jobs.drop_bad_dates, cleaning_sql.DROP_BAD_DATES),
    "coerce_values": (jobs.coerce_values, cleaning_sql.COERCE_VALUES),
    "select_range": (jobs.select_range, cleaning_sql.SELECT_RANGE),
    "dedup_keep_last": (jobs.dedup_keep_last, cleaning_sql.DEDUP_KEEP_LAST),
    "forward_fill": (jobs.forward_fill, cleaning_sql.FORWARD_FILL),
    "backward_fill": (jobs.backward_fill, cleaning_sql.BACKWARD_FILL),
    "drop_unfilled": (jobs.drop_unfilled, cleaning_sql.DROP_UNFILLED),
    "monthly_mean": (jobs.monthly_mean, cleaning_sql.MONTHLY_MEAN),
    "clean_to_monthly": (jobs.clean_to_monthly, cleaning_sql.CLEAN_TO_MONTHLY),
    "distinct_months": (jobs.distinct_months, cleaning_sql.DISTINCT_MONTHS),
    "missing_months": (jobs.missing_months, cleaning_sql.MISSING_MONTHS),
    "period_attributes": (jobs.period_attributes, cleaning_sql.PERIOD_ATTRIBUTES),
    "seed_periods": (jobs.seed_periods, cleaning_sql.SEED_PERIODS),
    "series_coverage": (jobs.series_coverage, cleaning_sql.SERIES_COVERAGE),
    "value_revisions": (jobs.value_revisions, cleaning_sql.VALUE_REVISIONS),
    "trim_text": (jobs.trim_text, cleaning_sql.TRIM_TEXT),
    "clean_points": (jobs.clean_points, cleaning_sql.CLEAN_POINTS),
    "cleaning_stats": (jobs.cleaning_stats, cleaning_sql.CLEANING_STATS),
    "series_slice": (jobs.series_slice, reports_sql.SERIES_SLICE),
    "series_pair": (jobs.series_pair, reports_sql.SERIES_PAIR),
    "inflation_thermometer": (jobs.inflation_thermometer, reports_sql.INFLATION_THERMOMETER),
    "purchasing_power": (jobs.purchasing_power, reports_sql.PURCHASING_POWER),
    "savings_advice": (jobs.savings_advice, reports_sql.SAVINGS_ADVICE),
    "currency_strength": (jobs.currency_strength, reports_sql.CURRENCY_STRENGTH),
    "seasonal_profile": (jobs.seasonal_profile, reports_sql.SEASONAL_PROFILE),
    "inflation_origin": (jobs.inflation_origin, reports_sql.INFLATION_ORIGIN),
    "quantize_values": (jobs.quantize_values, merge_sql.QUANTIZE_VALUES),
    "resolve_periods": (jobs.resolve_periods, merge_sql.RESOLVE_PERIODS),
    "validate_observations": (jobs.validate_observations, merge_sql.VALIDATE_OBSERVATIONS),
    "series_attributes": (jobs.series_attributes, merge_sql.SERIES_ATTRIBUTES),
    "seed_series": (jobs.seed_series, merge_sql.SEED_SERIES),
    "current_load_status": (jobs.current_load_status, loads_sql.CURRENT_LOAD_STATUS),
    "load_reconciliation": (jobs.load_reconciliation, loads_sql.LOAD_RECONCILIATION),
    "daily_load_totals": (jobs.daily_load_totals, loads_sql.DAILY_LOAD_TOTALS),
    "series_freshness": (jobs.series_freshness, loads_sql.SERIES_FRESHNESS),
    "audit_trail": (jobs.audit_trail, history_sql.AUDIT_TRAIL),
    "facts_as_of": (jobs.facts_as_of, history_sql.FACTS_AS_OF),
    "ingest_payloads": (jobs.ingest_payloads, payloads_sql.INGEST_PAYLOADS),
    "payload_quarantine": (jobs.payload_quarantine, payloads_sql.PAYLOAD_QUARANTINE),
    "extract_long": (jobs.extract_long, payloads_sql.EXTRACT_LONG),
    "extraction_summary": (jobs.extraction_summary, payloads_sql.EXTRACTION_SUMMARY),
    "seeding_stats": (jobs.seeding_stats, cleaning_sql.SEEDING_STATS),
    "assign_keys": (jobs.assign_keys, merge_sql.ASSIGN_KEYS),
    "upsert_observations": (jobs.upsert_observations, merge_sql.UPSERT_OBSERVATIONS),
    "audit_inserts": (jobs.audit_inserts, merge_sql.AUDIT_INSERTS),
    "audit_updates": (jobs.audit_updates, merge_sql.AUDIT_UPDATES),
    "open_loads": (jobs.open_loads, loads_sql.OPEN_LOADS),
    "close_loads": (jobs.close_loads, loads_sql.CLOSE_LOADS),
    "check_constraints": (jobs.check_constraints, quality_sql.CHECK_CONSTRAINTS),
    "inflation_rate": (jobs.inflation_rate, reports_sql.INFLATION_RATE),
    "series_gaps": (jobs.series_gaps, reports_sql.SERIES_GAPS),
    "annual_summary": (jobs.annual_summary, reports_sql.ANNUAL_SUMMARY),
    "unlogged_changes": (jobs.unlogged_changes, history_sql.UNLOGGED_CHANGES),
    "warehouse_drift": (jobs.warehouse_drift, cleaning_sql.WAREHOUSE_DRIFT),
    "repair_warehouse": (jobs.repair_warehouse, quality_sql.REPAIRED_FACTS),
}

ORDERED = {"sort_points": (jobs.sort_points, cleaning_sql.SORT_POINTS),
           "inflation_thermometer": (jobs.inflation_thermometer, reports_sql.INFLATION_THERMOMETER),
           "seasonal_profile": (jobs.seasonal_profile, reports_sql.SEASONAL_PROFILE),
           "inflation_origin": (jobs.inflation_origin, reports_sql.INFLATION_ORIGIN)}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    got = job(spark, data_dir).collect()
    if name != "load_reconciliation":  # the regular tables may hold no broken load
        assert got, f"{name} returned no rows"
    assert diff(got, duck_rows(data_dir, sql)) == ""


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_order_matches_reference(spark, odd, name):
    job, sql = ORDERED[name]
    got = [tuple(r) for r in job(spark, odd).collect()]
    want = duck_rows(odd, sql)
    assert diff(got, want) == ""
    # Same sequence of sort keys (ties may be ordered either way).
    assert [r[0] for r in got] == [r[0] for r in want]
