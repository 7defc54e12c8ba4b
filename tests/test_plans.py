"""Physical plan checks: built-in expressions only, pushed filters, pruned scans, few shuffles."""

import pytest

from indicio import jobs


def _plan(df) -> str:
    """The executed physical plan (only the final plan once adaptive execution has run)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["clean_to_monthly", "clean_points", "validate_observations", "check_constraints",
                                  "value_revisions", "ingest_payloads", "inflation_origin", "series_freshness",
                                  "audit_trail", "current_load_status", "upsert_observations"])
def test_no_python_in_batch_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_series_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.inflation_thermometer(spark, sf001))
    assert "PushedFilters: [IsNotNull(series_id), EqualTo(series_id,SP1)" in plan


def test_monthly_pipeline_shuffles_twice_and_prunes_columns(spark, sf001):
    df = jobs.clean_to_monthly(spark, sf001)
    df.collect()
    plan = _plan(df)
    # Two shuffles on the series keys.
    assert plan.count("Exchange hashpartitioning(series_id") == 2, plan
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "ReadSchema: struct<seq:bigint,series_id:string,raw_date:string,raw_value:string>" in plan


def test_keep_last_is_partially_aggregated(spark, sf001):
    plan = _plan(jobs.dedup_keep_last(spark, sf001))
    assert "partial_max_by" in plan


def test_reports_broadcast_the_period_dimension(spark, sf001):
    df = jobs.inflation_origin(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_merge_shuffles_each_side_once(spark, sf001):
    from indicio.operators import merge

    merged = merge.merge_batch(jobs.validate_observations(spark, sf001), jobs._t(spark, sf001, "observation"))
    merged.collect()
    plan = _plan(merged)
    # One exchange of the stored facts and one of the batch (its de-duplicating aggregate feeds the join).
    assert plan.count("Exchange hashpartitioning(period_id") == 2, plan
