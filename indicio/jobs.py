"""Ready-to-run jobs, one per supported query: each takes (spark, data_dir).

`data_dir` is a folder of ``<table>.parquet`` inputs. Jobs that write keep
their output in a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Optional
keyword parameters carry the documented defaults.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio import schemas
from indicio.operators import cleaning, dimensions, history, loads, merge, quality, reports, requests, summaries, trends
from indicio.plans import export as export_plan
from indicio.plans import files as file_plan
from indicio.plans import load as load_plan
from indicio.plans.refresh import ALL_DATES
from indicio.plans.refresh import refresh_warehouse as refresh
from indicio.plans.repair import delete_facts
from indicio.plans.repair import repair_warehouse as repair
from indicio.plans.upsert import upsert_batch
from indicio.plans.warehouse import Warehouse, write_parquet
from indicio.session import work_path
from indicio.sources import csv_files, documents, payloads
from indicio.sources.tables import read_table

log = logging.getLogger(__name__)

# Run time stamped on facts, change-log rows and load records when none is given.
DEFAULT_RUN_TS = "2027-01-01 00:00:00"
START, END = cleaning.DEFAULT_START, cleaning.DEFAULT_END


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _warehouse(spark: SparkSession, data_dir: str, folder: str | None) -> Warehouse:
    """The warehouse in `folder`, which starts as the given tables; a new one without a folder."""
    return Warehouse(spark, folder or work_path(spark, "warehouse"), data_dir)


def _ts(run_ts: str) -> F.Column:
    return F.to_timestamp(F.lit(run_ts))


def _parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """api_points with readable dates and coerced values."""
    pts = _t(spark, data_dir, "api_points")
    return cleaning.coerce_values(cleaning.drop_bad_dates(pts)).select("seq", "series_id", "obs_date", "value")


# ----------------------------------------------------------------- sources

def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points of the first series of every usable landed response."""
    return payloads.ingest_payloads(_t(spark, data_dir, "api_payloads"))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that give no point, with the first reason, for refetching."""
    return payloads.payload_quarantine(_t(spark, data_dir, "api_payloads"))


def fetch_plan(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Date ranges of catalog series that still have to be requested."""
    return requests.fetch_plan(_t(spark, data_dir, "api_payloads"), _t(spark, data_dir, "series_catalog"), start, end)


def extract_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of catalog series with the series' name and category."""
    out = summaries.extract_long(_t(spark, data_dir, "api_payloads"), _t(spark, data_dir, "series_catalog"))
    return out.drop("fetched_at", "ord")


def extraction_summary(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Per catalog series: point count and first and last point by arrival, as raw text."""
    points = summaries.extract_long(_t(spark, data_dir, "api_payloads"), _t(spark, data_dir, "series_catalog"))
    return summaries.extraction_summary(points, start, end)


def write_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw long CSV (ISO dates, value text untouched) and return it read back."""
    out = work_path(spark, "raw_csv")
    points = file_plan.staged_extract(spark, _t(spark, data_dir, "dated_payloads"), _t(spark, data_dir, "series_catalog"),
                                      f"{out}/staging")
    file_plan.write_raw_extract(points, f"{out}/csv")
    return csv_files.read_csv_text(spark, f"{out}/csv")


def extract_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw long CSV and extraction summary as a committed version; return the CSV rows."""
    base = work_path(spark, "extract")
    run = file_plan.extract_to_csv(spark, _t(spark, data_dir, "dated_payloads"),
                                   _t(spark, data_dir, "series_catalog"), base)
    return csv_files.read_csv_text(spark, run.raw_path)


def extract_and_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads to raw CSV to cleaned CSV; return the cleaned rows."""
    cleaned, figures = file_plan.extract_and_clean_files(spark, _t(spark, data_dir, "dated_payloads"),
                                                         _t(spark, data_dir, "series_catalog"),
                                                         work_path(spark, "files"))
    log.info("cleaning figures: %s", figures)
    return cleaned


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written lines read back as text, in file order (part files by name, then line)."""
    out = work_path(spark, "clean_csv")
    log.info("cleaning figures: %s", file_plan.clean_csv(spark, _t(spark, data_dir, "extract_rows"), out))
    return csv_files.read_long_csv(spark, out).orderBy("row_no").drop("row_no")


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the long extract, write it as sorted CSV and return the cleaned rows."""
    out = work_path(spark, "clean_points")
    log.info("cleaning figures: %s", file_plan.clean_csv(spark, _t(spark, data_dir, "extract_rows"), out))
    return file_plan.read_clean_csv(spark, out)


# ----------------------------------------------------------------- cleaning

def select_range(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Points of catalog series dated inside an inclusive range."""
    out = cleaning.select_range(_t(spark, data_dir, "api_points"), _t(spark, data_dir, "series_catalog"),
                                start, end)
    return out.select("seq", "series_id", "obs_date", "raw_value")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long extract with id, name and category trimmed."""
    return cleaning.trim_text(_t(spark, data_dir, "extract_rows"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day/month/year dates rewritten as ISO text; any unreadable date fails the job."""
    out = cleaning.normalize_dates(_t(spark, data_dir, "dated_points"))
    return out.select("seq", "series_id", "iso_date", "raw_value")


def drop_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose day/month/year date can be read, with the parsed date."""
    out = cleaning.drop_bad_dates(_t(spark, data_dir, "api_points"))
    return out.select("seq", "series_id", "obs_date", "raw_value")


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with their value text read as decimal(28,10) (null when unreadable)."""
    out = cleaning.coerce_values(_t(spark, data_dir, "api_points"))
    return out.select("seq", "series_id", "raw_date", "value")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving point per series and date."""
    out = cleaning.dedup_keep_last(_parsed_points(spark, data_dir))
    return out.select("seq", "series_id", "obs_date", "value")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated points with gaps filled from the latest earlier value."""
    return cleaning.forward_fill(cleaning.dedup_keep_last(_parsed_points(spark, data_dir)))


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled points with leading gaps filled from the earliest later value."""
    return cleaning.backward_fill(cleaning.dedup_keep_last(_parsed_points(spark, data_dir)))


def drop_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled points without the rows still missing (series with no number)."""
    return cleaning.drop_unfilled(backward_fill(spark, data_dir))


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly means of the filled points, with the number of points averaged."""
    return cleaning.monthly_mean(drop_unfilled(spark, data_dir))


def clean_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean value per series and calendar month from raw points."""
    return cleaning.clean_to_monthly(_t(spark, data_dir, "api_points"))


def sort_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned long extract ordered by id (binary, nulls first) then date."""
    return cleaning.sort_points(cleaning.clean_points(_t(spark, data_dir, "extract_rows")))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, bad dates, duplicates removed, values imputed and rows out of cleaning."""
    return cleaning.cleaning_stats(_t(spark, data_dir, "extract_rows"))


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dates whose value was revised between re-fetches."""
    return history.value_revisions(_t(spark, data_dir, "api_points"))


# ----------------------------------------------------------------- dimensions

def _batch_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.distinct_months(clean_to_monthly(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of data per catalog series; fails when no series has any."""
    return summaries.series_coverage(clean_to_monthly(spark, data_dir), _t(spark, data_dir, "series_catalog"))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months present in the monthly values."""
    return _batch_months(spark, data_dir)


def series_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog series with unit and frequency derived from the category."""
    return dimensions.series_attributes(_t(spark, data_dir, "series_catalog"))


def period_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each month present in the monthly values."""
    return dimensions.period_attributes(_batch_months(spark, data_dir))


def seed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series dimension plus catalog series it lacks."""
    return dimensions.seed_series(_t(spark, data_dir, "series_catalog"), _t(spark, data_dir, "series_dim"))


def seed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period dimension plus the months it lacks, numbered in date order."""
    return dimensions.seed_periods(_batch_months(spark, data_dir), _t(spark, data_dir, "period_dim"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the monthly values absent from the period dimension."""
    return dimensions.missing_months(_batch_months(spark, data_dir), _t(spark, data_dir, "period_dim"))


def seeding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and existing rows per dimension when seeding."""
    return dimensions.seeding_stats(_t(spark, data_dir, "series_catalog"), _t(spark, data_dir, "series_dim"),
                                    clean_to_monthly(spark, data_dir), _t(spark, data_dir, "period_dim"))


def resolve_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period id of each incoming monthly value (null when unknown)."""
    out = dimensions.resolve_periods(_t(spark, data_dir, "monthly_batch"), _t(spark, data_dir, "period_dim"))
    return out.select("series_id", "period_date", "period_id", "matched")


# ----------------------------------------------------------------- upsert and audit

def quantize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming values narrowed to decimal(18,6), null when they do not fit."""
    return merge.quantize_values(_t(spark, data_dir, "monthly_batch"))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming values with the reason of the first guard they fail."""
    return merge.validate_observations(_t(spark, data_dir, "monthly_batch"), _t(spark, data_dir, "period_dim"),
                                       _t(spark, data_dir, "series_dim"))


def _materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as a staging table in the shared folder and read it back (lineage cut).

    Unlike ``checkpoint()``, which computes the plan once to count and again
    to save, this runs the plan a single time.
    """
    return write_parquet(df, work_path(df.sparkSession, "staging"))


def _upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    _, changes = merge.upsert_plan(
        _t(spark, data_dir, "monthly_batch"), _t(spark, data_dir, "period_dim"),
        _t(spark, data_dir, "series_dim"), _t(spark, data_dir, "series_catalog"),
        _t(spark, data_dir, "observation"), _t(spark, data_dir, "audit_log"), materialize=_materialize)
    return changes


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts of the upsert with their ids."""
    return merge.assign_keys(_upsert(spark, data_dir))


def upsert_observations(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS,
                        warehouse: str | None = None) -> DataFrame:
    """Merge the incoming batch into a warehouse and return its new fact table."""
    run = upsert_batch(_warehouse(spark, data_dir, warehouse), _t(spark, data_dir, "monthly_batch"),
                       _t(spark, data_dir, "series_catalog"), run_ts)
    return run.facts


def _change_audit(spark: SparkSession, data_dir: str, run_ts: str) -> DataFrame:
    return merge.change_audit(_upsert(spark, data_dir), _t(spark, data_dir, "series_catalog"),
                              _t(spark, data_dir, "audit_log"), _ts(run_ts))


def audit_inserts(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Change-log rows for facts the upsert inserts."""
    return _change_audit(spark, data_dir, run_ts).where(F.col("operation_type") == "INSERT")


def audit_updates(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Change-log rows for facts whose value the upsert changes."""
    return _change_audit(spark, data_dir, run_ts).where(F.col("operation_type") == "UPDATE")


def audit_deletes(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS,
                  warehouse: str | None = None) -> DataFrame:
    """Delete the requested facts in a new warehouse version; return the change-log rows."""
    return delete_facts(_warehouse(spark, data_dir, warehouse), _t(spark, data_dir, "delete_requests"), run_ts)


# ----------------------------------------------------------------- loads

def open_loads(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS, start: str = START,
               end: str = END, warehouse: str | None = None) -> DataFrame:
    """Append RUNNING load records for every catalog series to a warehouse's load log."""
    return load_plan.open_in_warehouse(_warehouse(spark, data_dir, warehouse), _t(spark, data_dir, "series_catalog"),
                                       run_ts, start, end)


def close_loads(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS,
                warehouse: str | None = None) -> DataFrame:
    """Open a warehouse's loads and append their closed records, with counts and status from the batch."""
    target = _warehouse(spark, data_dir, warehouse)
    opened = load_plan.open_in_warehouse(target, _t(spark, data_dir, "series_catalog"), run_ts)
    closed = load_plan.close_in_warehouse(target, opened, _t(spark, data_dir, "monthly_batch"), run_ts)
    return closed.select("load_id", "series_id", "records_received", "records_inserted", "records_failed",
                         "status", "error_message", "finished_at")


def current_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every load in the append-only load log."""
    return loads.current_load_status(_t(spark, data_dir, "load_audit"))


def daily_load_totals(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Inserted and failed totals over the loads started on one day."""
    return loads.daily_load_totals(_t(spark, data_dir, "load_audit"), day)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed loads whose counts or status break the load rules."""
    return loads.load_reconciliation(_t(spark, data_dir, "load_audit"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows breaking key, unique, foreign-key, not-null or length rules."""
    return quality.check_constraints({n: _t(spark, data_dir, n) for n in schemas.WAREHOUSE_TABLES})


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: usable facts, latest month and latest load outcome."""
    return summaries.series_freshness(_t(spark, data_dir, "series_dim"), _t(spark, data_dir, "observation"),
                                      _t(spark, data_dir, "period_dim"), _t(spark, data_dir, "load_audit"))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log parsed into typed change records."""
    return history.audit_trail(_t(spark, data_dir, "audit_log"))


def facts_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Each fact's value as of a past time, rebuilt from the change log."""
    return history.facts_as_of(_t(spark, data_dir, "audit_log"), as_of)


def unlogged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose stored state the change log does not explain."""
    return history.unlogged_changes(_t(spark, data_dir, "observation"), _t(spark, data_dir, "audit_log"))


def suspect_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received values far out of line with the points around them."""
    return history.suspect_points(_t(spark, data_dir, "api_points"))


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts that disagree with the values recomputed from the received points."""
    return summaries.warehouse_drift(_t(spark, data_dir, "api_points"), *_facts(spark, data_dir))


def repair_warehouse(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS, warehouse: str | None = None) -> DataFrame:
    """Remove the facts that break a rule from a warehouse, keep them apart, and return the others."""
    return repair(_warehouse(spark, data_dir, warehouse), run_ts).facts


# ----------------------------------------------------------------- warehouse load

def load_warehouse(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS, start: str = START,
                   end: str = END, warehouse: str | None = None) -> DataFrame:
    """Load landed payloads into a new warehouse version; return the closed load records."""
    run = load_plan.load_warehouse(_warehouse(spark, data_dir, warehouse), _t(spark, data_dir, "api_payloads"),
                                   _t(spark, data_dir, "series_catalog"), run_ts, start, end)
    return run.result


def refresh_warehouse(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS, start: str = ALL_DATES[0],
                      end: str = ALL_DATES[1], warehouse: str | None = None) -> DataFrame:
    """Load payloads, export the tables and publish the reports of one warehouse; documents per collection."""
    return refresh(_warehouse(spark, data_dir, warehouse), _t(spark, data_dir, "api_payloads"),
                   _t(spark, data_dir, "series_catalog"), run_ts, start, end)


# ----------------------------------------------------------------- reports

def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "observation"), _t(spark, data_dir, "period_dim")


def series_slice(spark: SparkSession, data_dir: str, series_id: str = reports.HEADLINE) -> DataFrame:
    """One series' facts with calendar attributes."""
    return reports.series_slice(*_facts(spark, data_dir), series_id)


def series_pair(spark: SparkSession, data_dir: str, series_a: str = reports.HEADLINE,
                series_b: str = reports.CORE) -> DataFrame:
    """Two series aligned month by month."""
    return reports.series_pair(*_facts(spark, data_dir), series_a, series_b)


def inflation_thermometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline index, growth since the 2018 base and an alert label per month."""
    return reports.inflation_thermometer(*_facts(spark, data_dir))


def purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation-indexed unit value and what ten pesos buy in it per month."""
    return reports.purchasing_power(*_facts(spark, data_dir))


def savings_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treasury bill rate beside the price index, with savings advice per month."""
    return reports.savings_advice(*_facts(spark, data_dir))


def currency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pesos per dollar and US cents per peso per month."""
    return reports.currency_strength(*_facts(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average index per month of the year, most expensive first."""
    return reports.seasonal_profile(*_facts(spark, data_dir))


def inflation_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline against core index per month, telling volatile from structural inflation."""
    return reports.inflation_origin(*_facts(spark, data_dir))


def inflation_rate(spark: SparkSession, data_dir: str, series_id: str = reports.HEADLINE) -> DataFrame:
    """Year-over-year change of a price index per month."""
    return reports.inflation_rate(*_facts(spark, data_dir), series_id)


def real_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treasury bill rate minus yearly inflation per month."""
    return reports.real_interest_rate(*_facts(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load of the catalog's series over time."""
    return loads.load_history(_t(spark, data_dir, "load_audit"), _t(spark, data_dir, "series_catalog"))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, average and extremes per series and year, with the change from the year before."""
    return reports.annual_summary(*_facts(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next twelve months of every stored series, with the error measured on its last twelve."""
    return trends.series_forecast(*_facts(spark, data_dir))


def leading_indicators(spark: SparkSession, data_dir: str, target: str = reports.HEADLINE) -> DataFrame:
    """Series whose changes come before those of the headline index, by months of lead."""
    return trends.leading_indicators(_t(spark, data_dir, "api_points"), target)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each stored series' span."""
    return summaries.series_gaps(*_facts(spark, data_dir))


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six reports as views and count the rows of each."""
    return reports.report_views(spark, *_facts(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str, report: str = "inflation_thermometer",
                   n: int = 15) -> DataFrame:
    """The first n rows of a report in display order; an unknown report gives no rows."""
    obs, period = _facts(spark, data_dir)
    build = reports.REPORTS.get(report)
    if build is None:
        return spark.createDataFrame([], "position int, remaining bigint")
    return reports.report_preview(build(obs, period), report, n)


# ----------------------------------------------------------------- documents

def to_documents(spark: SparkSession, data_dir: str, table: str = "observation") -> DataFrame:
    """A table's rows in document form (decimals as doubles, dates as timestamps)."""
    return documents.to_documents(_t(spark, data_dir, table))


def export_table(spark: SparkSession, data_dir: str, table: str = "observation") -> DataFrame:
    """Export one table as a document collection and return it read back."""
    base = work_path(spark, "export")
    df = _t(spark, data_dir, table)
    documents.export_collections(spark, base, {table: df}, keep_current=True, strict=True)
    folder = documents.current_collections(spark, base).get(table)
    schema = documents.document_schema(df)
    if folder is None:
        return spark.createDataFrame([], schema)
    return documents.read_collection(spark, folder, schema)


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every warehouse table as collections; return the manifest."""
    tables = {n: partial(_t, spark, data_dir, n) for n in schemas.WAREHOUSE_TABLES}
    return export_plan.export_warehouse(spark, tables, work_path(spark, "export"))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse and count the documents of each collection."""
    return export_warehouse(spark, data_dir)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports as collections; return documents per collection."""
    return export_plan.publish_reports(spark, *_facts(spark, data_dir), work_path(spark, "reports"))


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports and return rows shown and not shown per report."""
    obs, period = _facts(spark, data_dir)
    base = work_path(spark, "reports")
    export_plan.publish_reports(spark, obs, period, base)
    return export_plan.dashboard(spark, base)


# ----------------------------------------------------------------- streams

def _stream_source(data_dir: str, table: str) -> str:
    """A glob matching the table's Parquet file or folder (a file stream needs a pattern or folder)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means kept current from a stream of landed payloads."""
    from indicio.streaming import jobs as streams

    return streams.stream_payload_ingest(spark, _stream_source(data_dir, "api_payloads"),
                                         work_path(spark, "stream_payloads"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day load counts and totals kept current from the load log stream."""
    from indicio.streaming import jobs as streams

    return streams.stream_load_monitor(spark, _stream_source(data_dir, "load_audit"),
                                       work_path(spark, "stream_loads"))


def stream_audit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per day and operation kept current from the change-log stream."""
    from indicio.streaming import jobs as streams

    return streams.stream_audit_feed(spark, _stream_source(data_dir, "audit_log"),
                                     work_path(spark, "stream_audit"))


def stream_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of monthly values to the facts; return the final fact table."""
    from indicio.streaming import jobs as streams

    root = work_path(spark, "stream_upsert")
    warehouse = Warehouse(spark, f"{root}/warehouse", data_dir)
    return streams.stream_upsert_batches(spark, _stream_source(data_dir, "monthly_batch"), warehouse,
                                         _t(spark, data_dir, "series_catalog"), f"{root}/checkpoint")
