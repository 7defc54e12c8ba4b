"""The file flow: payloads -> raw long CSV (+ extraction summary) -> clean CSV.

Each output is written into a new version folder and committed, so a
replaced extract is never seen half written and nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio.operators import cleaning, summaries
from indicio.sources import commits, csv_files

RAW_CSV = "raw_csv"
CLEAN_CSV = "clean_csv"
SUMMARY = "extraction_summary"


@dataclass
class FileRun:
    raw_path: str
    clean_path: str | None = None
    stats: dict | None = None


def staged_extract(spark: SparkSession, payloads: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """The long extract with ISO dates in `fecha`, written once to `path` and read back.

    The lines, their sort and the summary all start from these files, so no body is parsed twice. An invalid
    point date fails here, before any line is written.
    """
    long = cleaning.with_iso_date(summaries.extract_long(payloads, catalog), "raw_date", "fecha")
    long.write.mode("errorifexists").parquet(path)
    return spark.read.schema(long.schema).parquet(path)


def write_raw_extract(points: DataFrame, path: str) -> None:
    """Write a staged extract as five-column CSV, series in catalog order, each in order of arrival.

    Later cleaning reads line order as arrival order: the last line of a series and date wins.
    """
    lines = points.orderBy("ord", "fetched_at", "payload_id", "position").select(
        F.col("series_id").alias("id_serie"), F.col("name").alias("nombre_serie"), F.col("category").alias("categoria"),
        "fecha", F.col("raw_value").alias("valor"))
    csv_files.write_csv(lines, path)


def extract_to_csv(spark: SparkSession, payloads: DataFrame, catalog: DataFrame, out_base: str,
                   start: str = cleaning.DEFAULT_START, end: str = cleaning.DEFAULT_END) -> FileRun:
    """Write the raw long CSV and the extraction summary as a new committed version.

    An invalid point date fails the write; the version is then never
    committed, so readers keep the previous output.
    """
    state, folder = commits.current(spark, out_base), commits.new_folder(out_base)
    raw_path, summary_path = f"{folder}/{RAW_CSV}", f"{folder}/{SUMMARY}"
    points = staged_extract(spark, payloads, catalog, f"{folder}/staging")
    write_raw_extract(points, raw_path)
    summaries.extraction_summary(points, start, end).write.mode("errorifexists").parquet(summary_path)
    commits.commit(spark, out_base, state.next({RAW_CSV: [raw_path], SUMMARY: [summary_path]}))
    return FileRun(raw_path)


def clean_csv(spark: SparkSession, rows: DataFrame, out_path: str, order_col: str = "row_no") -> dict:
    """Clean long rows, write them sorted as CSV, and return the cleaning figures.

    The text is parsed once: the cleaned rows, with the number of rows each stands for, are written beside the
    output, and both the figures and the sorted lines come from there.
    """
    counted = cleaning.counted_clean(cleaning.parse_long(rows, order_col), order_col)
    staging = f"{out_path}_counted"
    counted.write.mode("errorifexists").parquet(staging)
    counted = spark.read.schema(counted.schema).parquet(staging)
    out = counted.where(F.col("fecha").isNotNull()).select(
        "id_serie", "nombre_serie", "categoria",
        F.date_format("fecha", "yyyy-MM-dd").alias("fecha"),
        F.col("valor").cast("string").alias("valor"),
    )
    csv_files.write_sorted_csv(out, out_path, F.col("id_serie").asc_nulls_first(), F.col("fecha").asc())
    return cleaning.cleaning_figures(counted).first().asDict()


def extract_and_clean_files(spark: SparkSession, payloads: DataFrame, catalog: DataFrame,
                            out_base: str) -> tuple[DataFrame, dict]:
    """Payloads -> raw CSV -> clean CSV; returns the cleaned rows read back and the figures."""
    run = extract_to_csv(spark, payloads, catalog, out_base)
    raw = csv_files.read_long_csv(spark, run.raw_path)
    clean_path = f"{commits.new_folder(out_base)}/{CLEAN_CSV}"
    figures = clean_csv(spark, raw, clean_path)
    commits.commit(spark, out_base, commits.current(spark, out_base).next({CLEAN_CSV: [clean_path]}))
    return read_clean_csv(spark, clean_path), figures


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written clean CSV read back with its types (date, decimal(28,10))."""
    return csv_files.read_csv_text(spark, path).select(
        "id_serie", "nombre_serie", "categoria",
        F.to_date("fecha", "yyyy-MM-dd").alias("fecha"),
        F.col("valor").cast("decimal(28,10)").alias("valor"),
    )
