"""Cleaning raw points: range selection, date and value parsing, keep-last
deduplication, gap filling and monthly means.

The step order is part of the meaning: drop unreadable dates, deduplicate,
fill, and only then average.

Scale notes. Deduplication is a grouped ``max_by``, which Spark combines on
the map side, so a series re-fetched thousands of times shuffles one row per
(series, date) per map task instead of every copy, and a hot series is
reduced on every mapper. After it a series holds at most one row per calendar
day, which bounds the per-series fill window no matter how many raw rows the
series had. The monthly mean then groups on (series, month) and reuses the
window's partitioning, so the whole chain is two shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicio.functions.parsing import (
    parse_dmy_date,
    parse_iso_date,
    quantize,
    strip_space,
    to_number,
)

DEFAULT_START = "2022-01-01"
DEFAULT_END = "2024-12-31"


# ---------------------------------------------------------------------------
# Range, dates and values
# ---------------------------------------------------------------------------

def drop_bad_dates(points: DataFrame, date_col: str = "raw_date", out_col: str = "obs_date") -> DataFrame:
    """Parse day/month/year text leniently and drop rows whose date cannot be read."""
    return (
        points.withColumn(out_col, parse_dmy_date(date_col))
        .where(F.col(out_col).isNotNull())
    )


def select_range(points: DataFrame, catalog: DataFrame, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Points of catalog series (exact id match) dated within [start, end], both inclusive."""
    dated = drop_bad_dates(points)
    in_range = dated.where(F.col("obs_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return in_range.join(catalog.select("series_id"), "series_id", "left_semi")


def with_iso_date(points: DataFrame, date_col: str = "raw_date", out_col: str = "iso_date") -> DataFrame:
    """Rewrite day/month/year text as yyyy-MM-dd; reading an unreadable date's new text fails."""
    parsed = parse_dmy_date(date_col)
    iso = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid day/month/year date: "),
                               F.coalesce(F.col(date_col), F.lit("<null>")))),
    ).otherwise(F.date_format(parsed, "yyyy-MM-dd"))
    return points.withColumn(out_col, iso.cast("string"))


def normalize_dates(points: DataFrame, date_col: str = "raw_date", out_col: str = "iso_date") -> DataFrame:
    """As `with_iso_date`, but any unreadable date fails the job even if the new text is never read.

    The check is a row filter, which column pruning cannot remove.
    """
    return with_iso_date(points, date_col, out_col).where(F.col(out_col).isNotNull())


def coerce_values(points: DataFrame, raw_col: str = "raw_value", out_col: str = "value") -> DataFrame:
    """Raw value text to decimal(28,10); unreadable text becomes null and the row stays."""
    return points.withColumn(out_col, to_number(raw_col))


def trim_text(rows: DataFrame, columns: tuple[str, ...] = ("id_serie", "nombre_serie", "categoria")) -> DataFrame:
    """Strip white space from column names and from the id, name and category text."""
    renamed = rows.toDF(*[c.strip() for c in rows.columns])
    return renamed.select(
        [strip_space(c).alias(c) if c in columns else F.col(c) for c in renamed.columns]
    )


# ---------------------------------------------------------------------------
# Keep-last deduplication
# ---------------------------------------------------------------------------

def keep_last(df: DataFrame, keys: list[str], order_col: str, carry: list[str]) -> DataFrame:
    """One row per `keys`: the row with the largest `order_col`, kept even if its values are null.

    A grouped ``max_by`` is partially aggregated before the shuffle, so a key
    fetched many times costs one shuffled row per map task, and a hot key is
    combined on every mapper instead of in one reducer. `order_col` must be
    unique within a key, so every ``max_by`` picks the same row.
    """
    order = F.col(order_col)
    return df.groupBy(*keys).agg(
        F.max(order).alias(order_col),
        *[F.max_by(c, order).alias(c) for c in carry],
    )


def dedup_keep_last(points: DataFrame) -> DataFrame:
    """Per (series_id, obs_date) the last-arriving row (largest seq)."""
    return keep_last(points, ["series_id", "obs_date"], "seq", ["value"])


# ---------------------------------------------------------------------------
# Gap filling
# ---------------------------------------------------------------------------

def fill_gaps(df: DataFrame, keys: list[str], order_col: str, value_col: str, *,
              forward: bool = True, backward: bool = True) -> DataFrame:
    """Fill null `value_col` within each `keys` group in `order_col` order; add ``imputed``.

    Forward: the latest earlier number, however far back. Backward (after the
    forward pass): the earliest later number, which only reaches leading gaps,
    so it is the group's first number. Rows must be unique per (keys,
    order_col); after keep-last deduplication on a date that bounds a group
    by the number of calendar days it spans, whatever the raw volume, so one
    window partition per series stays small. Null keys form one group.
    """
    value = F.col(value_col)
    ordered = Window.partitionBy(*keys).orderBy(order_col)
    filled: Column = value
    if forward:
        filled = F.coalesce(value, F.last(value, ignorenulls=True)
                            .over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    if backward:
        filled = F.coalesce(filled, F.first(value, ignorenulls=True)
                            .over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return df.withColumn("imputed", value.isNull() & filled.isNotNull()).withColumn(value_col, filled)


def forward_fill(deduped: DataFrame) -> DataFrame:
    """Fill each null value from the latest earlier value of the same series."""
    out = fill_gaps(deduped, ["series_id"], "obs_date", "value", backward=False)
    return out.select("seq", "series_id", "obs_date", "value", "imputed")


def backward_fill(deduped: DataFrame) -> DataFrame:
    """Forward fill, then fill leading gaps from the earliest later value of the series."""
    out = fill_gaps(deduped, ["series_id"], "obs_date", "value")
    return out.select("seq", "series_id", "obs_date", "value", "imputed")


def drop_unfilled(filled: DataFrame) -> DataFrame:
    """Drop rows still null after both fills (series that never had a number)."""
    return filled.where(F.col("value").isNotNull())


# ---------------------------------------------------------------------------
# Monthly means
# ---------------------------------------------------------------------------

def monthly_mean(filled: DataFrame, keys: tuple[str, ...] = ("series_id",), date_col: str = "obs_date",
                 value_col: str = "value") -> DataFrame:
    """Unweighted mean per key and calendar month, dated on the first of the month.

    The mean is exact (decimal sum over at most one value per day) and
    rounded half away from zero to six places. Grouping on the fill's window
    key plus the month reuses the fill's partitioning: no extra shuffle.
    """
    month = F.trunc(date_col, "month").alias("period_date")
    return (
        filled.groupBy(*keys, month)
        .agg(F.avg(value_col).alias("_mean"), F.count(F.lit(1)).alias("n_points"))
        .select(*keys, "period_date", F.round("_mean", 6).cast("decimal(28,6)").alias("value"), "n_points")
    )


def points_to_monthly(points: DataFrame, seq_col: str = "seq", start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Raw points (series_id, seq, raw_date, raw_value) to monthly values of all series.

    Unreadable dates are dropped (and, given a range, dates outside it),
    values coerced, the last arrival kept per series and date, gaps filled
    both ways, series without any number dropped, and the exact monthly mean
    narrowed to decimal(18,6) (null on overflow). `seq_col` may be any
    orderable column, a struct included.
    """
    dated = drop_bad_dates(points)
    if start is not None and end is not None:
        dated = dated.where(F.col("obs_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    parsed = coerce_values(dated)
    deduped = keep_last(parsed.select("series_id", "obs_date", seq_col, "value"),
                        ["series_id", "obs_date"], seq_col, ["value"])
    return latest_to_monthly(deduped)


def latest_to_monthly(points: DataFrame) -> DataFrame:
    """Monthly values from one point per series and date (series_id, obs_date, value)."""
    filled = drop_unfilled(fill_gaps(points, ["series_id"], "obs_date", "value"))
    monthly = monthly_mean(filled)
    return monthly.select("series_id", "period_date", quantize("value").alias("value"))


def clean_to_monthly(api_points: DataFrame) -> DataFrame:
    """Monthly mean value per series and calendar month from raw API points."""
    return points_to_monthly(api_points.select("series_id", "seq", "raw_date", "raw_value"))


# ---------------------------------------------------------------------------
# The long CSV extract
# ---------------------------------------------------------------------------

LONG_COLUMNS = ["id_serie", "nombre_serie", "categoria", "fecha", "valor"]


def parse_long(rows: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Long extract rows with trimmed text, ISO dates (null when unreadable) and coerced values."""
    trimmed = trim_text(rows)
    return trimmed.select(
        order_col,
        "id_serie",
        "nombre_serie",
        "categoria",
        parse_iso_date("fecha").alias("fecha"),
        to_number("valor").alias("valor"),
    )


def counted_clean(parsed: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Parsed rows as one cleaned row per (id, date), each with the number of rows it stands for.

    The last row per (id, date) by `order_col` is kept, and values are filled forward, then backward, within each id.
    A series without any number stays, with nulls. A null id is a series of its own. Rows without a
    readable date are counted in a row of their id without date, value or effect on the fills.
    """
    order = F.col(order_col)
    value = F.when(F.col("fecha").isNotNull(), F.max_by("valor", order))
    kept = parsed.groupBy("id_serie", "fecha").agg(
        *[F.max_by(c, order).alias(c) for c in ("nombre_serie", "categoria")], value.alias("valor"),
        F.count(F.lit(1)).alias("received"))
    return fill_gaps(kept, ["id_serie"], "fecha", "valor").select(*LONG_COLUMNS, "imputed", "received")


def cleaning_figures(counted: DataFrame) -> DataFrame:
    """One row of counts over the result of `counted_clean`.

    rows_in, bad_dates (unreadable fecha), duplicates_removed, values_imputed
    (nulls after deduplication minus nulls after the fills) and rows_out.
    """
    dated = F.col("fecha").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counted.agg(
        total("received").alias("rows_in"),
        total(F.when(~dated, F.col("received"))).alias("bad_dates"),
        total(F.when(dated, F.col("received") - 1)).alias("duplicates_removed"),
        F.count_if(dated & F.col("imputed")).alias("values_imputed"),
        F.count_if(dated).alias("rows_out"),
    )


def clean_points(extract_rows: DataFrame) -> DataFrame:
    """The cleaned long extract: one row per (id_serie, fecha)."""
    return counted_clean(parse_long(extract_rows)).where(F.col("fecha").isNotNull()).select(*LONG_COLUMNS)


def sort_points(clean: DataFrame) -> DataFrame:
    """Cleaned points ordered by id (binary order, nulls first), then date."""
    return clean.orderBy(F.col("id_serie").asc_nulls_first(), F.col("fecha").asc())


def cleaning_stats(rows: DataFrame, order_col: str = "row_no") -> DataFrame:
    """The figures of cleaning the long extract, from one pass over it."""
    return cleaning_figures(counted_clean(parse_long(rows, order_col), order_col))
