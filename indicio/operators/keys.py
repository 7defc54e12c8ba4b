"""Consecutive surrogate keys without a single-task window over the facts.

New ids must be ``base + 1, base + 2, ...`` without gaps, in a fixed order
(for facts: series catalog order, then month). A global ``row_number`` would
pull every row through one task. Instead rows are counted per group (one
row per series, a dimension-sized table), a running sum over those counts
gives each group its offset, and ``row_number`` runs inside each group in
parallel. The one unpartitioned window sees one row per group, never the
facts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, id_col: str, base: Column, group_cols: list[str],
                group_order: list[Column], row_order: list[Column],
                group_attrs: tuple[str, ...] = ()) -> DataFrame:
    """Add `id_col` = base + position of the row in (group_order, row_order) order.

    `base` is a scalar column (for example :func:`max_id` of the stored ids);
    `group_order` are expressions over `group_cols` and `group_attrs`
    (columns constant within a group) that order the groups.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                         *[F.first(a).alias(a) for a in group_attrs])
    before = Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols).orderBy(*row_order)
    return (
        df.join(offsets, group_cols, "inner")
        .withColumn(id_col, (base + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_offset")
    )


def max_id(df: DataFrame, col: str | Column) -> Column:
    """The largest value of `col` (0 when empty) as a scalar subquery column.

    Spark runs the aggregate once (partial max per task, then one row) and
    substitutes the value; no join is needed to use it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.coalesce(F.max(c), F.lit(0)).cast("bigint")).scalar()


def count_rows(df: DataFrame) -> Column:
    """Row count of `df` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()
