"""Small DataFrames built inside tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from indicio import schemas


def frame(spark, table_or_schema, rows):
    """A DataFrame of `rows` (tuples, decimals and dates as text) cast to a table's schema."""
    schema = schemas.BY_NAME.get(table_or_schema) if isinstance(table_or_schema, str) else table_or_schema
    text = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    return text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def period_rows(ids_and_dates):
    out = []
    for pid, date in ids_and_dates:
        y, m = int(date[:4]), int(date[5:7])
        out.append((str(pid), date, str(y), str(m), str((m - 1) // 3 + 1), date[:7]))
    return out


def d(x):
    return Decimal(x)
