"""Spark schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\d+\)|\w+)\s*(?:,|$)")


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(ddl: str) -> T.StructType:
    """A flat schema from 'name type, ...' text (usable before any session exists)."""
    return T.StructType([T.StructField(n, _type(t), True) for n, t in _FIELD.findall(ddl)])


# Inputs.
SERIES_CATALOG = _schema("series_id string, ord bigint, name string, category string")
API_POINTS = _schema("seq bigint, series_id string, raw_date string, raw_value string")
EXTRACT_ROWS = _schema(
    "row_no bigint, id_serie string, nombre_serie string, categoria string, fecha string, valor string"
)
API_PAYLOADS = _schema(
    "payload_id bigint, series_id string, start_date string, end_date string, "
    "fetched_at timestamp, http_status int, body string"
)
MONTHLY_BATCH = _schema("series_id string, period_date date, value decimal(28,10)")
DELETE_REQUESTS = _schema("observation_id bigint, requested_at timestamp, requested_by string")

# Warehouse tables.
PERIOD_DIM = _schema("period_id int, period_date date, year int, month int, quarter int, label string")
SERIES_DIM = _schema("series_id string, name string, unit string, frequency string, category string")
OBSERVATION = _schema(
    "observation_id bigint, period_id int, series_id string, value decimal(18,6), loaded_at timestamp"
)
AUDIT_LOG = _schema(
    "audit_id bigint, table_name string, operation_type string, record_pk string, "
    "description string, user_name string, event_time timestamp"
)
LOAD_AUDIT = _schema(
    "load_id bigint, series_id string, start_date date, end_date date, records_received bigint, "
    "records_inserted bigint, records_failed bigint, status string, error_message string, "
    "started_at timestamp, finished_at timestamp"
)

# The long CSV extract read as text.
LONG_CSV_TEXT = _schema("id_serie string, nombre_serie string, categoria string, fecha string, valor string")

BY_NAME = {
    "series_catalog": SERIES_CATALOG,
    "api_points": API_POINTS,
    "extract_rows": EXTRACT_ROWS,
    "api_payloads": API_PAYLOADS,
    "dated_points": API_POINTS,
    "dated_payloads": API_PAYLOADS,
    "monthly_batch": MONTHLY_BATCH,
    "delete_requests": DELETE_REQUESTS,
    "period_dim": PERIOD_DIM,
    "series_dim": SERIES_DIM,
    "observation": OBSERVATION,
    "audit_log": AUDIT_LOG,
    "load_audit": LOAD_AUDIT,
}

# The five stored base tables, in export order.
WAREHOUSE_TABLES = ("period_dim", "series_dim", "observation", "audit_log", "load_audit")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast `df` to the declared schema of table `name` (unknown names pass through)."""
    schema = BY_NAME.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark, name: str) -> DataFrame:
    return spark.createDataFrame([], BY_NAME[name])
