"""Reading the warehouse's Parquet tables by name.

Tables are read lazily with ``spark.read.parquet`` so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicio import schemas

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table from a folder of ``<name>.parquet`` files, cast to its declared schema."""
    return schemas.conform(spark.read.parquet(table_path(data_dir, name)), name)
