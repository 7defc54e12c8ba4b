"""Steps kept as Parquet tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indicio.session import work_path

# Settings that hold while a step runs; versions of Spark that don't know them ignore them.
_SETTINGS = {
    # Deletes a step's shuffle files when the step ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Bounds what a task and its Python worker hold at once, however long the texts in a row are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a new folder that all executors reach and read them back.

    Later steps start from the files: nothing is computed twice, and a lost executor loses nothing.
    What the step shuffled is of no further use and goes at once, so steps don't add up on disk.
    """
    spark = rows.sparkSession
    path = work_path(spark, f"llm/{name}")
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    try:
        for key, value in _SETTINGS.items():
            spark.conf.set(key, value)
        rows.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)
