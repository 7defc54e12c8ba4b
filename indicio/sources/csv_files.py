"""The long CSV extract: writing it raw and cleaned, and reading it back in file order.

Writer options keep text exact: no trimming, quotes doubled (standard CSV),
null as an empty field and empty text as a quoted empty field. Values may
contain newlines, so reading uses ``multiLine`` (each file is then read by
one task; the writer spreads the rows over many part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicio import schemas

HEADER = ["id_serie", "nombre_serie", "categoria", "fecha", "valor"]

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is null and a quoted empty field ("") is
# empty text. The reader only keeps them apart when its null marker is not
# the empty string, so a NUL character (never present in the text) stands in.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as UTF-8 CSV with header into a new folder `path` (fails if it exists)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_sorted_csv(df: DataFrame, path: str, *order) -> None:
    """Write `df` sorted: range-partitioned on the order keys so part files follow each other."""
    df.orderBy(*order).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_long_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read long CSV files as text with ``row_no`` following file name order, then line order.

    ``row_no`` packs the rank of the file (among the few files read) into the
    high bits and the line's position inside its scan partition into the low
    bits, so it needs no global sort. A missing path raises.
    """
    raw = (
        spark.read.options(**READ_OPTIONS).schema(schemas.LONG_CSV_TEXT).csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"),
                F.monotonically_increasing_id().alias("_mono"))
    )
    files = raw.select("_file").distinct()
    ranked = files.select("_file", F.dense_rank().over(Window.orderBy("_file")).alias("_file_rank"))
    line = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return raw.join(ranked, "_file").select(
        (F.col("_file_rank").cast("bigint") * F.lit(1 << 34) + line).alias("row_no"), *HEADER)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files back as all-text rows (no order column)."""
    return spark.read.options(**READ_OPTIONS).schema(schemas.LONG_CSV_TEXT).csv(path)
