"""An exactly-once ``foreachBatch`` sink for update-mode streams.

Each micro-batch's rows are written once to a new folder and committed together with the batch's number, so a
batch replayed after a restart is recognized and skipped, and one that died before its commit is never
seen. Given its keys, the sink merges its parts into the latest row per key whenever there are too many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio.sources import commits

UPDATES = "updates"
ORDER_COL = "_commit"


def stream_id(spark: SparkSession, checkpoint: str | None) -> str:
    """The id that Spark gave a stream's checkpoint; batch numbers start anew with each."""
    return "direct" if checkpoint is None else spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


class UpdateLog:
    def __init__(self, spark: SparkSession, root: str, keys: list[str] | None = None, checkpoint: str | None = None,
                 compact_every: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.checkpoint = checkpoint
        self.compact_every = compact_every
        self._stream: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch once; returns False when it was already committed."""
        self._stream = self._stream or stream_id(self.spark, self.checkpoint)
        state = commits.current(self.spark, self.root)
        done = state.info.get("batches", {})
        if batch_id <= done.get(self._stream, -1):
            return False
        folder = commits.new_folder(self.root)
        df.withColumn(ORDER_COL, F.lit(state.number + 1).cast("bigint")).write.parquet(f"{folder}/part")
        parts = [*state.tables.get(UPDATES, []), f"{folder}/part"]
        if self.keys and len(parts) > self.compact_every:
            self._latest(self.spark.read.parquet(*parts), self.keys).write.parquet(f"{folder}/merged")
            parts = [f"{folder}/merged"]
        commits.commit(self.spark, self.root, state.next({UPDATES: parts}, batches={**done, self._stream: batch_id}))
        return True

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    @staticmethod
    def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
        row = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), F.col(ORDER_COL))
        return rows.groupBy(*keys).agg(row.alias("_row")).select(*keys, "_row.*")

    def rows(self) -> DataFrame | None:
        """Every committed row not yet merged away, or None before the first batch."""
        parts = commits.current(self.spark, self.root).tables.get(UPDATES)
        return self.spark.read.parquet(*parts) if parts else None

    def latest(self, keys: list[str], columns: list[str]) -> DataFrame | None:
        """Value of `columns` per key in the latest committed batch that has the key."""
        rows = self.rows()
        return None if rows is None else self._latest(rows, keys).select(*keys, *columns)
