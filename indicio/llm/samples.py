"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """Whole texts of at most `per_class` labelled documents of each class, as columns text, label, weight.

    The weight is the number of labelled documents that a row stands for.
    Documents are taken in the order of a hash of their id, so a rerun draws the same ones. Rows
    without an id or with another label than 0 or 1 don't count; of several labels for one document
    the largest does. Only the ids and labels are shuffled, and the ids that are broadcast are at
    most twice `per_class`.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(
        known.where("label = 1").orderBy(*order).limit(per_class))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = texts.toPandas().sort_values("doc_id", ignore_index=True)
    found["weight"] = found["label"].map(totals) / found.groupby("label")["label"].transform("size")
    return found[["text", "label", "weight"]]
