"""Prepares the documents of a corpus for training: filter, clean, deduplicate, pseudonymize, pack.

Each stage takes (spark, docs, data_dir) and returns what the next one works on. Between stages the rows
are written as Parquet and read again, so a lost executor never repeats an earlier stage.

Every stage takes an empty table, null, empty and very long texts, repeated rows, and columns of any further name,
which are passed on; what it does with them is stated below.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio.llm import line_quality, line_templates, ngram_join, packing, pseudonyms
from indicio.llm.queries import byte_vocabulary, line_model
from indicio.llm.staging import staged


def drop_boilerplate_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are long enough, don't repeat themselves, and consist mostly of content lines.

    Null and empty texts have no words and go. Repeated rows share one verdict.
    """
    return line_quality.keep_good(docs, line_model(spark, data_dir))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents of which nothing else is left.

    Null texts, and rows without an id, stay as they are. Rows with the same id lose the same lines.
    """
    own = "dropped_lines" in docs.columns  # a column of the caller, which is not to be replaced
    docs = docs.withColumnRenamed("dropped_lines", "callers dropped_lines") if own else docs
    rows = line_templates.drop_recurring_lines(docs).where("dropped_lines = 0 or text rlike '[^ \\t-\\r]'")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).withColumnRenamed(
        "callers dropped_lines", "dropped_lines")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without a word, null ones included, resemble nothing and stay, as do rows without an id.
    Repeated rows with one id stay together.
    """
    others = ngram_join.similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format; null and empty texts stay as they are.

    Without `PSEUDONYM_KEY` the key is a new random one that is kept nowhere: equal values get equal pseudonyms
    within the run, but other ones in the next.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymize(docs, key).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into pieces of at most 1024 tokens and pack those into sequences.

    Null and empty texts consist of the end token alone. Repeated rows are packed each on its own.
    """
    return packing.pack_documents(docs, byte_vocabulary(), end_id=2)


STAGES = [
    ("quality rules", drop_boilerplate_documents),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("PII", pseudonymize),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
