"""One job per operator over a folder of tables, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicio.llm import line_quality, line_templates, merge_pieces, neighbour_graph, neighbour_vote, ngram_join, packing, prefix_pieces, pseudonyms, toxic_spans
from indicio.llm.samples import labelled_sample

# Labelled documents of each class that a classifier is fitted on.
SAMPLE = 1500


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    """Documents kept from every fit, a fixed quarter by the hash of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the model learns from documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    sample = labelled_sample(documents, labels, "toxic", SAMPLE)
    model = toxic_spans.fit(sample["text"].tolist(), sample["label"].to_numpy(), sample["weight"].to_numpy())
    return toxic_spans.tag_documents(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic_tokens", "spans")


def quality_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by its nearest labelled neighbours, none of them held out."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    sample = labelled_sample(documents, labels, "quality", SAMPLE)
    model = neighbour_vote.fit(sample["text"].tolist(), sample["label"].to_numpy(), sample["weight"].to_numpy())
    return neighbour_vote.score_documents(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_model(spark: SparkSession, data_dir: str):
    """The line labelling model, fitted on the quality labels of the folder's documents."""
    sample = labelled_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), "quality", SAMPLE)
    return line_quality.fit(sample["text"].tolist(), sample["label"].to_numpy())


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of every document."""
    return line_quality.judge_documents(_table(spark, data_dir, "documents"), line_model(spark, data_dir))


def merge_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return merge_pieces.encode_documents(_table(spark, data_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"), "agrees")


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's word-vocabulary ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return prefix_pieces.encode_documents(_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), byte_vocabulary(), end_id=2)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(_table(spark, data_dir, "documents"), key=pseudonym_key())


def pseudonym_key() -> str:
    """The secret key of the pseudonyms; there is no default, as anyone could undo those made with it."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to a secret key: whoever knows it can undo the pseudonyms")
    return key


def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier document already has."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document: five-word shingles, similarity 0.75 or more."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, at a cosine of 0.9 or more."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return neighbour_graph.near_duplicates(vectors).withColumnRenamed("id", "vec_id")
