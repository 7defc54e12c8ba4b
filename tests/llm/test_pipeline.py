"""Every stage of the corpus pipeline on odd rows. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [f"{a}{b}{c}" for a in ("ri", "so", "ta", "ne") for b in ("lo", "mu", "ke", "va", "di") for c in ("ra", "ten", "sil")]
PROSE = [" ".join(WORDS[(i * k + k) % 60] for i in range(60)) + "." for k in (1, 7, 11, 13)]
ROWS = [(1, PROSE[0], "a"), (2, None, "b"), (3, "", "c"), (4, PROSE[1], None), (4, PROSE[1], None), (None, PROSE[2], "d"),
        (5, PROSE[0], "e"), (6, " \n\t", "f"), (7, "long " * 40_000, "g"), (8, f"born 2021-02-28\n{PROSE[3]}", "h")]


@pytest.fixture()
def docs(spark, monkeypatch):
    monkeypatch.setenv("PSEUDONYM_KEY", "k")
    # Further columns carry names that the operators use themselves.
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("dropped_lines", F.lit(9)).withColumn("kept", F.lit("x"))


def kept(stage, spark, docs, data_dir=""):
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns and stage(spark, docs.limit(0), data_dir).count() == 0
    rows = out.collect()
    assert all(r.dropped_lines == 9 and r.kept == "x" for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def expected(*ids):
    return sorted(((i, text) for i, text, _ in ROWS if i in ids), key=str)


def test_line_stage(spark, docs):
    assert kept(corpus_pipeline.drop_recurring_lines, spark, docs) == expected(1, 2, 3, 4, None, 6, 7, 8)


def test_similar_stage(spark, docs):
    assert kept(corpus_pipeline.keep_one_of_similar, spark, docs) == expected(1, 2, 3, 4, None, 6, 7, 8)


def test_pseudonym_stage(spark, docs):
    out = kept(corpus_pipeline.pseudonymize, spark, docs)
    assert len(out) == len(ROWS) and [r for r in out if r[0] != 8] == expected(1, 2, 3, 4, 5, 6, 7, None)
    assert "2021-02-28" not in dict(out)[8]


def test_pseudonyms_without_a_key(spark, docs, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY")
    mail = "orlane.tessier@example.org"
    rows = spark.createDataFrame([(1, mail), (2, f"to {mail}")], "doc_id long, text string")
    runs = [dict(corpus_pipeline.pseudonymize(spark, rows, "").select("doc_id", "text").collect()) for _ in range(2)]
    assert all(run[2] == f"to {run[1]}" for run in runs)
    assert len({mail, runs[0][1], runs[1][1]}) == 3


def test_quality_stage(spark, docs, sf001):
    out = kept(corpus_pipeline.drop_boilerplate_documents, spark, docs, sf001)
    assert not {2, 3, 6, 7} & {i for i, _ in out}  # no words, or the same word all over


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packing_stage(spark, docs):
    out = corpus_pipeline.pack(spark, docs, "").groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert 0 < max(r.n for r in out) <= 1024
