"""The n-gram join against comparing all pairs."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from indicio.llm import ngram_join
from indicio.llm.components import components
from indicio.llm.ngram_join import Similar, similar_groups
from indicio.llm.staging import staged


def _brute(rows, words=5, percent=75):
    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets, parent = {i: grams(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("salted", [ngram_join.SALTED, 4])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, salted):
    monkeypatch.setattr(ngram_join, "SALTED", salted)  # documents at one n-gram before they are dealt out
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, common = [], [rng.choice(vocabulary) for _ in range(60)]
    for size, copies in ((60, 40), (25, 25), (8, 15), (120, 10), (5, 5)):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [" ".join([*common, *(rng.choice(vocabulary) for _ in range(rng.randrange(5, 60)))]) for _ in range(30)]
    rows += ["", None, " \n\t", "One two", "one TWO", "one two three", "a b c", "É x", "é x", "word " * 5000]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == _brute(rows)


def test_second_pass_alone_finds_every_link(spark, monkeypatch):
    verified, passes = ngram_join._verified, []

    def without_first_pass(pairs, documents, rule):
        passes.append(pairs)
        return verified(pairs.limit(0) if len(passes) == 1 else pairs, documents, rule)

    monkeypatch.setattr(ngram_join, "_verified", without_first_pass)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for size, copies, edits in ((200, 40, 8), (90, 40, 4), (40, 30, 2), (12, 20, 1)):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(copies):  # around the least similarity, and of different lengths
            words = list(base[: size - rng.randrange(size // 6)])
            for _ in range(rng.randrange(edits + 1)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
            base = words if rng.random() < 0.2 else base
            size = len(base)
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows)
    assert len(passes) == 2


def test_distant_versions_of_one_text_are_not_all_compared(spark, monkeypatch):
    compared = []

    def counted(rows, name):
        rows = staged(rows, name)
        if name == "candidates":
            compared.append(rows.count())
        return rows

    monkeypatch.setattr(ngram_join, "staged", counted)
    rows = []
    for i in range(80):  # every 25th word is replaced: a fifth of the n-grams, so two versions share too few
        rows.append((i, " ".join(f"new{i}x{k}" if k % 25 == i % 25 else f"w{k}" for k in range(1000))))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(80)}
    assert sum(compared) <= 3 * len(rows)  # there are 3160 pairs


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_groups(docs).collect()) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert similar_groups(docs.limit(0), Similar(3, 80)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(500, 499), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 499: 499, 500: 499}


def test_steps_hand_long_texts_over_in_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), F.lit(1_000_000)).alias("text"))
    found = [r.n for r in staged(texts.mapInPandas(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 60_000_000 and max(found) <= 20_000_000
