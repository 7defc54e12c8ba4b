"""Held-out accuracy of the toxicity and quality scores, and odd rows. Texts are made up."""

import random

import numpy as np
import pytest

from indicio.llm import neighbour_vote, toxic_spans
from indicio.llm.samples import labelled_sample

ODD = [(1, None), (2, ""), (3, "..."), (3, "..."), (None, "word"), (4, "word " * 20_000)]


def _texts(n, mark, seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(400)]
    labels = np.array([i % 2 for i in range(n)])
    return [mark([rng.choice(vocabulary) for _ in range(rng.randrange(10, 60))], rng) if k else
            " ".join(rng.choice(vocabulary) for _ in range(30)) for k in labels], labels


def _insult(words, rng):
    words[rng.randrange(len(words))] = rng.choice(["Zonkhead", "zonkheads", "quxbrain"])
    return " ".join(words)


def test_toxic_texts_and_their_spans_are_found():
    texts, labels = _texts(600, _insult, 1)
    model = toxic_spans.fit(texts[:400], labels[:400], np.ones(400))
    scores, _, spans = toxic_spans.score_texts(model, texts[400:])
    assert ((scores >= 0.3) == labels[400:]).mean() > 0.97
    text, found = next((t, s) for t, s, k in zip(texts[400:], spans, labels[400:]) if k)
    assert any("zonk" in text[s["start"] : s["end"]].lower() or "qux" in text[s["start"] : s["end"]] for s in found)


def test_scores_still_differ_with_many_labelled_texts():
    texts, labels = _texts(3400, _insult, 4)
    model = toxic_spans.fit(texts[:3000], labels[:3000], np.ones(3000))
    scores, _, _ = toxic_spans.score_texts(model, texts[3000:])
    assert np.abs(model.document).max() < 1000 and ((scores >= 0.3) == labels[3000:]).mean() > 0.97


def test_spans_count_in_the_original_text():
    texts, labels = _texts(600, _insult, 1)
    model = toxic_spans.fit(texts, labels, np.ones(600))
    text = "İİİ İİ zonkhead abc"  # lower-casing makes the first words longer
    assert [text[s["start"] : s["end"]] for s in toxic_spans.score_texts(model, [text])[2][0]] == ["zonkhead"]


def test_poor_texts_get_low_votes():
    texts, good = _texts(600, lambda words, _: " ".join(w + "***" for w in words), 2)
    model = neighbour_vote.fit(texts[:400], 1 - good[:400], np.ones(400))
    assert ((neighbour_vote.vote(model, texts[400:]) >= 0.7) == (good[400:] == 0)).mean() > 0.97


@pytest.mark.parametrize("texts, labels", [([], []), (["a b", None], [1, 1])])
def test_odd_tables_are_scored(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, 5) for i, t in ODD], "doc_id long, text string, score int")
    labels, ones = np.array(labels, int), np.ones(len(labels))
    for found in (toxic_spans.tag_documents(docs, toxic_spans.fit(texts, labels, ones)),
                  neighbour_vote.score_documents(docs, neighbour_vote.fit(texts, labels, ones))):
        scores = [r.score for r in found.collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        assert found.limit(0).count() == 0


def test_sample_is_bounded_and_weighted(spark):
    docs = spark.range(100).selectExpr("id doc_id", "concat('text ', id) text", "1 label")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(90)] + [(None, 1), (95, None), (0, 0)], "doc_id long, good int")
    found = labelled_sample(docs, labels, "good", 10)
    assert found.groupby("label")["weight"].agg(["size", "first"]).to_numpy().tolist() == [[10, 1.8], [10, 7.2]]
    assert not len(labelled_sample(docs, labels.limit(0), "good", 10))
