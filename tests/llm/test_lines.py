"""Line labelling and line templates on small made-up documents."""

import numpy as np

from indicio.llm import chain, line_quality, line_templates

PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def test_recurring_lines_stay_in_the_first_document_only(spark):
    changed = PASSAGE.replace("wordfa", "other").replace("wordkb", "thing")
    rows = [(1, f"own text one\n{PASSAGE}\n\nsame here\nsame here", 7), (2, f"{PASSAGE}\nsecond text of its own", 7),
            (3, f"third begins\n{changed}", 7), (4, "visit 12 of 2020 by user 77 today", 7), (5, "visit 13 of 2021 by user 78 today\nend", 7),
            (6, None, 7), (7, "", 7), (None, PASSAGE, 7), (2, f"{PASSAGE}\nsecond text of its own", 7), (8, "word " * 30_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    out = line_templates.drop_recurring_lines(docs).collect()
    texts = {r.doc_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.line == 7 for r in out)
    assert texts[1] == rows[0][1] and texts[None] == PASSAGE
    assert texts[2] == "second text of its own" and sum(r.doc_id == 2 for r in out) == 2
    assert texts[3] == "third begins" and texts[5] == "end" and texts[4] == rows[3][1]
    assert (texts[6], texts[7], texts[8]) == (None, "", "word " * 30_000)
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_unlike_lines_with_the_same_beginning_stay(spark):
    docs = spark.createDataFrame([(1, "in the end all was well again"), (2, "in the end nobody came to dinner")], "doc_id long, text string")
    assert {r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()} == {0}


def test_numbers_and_first_words_alone_make_no_template(spark):
    texts = ["10 20 30 40 50\nthe old town hall\n7 8 9\nred 1 2 3 4", "11 21 31 41 51\nthe old town square\n7 8 9\nred 5 6 7 8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert out == {0: texts[0], 1: texts[1].replace("7 8 9\n", "")}  # only the equal line recurs


def _brute(scores, moves):
    """Marginals and best labelling by trying every labelling."""
    n, total, ones, best = len(scores), 0.0, np.zeros(len(scores)), (-np.inf, None)
    for code in range(2**n):
        y = [(code >> i) & 1 for i in range(n)]
        value = sum(s for s, k in zip(scores, y) if k) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        total, ones = total + np.exp(value), ones + np.exp(value) * np.array(y)
        best = max(best, (value, y), key=lambda x: x[0])
    return ones / total, best[1]


def test_chain_matches_trying_every_labelling():
    rng = np.random.default_rng(5)
    lengths, moves = np.array([4, 0, 1, 7, 3]), rng.normal(size=(2, 2))
    scores = rng.normal(size=lengths.sum()) * 2
    odds, labels = chain.marginals(scores, lengths, moves), chain.viterbi(scores, lengths, moves)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        p, y = _brute(scores[start : start + n], moves)
        assert np.allclose(1 / (1 + np.exp(-odds[start : start + n])), p) and labels[start : start + n].tolist() == (y or [])


def test_counts_and_verdicts(spark):
    prose = "\n".join(" ".join(PASSAGE.split()[i : i + 20]) + "." for i in (0, 20, 40))
    junk = "\n".join(" ".join(w + "***" for w in PASSAGE.split()[i : i + 20]) for i in (0, 20, 40))
    model = line_quality.fit([prose, junk] * 20, np.array([1, 0] * 20))
    docs = spark.createDataFrame([(1, prose, 1), (2, junk, 1), (3, None, 1), (4, "a b c a b c\na b\n \na b", 1), (5, "x " * 60, 1), (5, "x " * 60, 1)],
                                 "doc_id long, text string, kept int")
    found = line_quality.judge_documents(docs, model).toPandas().set_index("doc_id")
    assert found.loc[[1, 2, 3, 4], "kept"].tolist() == [True, False, False, False]
    assert found.loc[4, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]].tolist() == [10, 10, 0, 1, 8]
    assert found.loc[2, "n_symbols"] == 180 and found.loc[5, "base_failed"].all() and len(found) == 6
    assert [r.doc_id for r in line_quality.keep_good(docs, model).collect()] == [1]
    assert line_quality.judge_documents(docs.limit(0), line_quality.fit([], np.array([]))).count() == 0
