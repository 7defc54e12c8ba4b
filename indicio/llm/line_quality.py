"""Document filter by labelling lines: content or boilerplate.

A linear-chain conditional random field reads a text line by line and Viterbi decoding gives the most
likely labelling as a whole, so a doubtful line follows its neighbours. A document stays if enough of its
characters lie in content lines. Plain counts come along: words, symbols, repeated lines and phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from indicio.llm import chain
from indicio.llm.text import ascii_words, blocks

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
MIN_CONTENT = 0.5  # share of characters in content lines

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(set(range(33, 127)) - set(_UPPER + _LOWER + _DIGITS + SYMBOLS))
_SPACES = " \t\n\x0b\x0c\r"
FEATURES = 11


def _without(line: bytes, kind: bytes) -> int:
    return len(line) - len(line.translate(None, kind))


def _line_features(lines: list[tuple[bytes, list[bytes]]]) -> np.ndarray:
    """One row a line: shares of kinds of characters, repetition, length, and whether it came before."""
    rows, seen = np.zeros((len(lines), FEATURES)), set()
    for i, (line, words) in enumerate(lines):
        size = max(sum(map(len, words)), 1)
        upper, n = _without(line, _UPPER), len(words)
        rows[i] = (1, 10 * min(_without(line, SYMBOLS) / size, 0.3), upper / size, upper > 2 * _without(line, _LOWER),
                   _without(line, _DIGITS) / size, 4 * min(_without(line, _MARKS) / size, 0.5),
                   sum(a == b for a, b in zip(words, words[1:])) / n, 1 - len(set(words)) / n,
                   min(n, 40) / 40, n < 4, line in seen)
        seen.add(line)
    return rows


def _lines(text: str | None) -> list[tuple[bytes, list[bytes]]]:
    """The lines that hold a word, with their words."""
    found = ((line, line.split()) for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"))
    return [x for x in found if x[1]]


def fit(texts: list[str | None], good: np.ndarray) -> chain.Chain:
    """Fit on whole texts marked good (1) or not (0); the caller bounds their number.

    Each line starts with the label of its text, 1 for boilerplate. The fit then labels the lines of
    the rejected texts by itself and is repeated, so that their ordinary lines count as content.
    """
    lines = [_lines(t) for t in texts]
    lengths = np.array([len(x) for x in lines], np.int64)
    rows = np.concatenate([_line_features(x) for x in lines] or [np.zeros((0, FEATURES))])
    rejected = np.repeat(np.asarray(good) == 0, lengths)
    labels = rejected.astype(np.int64)
    for _ in range(2):
        model = chain.fit(rows, labels, chain.stretches(lengths, 64), rounds=150, ridge=1e-3)
        labels = rejected & (chain.viterbi(rows @ model.weights, lengths, model.moves) == 1)
        labels = labels.astype(np.int64)
    return model


def measure(model: chain.Chain, texts: list[str | None]) -> pd.DataFrame:
    """Counts, content share and verdict of each text."""
    lines = [_lines(t) for t in texts]
    lengths = np.array([len(x) for x in lines], np.int64)
    rows = np.concatenate([_line_features(x) for x in lines] or [np.zeros((0, FEATURES))])
    boilerplate = chain.viterbi(rows @ model.weights, lengths, model.moves)
    sizes = np.array([len(line) for x in lines for line, _ in x], np.float64)
    doc = np.repeat(np.arange(len(texts)), lengths)
    content = np.bincount(doc, sizes * (boilerplate == 0), len(texts)) / np.maximum(np.bincount(doc, sizes, len(texts)), 1)
    out = pd.DataFrame([_counts(t, x) for t, x in zip(texts, lines)],
                       columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    out["content_share"] = content
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (out["n_repeat_words"] > MAX_REPEATED * out["n_words"])
    out["kept"] = ~out["base_failed"] & (content >= MIN_CONTENT)
    return out


def _counts(text: str | None, lines: list[tuple[bytes, list[bytes]]]) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = ascii_words(text, lower=False)
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS.decode())),
            len(lines) - len({line for line, _ in lines}), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge_documents(documents: DataFrame, model: chain.Chain) -> DataFrame:
    """doc_id, counts, content_share, base_failed and kept of every row of `documents`.

    Reads `doc_id` and `text` only. A null or empty text has no words and fails; repeated rows are
    judged each; an empty table gives an empty one.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts):
                found = measure(model, texts[part])
                found.insert(0, "doc_id", batch["doc_id"].iloc[part].to_numpy())
                yield found

    return documents.select("doc_id", "text").mapInPandas(judge, _schema(documents))


def keep_good(documents: DataFrame, model: chain.Chain) -> DataFrame:
    """The rows of `documents` that pass, all columns as they are."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in blocks(texts):
                kept = measure(model, texts[part])["kept"].to_numpy()
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(kept))

    return documents.mapInArrow(judge, documents.schema)


def _schema(documents: DataFrame) -> str:
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "content_share double, base_failed boolean, kept boolean")
