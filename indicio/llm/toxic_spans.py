"""Toxic spans by a linear-chain conditional random field, summed up to document scores.

Only documents carry labels, so token labels are derived first: in a toxic document, the tokens whose
word or word beginning occurs in far more toxic than clean documents are its toxic tokens. A chain
model learns to tag tokens from those, and forward-backward marginals give every token of a text its
probability in context. A document's score comes from its marginals by a small logistic model; the
offending offsets are the runs of tokens more likely toxic than not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from indicio.llm import chain
from indicio.llm.text import blocks, coded

WORD = re.compile(r"\w+")
FEATURE_BITS = 18
BEGINNINGS = (3, 4, 5, 6, 7)
STRETCH = 128
STRONGEST = 8  # log-odds beyond which a token counts no further


@dataclass
class ToxicModel:
    """Everything a task needs to score texts; its size does not depend on the data."""

    chain: chain.Chain
    document: np.ndarray  # weights of the document features


def _features(words: np.ndarray) -> np.ndarray:
    """Hashed ids of each lower-cased word and its beginnings, one row a word; 0 stands for none."""
    out = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int64)
    mask = (1 << FEATURE_BITS) - 1
    for i, word in enumerate(words):
        word = word.lower()
        out[i, 0] = zlib.crc32(word.encode("utf-8", "surrogatepass")) & mask
        for k, n in enumerate(BEGINNINGS, 1):
            if len(word) >= n:
                out[i, k] = zlib.crc32(word[:n].encode("utf-8", "surrogatepass"), n) & mask
    return out


class _Tokens:
    """Tokens as rows of a 0/1 matrix over hashed features, kept per distinct word."""

    def __init__(self, codes: np.ndarray, features: np.ndarray):
        self.codes, self.features = codes, features
        self.shape = (len(codes), 1 << FEATURE_BITS)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return (weights[self.features] * (self.features > 0)).sum(axis=1)[self.codes] + weights[0]

    @property
    def T(self) -> "_Tokens.Sums":
        return _Tokens.Sums(self)

    @dataclass
    class Sums:
        of: "_Tokens"

        def __matmul__(self, errors: np.ndarray) -> np.ndarray:
            by_word = np.bincount(self.of.codes, errors, len(self.of.features))
            found = np.bincount(self.of.features.ravel(), np.repeat(by_word, self.of.features.shape[1]), self.of.shape[1])
            found[0] = errors.sum()
            return found


def _token_labels(codes, lengths, features, toxic) -> np.ndarray:
    """1 for the tokens of toxic documents with a feature far more frequent in toxic documents."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    seen = pd.DataFrame({"doc": doc, "code": codes}).drop_duplicates()
    pairs = np.unique(np.repeat(seen["doc"].to_numpy(), features.shape[1]) << FEATURE_BITS | features[seen["code"]].ravel())
    feature, of = pairs & ((1 << FEATURE_BITS) - 1), pairs >> FEATURE_BITS
    n_toxic, n_clean = max(toxic.sum(), 1), max((toxic == 0).sum(), 1)
    counts = [np.bincount(feature[toxic[of] == k], minlength=1 << FEATURE_BITS) for k in (0, 1)]
    by_chance = (counts[0] + 0.5) / (n_clean + 0.5) * n_toxic
    marked = (counts[1] >= 2) & (counts[1] - by_chance > 2.5 * np.sqrt(by_chance + 0.25)) & (counts[1] > 3 * by_chance)
    marked[0] = False
    return (marked[features].any(axis=1)[codes] & (toxic[doc] == 1)).astype(np.int64)


def _document_features(odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(intercept, log-odds of the strongest token, root of the share of tokens more likely toxic than not; their expected number)."""
    out, expected = np.zeros((len(lengths), 3)), np.zeros(len(lengths))
    out[:, 0], out[:, 1] = 1, -STRONGEST
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        out[full, 1] = np.clip(np.maximum.reduceat(odds, starts), -STRONGEST, STRONGEST)
        out[full, 2] = np.sqrt(np.add.reduceat((odds > 0).astype(np.float64), starts) / lengths[full])
        expected[full] = np.add.reduceat(1 / (1 + np.exp(-np.clip(odds, -30, 30))), starts)
    return out, expected


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression whose first column is the intercept.

    Newton steps on columns of equal spread, each halved until the penalized likelihood grows.
    """
    if not len(y):
        return np.zeros(x.shape[1])
    counts = counts / counts.sum()
    spread = np.maximum(x.std(axis=0), 1e-9)
    spread[0] = 1
    x = x / spread
    keep = np.full(x.shape[1], ridge)
    keep[0] = 1e-9

    def loss(w: np.ndarray) -> float:
        return float(counts @ (np.logaddexp(0, x @ w) - y * (x @ w)) + (keep * w**2).sum() / 2)

    w = np.zeros(x.shape[1])
    share = float(np.clip(counts @ y, 1e-3, 1 - 1e-3))
    w[0] = np.log(share / (1 - share))
    now = loss(w)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (y - p)) - keep * w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(keep + 1e-12), slope)
        while (then := loss(w + step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if then > now - 1e-12:
            break
        w, now = w + step, then
    return w / spread


def fit(texts: list[str | None], toxic: np.ndarray, counts: np.ndarray) -> ToxicModel:
    """Fit on labelled texts held in memory; the caller bounds their number.

    The chain learns from stretches of STRETCH tokens, which together cover the whole texts. Without
    any toxic text every score is about the share of toxic labels, 0 where there are none at all.
    """
    same: dict[str, str] = {}
    words = [[same.setdefault(w, w) for w in WORD.findall(t or "")] for t in texts]
    codes, distinct, lengths = coded(words)
    tokens = _Tokens(codes, _features(distinct))
    labels = _token_labels(codes, lengths, tokens.features, toxic)
    model = chain.fit(tokens, labels, chain.stretches(lengths, STRETCH))
    odds = chain.marginals(tokens @ model.weights, lengths, model.moves)
    model.weights = model.weights.astype(np.float32)
    return ToxicModel(model, _logistic(_document_features(odds, lengths)[0], toxic, counts))


def score_texts(model: ToxicModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """(score, expected number of toxic tokens, offending character ranges) of each text."""
    codes, distinct, lengths = coded([WORD.findall(t or "") for t in texts])
    odds = chain.marginals(_Tokens(codes, _features(distinct)) @ model.chain.weights, lengths, model.chain.moves)
    document, expected = _document_features(odds, lengths)
    scores = 1 / (1 + np.exp(-np.clip(document @ model.document, -30, 30)))
    starts, spans = np.cumsum(lengths) - lengths, []
    for text, start, n in zip(texts, starts, lengths):
        marked = odds[start : start + n] > 0
        spans.append(_ranges(text, marked) if marked.any() else [])
    return scores, expected, spans


def _ranges(text: str, marked: np.ndarray) -> list[dict]:
    """Character ranges of the runs of marked words."""
    found: list[dict] = []
    before = False
    for word, toxic in zip(WORD.finditer(text), marked):
        if toxic and before:
            found[-1]["end"] = word.end()
        elif toxic:
            found.append({"start": word.start(), "end": word.end()})
        before = toxic
    return found


def tag_documents(documents: DataFrame, model: ToxicModel) -> DataFrame:
    """doc_id, score, toxic_tokens and spans (array of start and end) of every row of `documents`.

    Reads `doc_id` and `text` only, so other columns may have any name. Null and empty texts have no
    tokens and get the score of a text without evidence; repeated rows are scored each; an empty
    table gives an empty one.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts):
                scores, tokens, spans = score_texts(model, texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "score": scores,
                                    "toxic_tokens": tokens, "spans": spans})

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, toxic_tokens double, spans array<struct<start: int, end: int>>"
    return documents.select("doc_id", "text").mapInPandas(score, schema)
