"""Document quality by a vote of the nearest labelled documents in a latent-semantic space.

A text is a bag of terms: its words, their shapes (case, digits, symbols) and marks for a word or line
that repeats. A truncated singular value decomposition of the labelled texts' weighted term matrix
gives the latent space. The labelled vectors are few and go to every task; there each document is
compared with all of them in blocks, exactly, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from indicio.llm.text import ascii_words, blocks, coded

TERMS = 2048  # columns of the term matrix; terms are hashed to them
DIMENSIONS = 48
NEIGHBOURS = 25

_TO_SHAPE = bytes(65 if 65 <= c <= 90 else 97 if c >= 128 or 97 <= c <= 122 else 48 if 48 <= c <= 57 else c
                  for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


@dataclass
class VoteModel:
    """Term weights, the projection to the latent space, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    counts: np.ndarray  # how many documents each labelled one stands for
    prior: float


def _term_columns(word: bytes) -> tuple[int, int]:
    """Columns of a word and of its shape; shapes have the last quarter, less two columns for marks."""
    shape = _RUN.sub(rb"\1", word.translate(_TO_SHAPE))
    words = TERMS * 3 // 4
    return zlib.crc32(word.lower()) % words, words + zlib.crc32(shape) % (TERMS - words - 2)


def term_matrix(texts: list[str | None]) -> np.ndarray:
    """Square roots of the terms' frequencies, one row a text; a text without words has zeros."""
    codes, distinct, lengths = coded([ascii_words(t, lower=False) for t in texts])
    columns = np.array([_term_columns(w) for w in distinct], np.int64).reshape(-1, 2)[codes]
    doc = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount((doc[:, None] * TERMS + columns).ravel(), minlength=len(texts) * TERMS)
    counts = counts.reshape(len(texts), TERMS).astype(np.float32)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1]))
    counts[:, -1] = np.bincount(doc[again], minlength=len(texts))
    for i, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if x]
        counts[i, -2] = lengths[i] * (1 - len(set(lines)) / len(lines)) if lines else 0
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(texts: list[str | None], labels: np.ndarray, counts: np.ndarray) -> VoteModel:
    """Fit on labelled texts held in memory; the caller bounds their number."""
    terms = np.concatenate([term_matrix(texts[part]) for part in blocks(texts)] or [np.zeros((0, TERMS), np.float32)])
    weights = np.log((1 + len(texts)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.5
    _, axes = np.linalg.eigh((terms * weights).T @ (terms * weights))
    projection = (axes[:, ::-1][:, :DIMENSIONS] * weights[:, None]).astype(np.float32)
    vectors = _unit(terms @ projection)
    return VoteModel(np.float32(weights), projection, vectors, np.asarray(labels, np.float32),
                     np.asarray(counts, np.float32), float(np.average(labels, weights=counts)) if len(labels) else 0.5)


def vote(model: VoteModel, texts: list[str | None]) -> np.ndarray:
    """Share of label 1 among the nearest labelled documents, weighted by their similarity."""
    near = min(NEIGHBOURS, len(model.labels))
    scores = np.full(len(texts), model.prior)
    if not near:
        return scores
    rows = term_matrix(texts) @ model.projection
    cosines = _unit(rows) @ model.vectors.T
    at = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
    strength = np.maximum(np.take_along_axis(cosines, at, axis=1), 0) ** 4 * model.counts[at]
    labels = model.labels[at]
    total = strength.sum(axis=1)
    known = total > 1e-9
    scores[known] = (strength * labels).sum(axis=1)[known] / total[known]
    return np.clip(scores, 0, 1)


def score_documents(documents: DataFrame, model: VoteModel) -> DataFrame:
    """doc_id and score of every row of `documents`.

    Reads `doc_id` and `text` only. Null texts and texts without words are near nothing and get the
    labelled documents' mean; repeated rows are scored each; an empty table gives an empty one.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "score": vote(model, texts[part])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")
