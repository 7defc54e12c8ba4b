"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece lengths).
Pieces are placed longest first, each into the open sequence that can take it under every capacity and
that it leaves with the smallest weighted residual, or that it is best aligned with. Tasks pack disjoint
shares of the pieces, large enough that the few sequences left part-filled in each don't count.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from indicio.llm.staging import staged
from indicio.llm.text import blocks

# The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_TASK = 50_000


@dataclass(frozen=True)
class Limits:
    """Capacities of a sequence and the weights of their residuals; None: as many as there are tokens."""

    tokens: int = 1024
    documents: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "residual"  # or "product": the direction of what is left must match the piece

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.cost or self.tokens**2], np.float64)


def byte_level_encoder(vocabulary: dict) -> tiktoken.Encoding:
    """Encoder for a byte-level merge vocabulary in the tokenizers library's JSON layout.

    There, printable bytes stand for themselves and the others, in order, for characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenized_pieces(documents: DataFrame, vocabulary_file: str, end_id: int, limit: int) -> DataFrame:
    """Pieces of at most `limit` tokens: doc_id, piece, start, length, ids_crc32.

    Each document's ids end with `end_id`, so a null or empty text is one piece of one token. Only
    documents longer than `limit` are cut; the shorter piece comes first.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(json.loads(vocabulary))
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            docs = batch["doc_id"].to_numpy()
            for part in blocks(texts):
                found = []
                for doc, text in zip(docs[part], texts[part]):
                    ids = np.array([*encoder.encode(text, allowed_special="all"), end_id], "<u4")
                    ends = range(len(ids) % limit or limit, len(ids) + 1, limit)
                    for k, end in enumerate(ends):
                        start = max(0, end - limit) if k else 0
                        found.append((doc, k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; sequences are numbered from 0."""
    full, weights = limits.capacities(), np.array(limits.weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, 1024))  # residual shares of the open sequences
    name = np.zeros(1024, np.int64)
    n_open = n_bins = 0
    smallest = lengths.min() / full[0] if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2]) / full
        room = left[:, :n_open]
        fits = np.flatnonzero((room[0] >= need[0] - 1e-9) & (room[1] >= need[1] - 1e-9) & (room[2] >= need[2] - 1e-9))
        if len(fits):
            rest = room[:, fits]
            if limits.rule == "product":
                score = -(weights * need) @ rest / np.sqrt((weights[:, None] * rest**2).sum(axis=0))
            else:
                score = (weights[:, None] * (rest - need[:, None]) ** 2).sum(axis=0)
            at = fits[np.argmin(score)]
        else:
            if n_open == left.shape[1]:
                left, name = np.concatenate([left, np.zeros_like(left)], axis=1), np.concatenate([name, 0 * name])
            at, n_open = n_open, n_open + 1
            left[:, at], name[at] = 1, n_bins
            n_bins += 1
        bins[i], offsets[i] = name[at], round((1 - left[0, at]) * full[0])
        left[:, at] -= need
        if left[0, at] < smallest - 1e-9 or left[:, at].min() < 1e-9:  # nothing fits any more
            n_open -= 1
            left[:, at], name[at] = left[:, n_open], name[n_open]
    return bins, offsets


def pack(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of at most ``limits.tokens``.

    Rows are dealt out evenly, whatever their documents, to tasks of about PIECES_PER_TASK.
    """
    pieces = staged(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [b for b in batches if len(b)]
        if share:
            rows = pd.concat(share, ignore_index=True)
            bins, offsets = best_fit(rows["length"].to_numpy(), limits)
            rows["sequence_id"] = bins + (TaskContext.get().partitionId() << 32)
            rows["offset"] = offsets
            yield rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary_file: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Tokenize and pack whole documents: one row a piece, with its sequence and its place there.

    Reads `doc_id` and `text` only; repeated rows are packed each; an empty table gives an empty one.
    """
    return pack(tokenized_pieces(documents, vocabulary_file, end_id, limits.tokens), limits)
