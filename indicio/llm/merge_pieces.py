"""Subword pieces of merge-type SentencePiece vocabularies.

Encoding starts from single characters and keeps an agenda of adjacent pairs that together form a
piece, best score first and leftmost among equals, and merges until none is left. Characters without a
piece become their UTF-8 bytes. No piece holds a space mark after another character, so a text is encoded
in stretches that begin with their space marks. Where no piece joins letters and other characters either,
those are encoded apart. Workers remember what they have encoded from task to task.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from indicio.llm.text import blocks

SPACE = "▁"
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_RUNS = regex.compile(rf"{SPACE}*\p{{L}}+|\P{{L}}+")
_PLACE = (1 << 40) - 1
_NONE = 1 << 62  # rank of a pair that is no piece
SHORT = 32  # symbols up to which a plain search of the agenda is faster than a heap
KEPT_STRETCHES = 350_000  # encoded stretches, and as many runs, after which a worker forgets the unused ones


class _Encoded(dict):
    """Ids, as 32-bit numbers, of each text asked for; those in use outlast a renewal."""

    def __init__(self, encode):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        found = self[text] = self.encode(text) if found is None else found
        return found

    def renew(self) -> None:
        """Forget what was not asked for since the last renewal."""
        self.older = dict(self)
        self.clear()


class MergeEncoder:
    """Encodes texts with the pieces and scores of a model file's content."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        own = self.library
        special = (own.is_control, own.is_unknown, own.is_byte, own.is_unused)
        plain = [i for i in range(own.get_piece_size()) if not any(kind(i) for kind in special)]
        order = {score: k for k, score in enumerate(sorted({own.get_score(i) for i in plain}, reverse=True))}
        self.ids = {own.id_to_piece(i): i for i in plain}
        self.ranks = {own.id_to_piece(i): order[own.get_score(i)] << 40 for i in plain}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        apart = not any(len(_RUNS.findall(piece)) > 1 for piece in self.ids)
        self.runs = _Encoded(self._merge)
        self.stretches = _Encoded(self._by_runs) if apart else self.runs

    def encode_packed(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit numbers; none for a null or empty one."""
        if not text:
            return b""
        for kept in (self.stretches, self.runs):
            if len(kept) > KEPT_STRETCHES:
                kept.renew()
        return b"".join(map(self.stretches.__getitem__, _STRETCH.findall(SPACE + text.replace(" ", SPACE))))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text."""
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def _by_runs(self, stretch: str) -> bytes:
        """Ids of one stretch; a word of letters alone is a single run and is not remembered twice."""
        if stretch[1:].isalpha():
            return self._merge(stretch)
        return b"".join(map(self.runs.__getitem__, _RUNS.findall(stretch)))

    def _merge(self, stretch: str) -> bytes:
        """Ids of one stretch or run, found by merging its symbols."""
        parts = self._short(list(stretch)) if len(stretch) <= SHORT else self._long(list(stretch))
        try:
            return array("i", map(self.ids.__getitem__, parts)).tobytes()
        except KeyError:  # a character without a piece
            return array("i", [i for part in parts for i in self._known(part)]).tobytes()

    def _known(self, part: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character that is none."""
        return [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode("utf-8")]

    def _short(self, parts: list[str]) -> list[str]:
        """Merge a few symbols; the agenda is the list of the pairs' ranks, searched for the best."""
        rank = self.ranks.get
        agenda = list(map(rank, map(add, parts, parts[1:]), repeat(_NONE)))
        while agenda and (best := min(agenda)) != _NONE:
            i = agenda.index(best)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(parts[i - 1] + joined, _NONE)
            if i < len(agenda):
                agenda[i] = rank(joined + parts[i + 1], _NONE)
        return parts

    def _long(self, parts: list[str]) -> list[str]:
        """Merge any number of symbols; the agenda is a heap of pairs, rank plus place of the left symbol."""
        end, rank = len(parts), self.ranks.get
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [r + i for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a + b)) is not None]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & _PLACE
            right = after[left]
            if right == end or not parts[left] or rank(joined := parts[left] + parts[right]) != entry - left:
                continue  # one of the two has been merged elsewhere since
            parts[left], parts[right] = joined, ""
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (r := rank(joined + parts[following])) is not None:
                    heapq.heappush(agenda, r + left)
            if (previous := before[left]) >= 0 and (r := rank(parts[previous] + joined)) is not None:
                heapq.heappush(agenda, r + previous)
        return [part for part in parts if part]


@lru_cache(maxsize=1)
def merge_encoder(model: bytes) -> MergeEncoder:
    """The encoder of a model; a worker keeps it from task to task."""
    return MergeEncoder(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, decoded text, and agrees: whether the library finds the same ids.

    Reads `doc_id` and `text` only. Null and empty texts have no ids and decode to an empty text;
    repeated rows are encoded each; an empty table gives an empty one. The model file is read here and
    travels with the tasks, so executors need no copy of it.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in blocks(texts):
                packed = [encoder.encode_packed(t) for t in texts[part]]
                same = encoder.library.EncodeAsNumpy(texts[part], num_threads=1)
                flat = np.frombuffer(b"".join(packed), np.int32)
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = flat.tolist()
                decoded = encoder.library.decode([ids[a:b] for a, b in zip(ends, ends[1:])], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.start : part.stop], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.array(decoded, pa.string()), pa.array([p == s.tobytes() for p, s in zip(packed, same)])],
                    ["doc_id", "ids", "decoded", "agrees"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, decoded string, agrees boolean"
    return documents.select("doc_id", "text").mapInArrow(encode, schema)
