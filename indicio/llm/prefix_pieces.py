"""Byte-pair encoding of whole words by one pass over their prefixes.

Every prefix of a word has one encoding, so its last token is unique. An automaton over the vocabulary
lists the tokens that end at each place; the one that is compatible with the last token of the prefix
before it is the prefix's own last token. Following those back from the end gives the exact ids, without
replaying any merges. Two tokens are compatible if no merge across their border comes before the merges that
built them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from indicio.llm.text import blocks

KEPT_CHUNKS = 500_000  # encoded chunks a worker remembers at once
_END = "\0"  # stands for the word end; vocabularies write bytes as printable characters
_NEVER = 1 << 40
# Control characters that str.split() takes for white space, and the split without them.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class WordVocabulary:
    """Tokens and merges of a vocabulary whose words end with a suffix, in the tokenizers library's JSON layout."""

    def __init__(self, content: str):
        layout = json.loads(content)
        model, suffix = layout["model"], layout["model"]["end_of_word_suffix"]
        mark = lambda token: token.removesuffix(suffix) + _END if token.endswith(suffix) and token != suffix else token
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        names = model["vocab"] | self.special
        self.pieces = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.pieces[i] = token
        own = {mark(token): i for token, i in model["vocab"].items() if token not in self.special}
        self.rank: dict[tuple[int, int], int] = {}
        # The merge that built a token, and the halves it joined; -1 for single characters.
        self.built, self.halves = [-1] * len(self.pieces), [(-1, -1)] * len(self.pieces)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            halves = own[mark(left)], own[mark(right)]
            joined = own[mark(left + right)]
            if self.built[joined] >= 0 or max(self.built[h] for h in halves) >= rank:
                raise ValueError(f"Merge {rank} repeats a token or comes before its halves")
            self.rank[halves], self.built[joined], self.halves[joined] = rank, rank, halves
        self.automaton = ahocorasick.Automaton()
        for token, i in own.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self._fits: dict[int, bool] = {}  # by the left token's id times 2 ** 32, plus the right one's
        self._words: dict[str, list[int]] = {}
        library = Tokenizer.from_str(content)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._plain_words = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their texts follow each other.

        Goes back through the merges at the border, latest first. At each moment the two tokens that meet there
        would be joined if their merge came before those that took them; the left one goes first among equals.
        """
        left_taken = right_taken = _NEVER
        while True:
            rank = self.rank.get((left, right), _NEVER)
            if rank < left_taken and rank <= right_taken and rank != _NEVER:
                return False
            left_built, right_built = self.built[left], self.built[right]
            if left_built < 0 and right_built < 0:
                return True
            if left_built > right_built:
                left, left_taken = self.halves[left][1], left_built
            else:
                right, right_taken = self.halves[right][0], right_built

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's characters."""
        last = [-1] * (len(word) + 2)  # the last token of each prefix
        start = [0] * (len(word) + 2)
        fits = self._fits
        for end, (size, token) in self.automaton.iter(word + _END):
            end += 1
            if last[end] >= 0:
                continue
            if begin := end - size:
                before = last[begin]
                if before < 0:
                    continue
                pair = before << 32 | token
                if pair not in fits:
                    fits[pair] = self.compatible(before, token)
                if not fits[pair]:
                    continue
            last[end], start[end] = token, begin
        ids, end = [], len(word) + 1
        while end:
            ids.append(last[end])
            end = start[end]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a stretch without white space: its words as the library splits them, one by one."""
        if chunk.isascii() and chunk.isprintable():  # these characters stand for themselves
            words = self._plain_words(chunk.lower())
        else:
            words = [word for word, _ in self._split(self._normalize(chunk))]
        ids = []
        for word in words:
            found = self._words.get(word)
            if found is None:
                found = self._words[word] = self.encode_word(word)
            ids += found
        return ids

    def forget(self) -> None:
        """Drop the words and pairs seen so far."""
        self._words.clear()
        self._fits.clear()


class _Chunks(dict):
    """Ids, as little-endian 32-bit numbers, of each stretch without white space; found when first asked for."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> bytes:
        found = self[chunk] = np.array(self.vocabulary.encode_chunk(chunk), "<u4").tobytes()
        return found


class PrefixEncoder:
    """Encodes and decodes whole texts as the tokenizers library does without adding special tokens."""

    def __init__(self, content: str):
        self.vocabulary = WordVocabulary(content)
        self.chunks = _Chunks(self.vocabulary)
        names = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; none for a null or empty one.

        Names of special tokens in the text become those tokens.
        """
        if not text:
            return b""
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return b"".join(np.array([self.vocabulary.special[part]], "<u4").tobytes() if k % 2 else self._plain(part)
                            for k, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
            self.vocabulary.forget()
        found = [c for c in _SPACE.split(text) if c] if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, found))

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids with a space between them, word ends shown."""
        return " ".join(map(self.vocabulary.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def prefix_encoder(content: str) -> PrefixEncoder:
    """The encoder of a vocabulary; a worker keeps it, and the words it has seen, from task to task."""
    return PrefixEncoder(content)


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, ids (packed little-endian unsigned 32-bit numbers) and decoded text of every row.

    Reads `doc_id` and `text` only. Null and empty texts, and texts of white space, have no ids and decode to an
    empty text; repeated rows are encoded each; an empty table gives an empty one. The vocabulary file is
    read here and travels with the tasks, so executors need no copy of it.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(content)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in blocks(texts):
                ids = [encoder.encode(t) for t in texts[part]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.start : part.stop], pa.array(ids, pa.binary()),
                     pa.array([encoder.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
