"""Words of whole texts, split in blocks of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Characters of text worked on at once; bounds a task's memory whatever the batch size.
BLOCK_CHARS = 2_000_000
_STRETCH = 1 << 20  # bytes whose words are hashed at once

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
# A random number for each byte, the same for A-Z and a-z.
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _STRETCH), _powers(pow(_BASE, -1, 1 << 64), _STRETCH)


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of `texts` holding about `limit` characters; one longer text is a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def ascii_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Runs of anything but space, tab, newline, vertical tab, form feed and return, as UTF-8.

    Lower-casing touches A-Z only, as bytes have no other case.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every lower-cased word in order, number of words of each text).

    Words are those of `ascii_words`. A word's hash is the sum of its bytes' values times powers of a
    base by place, so all words come from one running sum over the text.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(r) + 1 for r in raw)])
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(int(np.searchsorted(ends, begin + _STRETCH, "right")), done + 1)
        size = int(ends[upto - 1] - begin)
        up, down = (_UP, _DOWN) if size <= _STRETCH else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin : begin + size]] * up[:size], out=sums[1:])
        first = starts[done:upto] - begin
        hashes[done:upto] = (sums[ends[done:upto] - begin] - sums[first]) * down[first]
        done = upto
    return hashes, np.diff(np.searchsorted(starts, offsets))


def coded(words: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of every word in order, distinct words, number of words of each text)."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(int(lengths.sum()), dtype=object)
    flat[:] = [w for text in words for w in text]
    codes, distinct = pd.factorize(flat)
    return codes, distinct, lengths
