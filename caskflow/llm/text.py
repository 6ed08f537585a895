"""Vectorised word and shingle hashing of whole texts, used inside Spark tasks.

A word is a maximal run of letters and digits, compared in lower case.  Texts
are hashed with NumPy over their code points, in pieces cut between words, so
memory stays bounded for very long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
PIECE_CHARS = BLOCK_CHARS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Odd multipliers, one for each position in a shingle.
_PLACES = tuple(pow(_BASE, 2 * i + 3, 1 << 64) for i in range(SHINGLE_WORDS))


def with_findings(docs: DataFrame, find: Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``doc_id`` of every row beside what ``find`` gives for its ``text``.

    Only texts go to Python; ids stay as they are, whatever their type.
    """
    return docs.select("doc_id", F.pandas_udf(find, schema)("text").alias("found")).select("doc_id", "found.*")


def codepoints(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """For every code point its lower case, always one code point, so that positions stay."""
    return np.fromiter((ord(chr(c).lower()[0]) for c in range(0x110000)), dtype=np.uint32, count=0x110000)


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), dtype=bool, count=0x110000)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, never cut inside a word."""
    start = 0
    while start < len(text):
        end = min(len(text), start + size)
        while end < len(text) and text[end].isalnum():
            end += 1
        yield text if end - start == len(text) else text[start:end]
        start = end


def blocks(texts: list[str], size: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` characters together, at least one text each."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i + 1 == len(texts):
            yield start, i + 1
            start, total = i + 1, 0


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in an array of code points."""
    inside = np.zeros(len(points) + 2, dtype=np.int8)
    inside[1:-1] = word_characters()[points]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer pieces come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(12, int(n - 1).bit_length())
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order; none for NULL."""
    found = []
    for piece in pieces(text or ""):
        points = lower_case()[codepoints(piece)]
        starts, ends = word_spans(points)
        up, down = _POWERS.of(len(points) + 1)
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[: len(points)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total += words[place : place + count] * np.uint64(_PLACES[place])
    return np.unique(mix(total))
