"""Secret scanning: keyword prefilter, anchored patterns near hits, checksums.

An Aho-Corasick automaton finds the keywords of all secret formats in one pass
over a text.  Only where a keyword starts is that format's pattern tried.
Tokens that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from caskflow.llm.text import with_findings

Span = tuple[str, int, int]

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "xprv")

# Keywords in lower case, and the kind whose pattern each one anchors.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign", "apikey": "assign",
    "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
    "xprv": "xprv",
}

PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "xprv": re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"),
}
HEX = re.compile(r"[0-9a-f]{32,}")

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def ends_with_crc32(body: str) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of what precedes them."""
    value = 0
    for digit in body[-6:]:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body[:-6].encode())


def is_base58check(body: str) -> bool:
    """Whether the last four bytes of a base-58 string are its double SHA-256 checksum."""
    value = 0
    for digit in body:
        value = value * 58 + BASE58.index(digit)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


VALID: dict[str, Callable[[re.Match], bool]] = {
    "assign": lambda match: len(match[1]) >= 8,
    "access": lambda match: len(match[0]) >= 16,
    "github": lambda match: ends_with_crc32(match[1]),
    "npm": lambda match: ends_with_crc32(match[1]),
    "xprv": lambda match: is_base58check(match[0]),
}


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """The automaton of all keywords; a hit gives the keyword's length and kind."""
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All secrets in the text as (kind, start, end), by start and then by kind.

    Matches of one kind never overlap, and one that fails its length or
    checksum test is dropped without trying a shorter one.
    """
    if not text:
        return []
    low = text.lower()
    if len(low) != len(text):  # a few letters grow when lowered
        low = "".join(c.lower() if c.isascii() else c for c in text)
    hits = sorted((end - length + 1, kind) for end, (length, kind) in automaton().iter(low))
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for start, kind in hits:
        match = PATTERNS[kind].match(text, start) if start >= free[kind] else None
        if match:
            free[kind] = match.end()
            if VALID[kind](match):
                spans.append((kind, start, match.end()))
    spans += [("hex", match.start(), match.end()) for match in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the whole ``text`` of every row.

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end) in code
    points, end exclusive, ordered by start and kind.  A NULL or empty text has
    none.  Rows are independent, so repeated rows repeat their result.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"spans": [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)] for text in batch]})

    return with_findings(docs, run, "spans array<struct<kind:string,start:int,end:int>>")
