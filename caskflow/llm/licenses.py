"""License scanning by patience alignment of texts with known wordings.

Where enough of a wording's words lie close together, the stretch is aligned
with it: words that are unique on both sides anchor the alignment, the longest
increasing subsequence of anchors is kept, and the gaps between them are
aligned in the same way.  The share of the wording that finds its place is
the match's coverage.  The words that tell a licence from its relatives, such
as its name and version, must stand in the text as they are.

The long licences are also known by their full texts, in ``license_bodies``.
These are aligned passage by passage, by pairs of neighbouring words, so that
an excerpt is enough; passages that follow each other make one match.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from caskflow.llm.license_texts import CLOSINGS, COMMON_WORDS, OPENINGS, SIMILAR, TERMS, spelled_names
from caskflow.llm.text import codepoints, with_findings, word_hashes, word_spans

COVERAGE = 0.8
PASSAGE_WORDS = 60


class Wording(NamedTuple):
    """A licence's wording as word hashes, in order and as a sorted set, and the ranges of words that must be there unbroken."""

    license: str
    words: list[int]
    vocabulary: np.ndarray
    telling: list[tuple[int, int]]


class Match(NamedTuple):
    """A stretch of words that follows a wording; ``end`` is exclusive."""

    license: str
    start: int
    end: int
    coverage: float


def read_wording(name: str, text: str) -> Wording:
    """A wording from its text, in which braces enclose the telling words."""
    words, telling = [], []
    for i, part in enumerate(re.split(r"[{}]", text)):
        start = len(words)
        words += word_hashes(part).tolist()
        if i % 2:
            telling.append((start, len(words)))
    return Wording(name, words, np.unique(np.array(words, dtype=np.uint64)), telling)


@lru_cache(maxsize=1)
def wordings() -> tuple[list[Wording], np.ndarray]:
    """The wordings of full terms, and the hashes of their uncommon words.

    Common words make up less than COVERAGE of every wording, so a text
    without any uncommon word cannot match.
    """
    found = [read_wording(name, text) for name, text in TERMS]
    common = word_hashes(" ".join(sorted(COMMON_WORDS)))
    return found, np.setdiff1d(np.concatenate([w.vocabulary for w in found]), common)


class Bodies(NamedTuple):
    """Passages of full licence texts: licences, word pairs, and all pairs as positions in a sorted vocabulary."""

    licenses: list[str]
    passages: list[list[int]]
    vocabulary: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next one."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


def split_passages(text: str) -> list[np.ndarray]:
    """Consecutive paragraphs as word hashes, joined until they have PASSAGE_WORDS words."""
    passages: list[np.ndarray] = []
    for paragraph in re.split(r"\n\s*\n", text):
        words = word_hashes(paragraph)
        if passages and len(passages[-1]) < PASSAGE_WORDS:
            passages[-1] = np.concatenate([passages[-1], words])
        else:
            passages.append(words)
    if len(passages) > 1 and len(passages[-1]) < PASSAGE_WORDS:
        passages[-2:] = [np.concatenate(passages[-2:])]
    return passages


@lru_cache(maxsize=1)
def bodies() -> Bodies:
    """The full texts; of relatives, the one with the shorter name comes first."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("license_bodies").iterdir() if f.name.endswith(".txt")}
    found = [(name, word_pairs(words)) for name in sorted(texts, key=lambda name: (len(name), name)) for words in split_passages(texts[name])]
    vocabulary, places = np.unique(np.concatenate([pairs for _, pairs in found]), return_inverse=True)
    sizes = np.array([len(pairs) for _, pairs in found])
    return Bodies([name for name, _ in found], [pairs.tolist() for _, pairs in found], vocabulary, places, np.cumsum(sizes) - sizes, sizes)


class Notices(NamedTuple):
    """What short notices are made of: licence names by their first word, longest first, and the words around them."""

    names: dict[int, list[tuple[list[int], str]]]
    first: np.ndarray
    openings: list[Wording]
    keys: np.ndarray
    closings: frozenset[int]
    similar: frozenset[int]


@lru_cache(maxsize=1)
def notices() -> Notices:
    """The parts of short notices as word hashes."""
    names: dict[int, list[tuple[list[int], str]]] = {}
    for identifier, name in spelled_names():
        words = word_hashes(name).tolist()
        names.setdefault(words[0], []).append((words, identifier))
    for same_start in names.values():
        same_start.sort(key=lambda entry: -len(entry[0]))
    openings = [read_wording("", text) for text in OPENINGS]
    keys = np.unique(np.array([o.words[a] for o in openings for a, _ in o.telling], dtype=np.uint64))
    closings, similar = (frozenset(word_hashes(words).tolist()) for words in (CLOSINGS, SIMILAR))
    return Notices(names, np.array(sorted(names), dtype=np.uint64), openings, keys, closings, similar)


def increasing(places: Sequence[int]) -> list[int]:
    """Indices of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [i]
    chain = []
    i = piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: Sequence[int], wording: Sequence[int]) -> list[tuple[int, int]]:
    """Positions (in the text, in the wording) of aligned words, increasing on both sides."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_wording = Counter(text[a:a_end]), Counter(wording[b:b_end])
        place = {word: i for i, word in enumerate(text[a:a_end], a) if in_text[word] == 1}
        unique = [(place[word], j) for j, word in enumerate(wording[b:b_end], b) if in_wording[word] == 1 and word in place]
        anchors = [unique[k] for k in increasing([i for i, _ in unique])]
        pairs += anchors
        for (i, j), (i_next, j_next) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if anchors and i + 1 < i_next and j + 1 < j_next:
                gaps.append((i + 1, i_next, j + 1, j_next))
    return sorted(pairs)


def is_unbroken(pairs: list[tuple[int, int]], telling: list[tuple[int, int]]) -> bool:
    """Whether the telling words of a wording are all aligned, with no other words between those of one range."""
    place = {j: i for i, j in pairs}
    return all(place.get(j, -1) == place.get(a, -2) + j - a for a, b in telling for j in range(a, b))


def find_notices(words: np.ndarray, coverage: float) -> Iterator[tuple[int, Match]]:
    """Licence names that follow an opening such as "licensed under the", with the number of aligned words."""
    parts = notices()
    keys = np.isin(words, parts.keys)
    if not keys.any():
        return
    reach = max(len(opening.words) for opening in parts.openings)
    sums = np.concatenate([[0], np.cumsum(keys)])
    places = np.flatnonzero(np.isin(words, parts.first))
    free = 0
    for at in places[sums[places] > sums[np.maximum(places - reach, 0)]].tolist():
        if at < free:
            continue
        ahead = words[at : at + 2 * reach].tolist()
        name, license = next(((n, known) for n, known in parts.names[ahead[0]] if ahead[: len(n)] == n), (None, ""))
        if name is None:
            continue
        size = len(name)
        while size < len(ahead) and ahead[size] in parts.closings:
            size += 1
        free = at + size
        if size < len(ahead) and ahead[size] in parts.similar:
            continue
        best = None
        for opening in parts.openings:
            length = len(opening.words)
            start = max(0, at - length - (length + size) // 2)
            pairs = align(words[start:at].tolist(), opening.words)
            share = (len(pairs) + size) / (length + size)
            # Words that an opening lacks count against it, so that a shorter one that fits is preferred.
            fit = 2 * len(pairs) - length
            if share >= coverage and is_unbroken(pairs, opening.telling) and (best is None or fit > best[0]):
                best = (fit, len(pairs) + size, Match(license, start + pairs[0][0], at + size, share))
        if best:
            yield best[1:]


def find_terms(words: np.ndarray, coverage: float) -> Iterator[tuple[int, Match]]:
    """Stretches that hold at least ``coverage`` of a licence's terms, with the number of aligned words."""
    known, uncommon = wordings()
    at = np.minimum(np.searchsorted(uncommon, words), len(uncommon) - 1)
    if not (uncommon[at] == words).any():
        return
    for wording in known:
        size = len(wording.words)
        least, width = int(np.ceil(coverage * size)), size + size // 2
        shared = np.isin(words, wording.vocabulary)
        sums = np.concatenate([[0], np.cumsum(shared)])
        ends = np.minimum(np.arange(len(words)) + width, len(words))
        starts = np.flatnonzero(shared & (sums[ends] - sums[:-1] >= least))
        free = 0
        for start in starts.tolist():
            # A stretch is half as long again as the wording, so every eighth of it is a close enough start.
            if start < free:
                continue
            pairs = align(words[start : start + width].tolist(), wording.words)
            if len(pairs) >= least and is_unbroken(pairs, wording.telling):
                yield len(pairs), Match(wording.license, start + pairs[0][0], start + pairs[-1][0] + 1, len(pairs) / size)
                free = start + pairs[-1][0] + 1
            else:
                free = start + max(1, size // 8)


def without_strays(aligned: list[tuple[int, int]], slack: int) -> list[tuple[int, int]]:
    """The aligned words without those at either end that lie over ``slack`` words further off in the text than in the wording."""
    shifts = [i - j for i, j in aligned]
    middle = len(shifts) // 2
    first = next((k for k in range(middle, 0, -1) if shifts[k] - shifts[k - 1] > slack), 0)
    last = next((k for k in range(middle, len(shifts) - 1) if shifts[k + 1] - shifts[k] > slack), len(shifts) - 1)
    return aligned[first : last + 1]


def find_passages(words: np.ndarray, coverage: float) -> Iterator[tuple[str, int, np.ndarray]]:
    """Passages of full licence texts of which ``coverage`` of the word pairs align: licence, size and aligned places in the text."""
    known = bodies()
    pairs = word_pairs(words)
    at = np.minimum(np.searchsorted(known.vocabulary, pairs), len(known.vocabulary) - 1)
    hits = known.vocabulary[at] == pairs
    if hits.sum() < coverage * known.sizes.min():
        return
    held = np.zeros(len(known.vocabulary), dtype=bool)
    held[at[hits]] = True
    shares = np.add.reduceat(held[known.places], known.starts, dtype=np.int64) / known.sizes
    for n in np.flatnonzero(shares >= coverage).tolist():
        passage, size, first = known.passages[n], int(known.sizes[n]), int(known.starts[n])
        own = np.zeros(len(known.vocabulary), dtype=bool)
        own[known.places[first : first + size]] = True
        shared = hits & own[at]
        least, width = int(np.ceil(coverage * size)), size + size // 2
        sums = np.concatenate([[0], np.cumsum(shared)])
        ends = np.minimum(np.arange(len(pairs)) + width, len(pairs))
        free = 0
        for start in np.flatnonzero(shared & (sums[ends] - sums[:-1] >= least)).tolist():
            if start < free:
                continue
            # The first close start may lie before the passage, so the stretch reaches a whole passage further.
            aligned = without_strays(align(pairs[start : start + width + size].tolist(), passage), size // 4)
            if len(aligned) >= least:
                places = start + np.array([i for i, _ in aligned])
                free = int(places[-1]) + 2
                yield known.licenses[n], size, places
            else:
                free = start + max(1, size // 8)


def find_bodies(words: np.ndarray, coverage: float) -> Iterator[tuple[int, Match]]:
    """Runs of passages of one licence, at most PASSAGE_WORDS words apart, with the number of aligned places."""
    by_license: dict[str, list[tuple[int, np.ndarray]]] = {}
    for license, size, places in find_passages(words, coverage):
        by_license.setdefault(license, []).append((size, places))
    for license, found in by_license.items():
        runs: list[list[tuple[int, np.ndarray]]] = []
        end = 0
        for size, places in sorted(found, key=lambda f: (f[1][0], f[1][-1])):
            if not runs or places[0] > end + PASSAGE_WORDS:
                runs.append([])
            runs[-1].append((size, places))
            end = max(end, int(places[-1]) + 2)
        for run in runs:
            places = np.concatenate([places for _, places in run])
            share = len(places) / sum(size for size, _ in run)
            yield len(np.unique(places)), Match(license, int(places.min()), int(places.max()) + 2, share)


def keep_longest(found: list[tuple[int, Match]]) -> list[tuple[int, Match]]:
    """Matches in order; of overlapping ones, that with the most aligned words."""
    kept: list[tuple[int, Match]] = []
    starts: list[int] = []
    for count, match in sorted(found, key=lambda f: (-f[0], -f[1].coverage, f[1].start)):
        i = bisect_left(starts, match.start)
        if (i == 0 or kept[i - 1][1].end <= match.start) and (i == len(kept) or kept[i][1].start >= match.end):
            kept.insert(i, (count, match))
            starts.insert(i, match.start)
    return kept


def find_licenses(words: np.ndarray, coverage: float = COVERAGE) -> list[Match]:
    """Notices, terms and full texts of which the text holds at least ``coverage``, in order; overlapping ones keep the longest."""
    if not len(words):
        return []
    found = [*find_notices(words, coverage), *find_terms(words, coverage), *find_bodies(words, coverage)]
    return [match for _, match in keep_longest(found)]


def scan_licenses(docs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Find licence wordings in the whole ``text`` of every row.

    Returns ``doc_id`` and ``licenses``, an array of (license, start, end,
    coverage) with positions in code points, end exclusive, in order.  Excerpts of
a long licence count by whole passages; one that relatives share gets the
shortest of their names, as nothing in it tells them apart.  A text
    that is NULL or empty has none; repeated rows repeat their result.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                matches = find_licenses(word_hashes(text), coverage)
                starts, ends = word_spans(codepoints(text)) if matches else ((), ())
                rows.append([{"license": m.license, "start": int(starts[m.start]), "end": int(ends[m.end - 1]), "coverage": m.coverage} for m in matches])
            yield pd.DataFrame({"licenses": rows})

    return with_findings(docs, run, "licenses array<struct<license:string,start:int,end:int,coverage:double>>")
