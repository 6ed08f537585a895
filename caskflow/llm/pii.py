"""Personal data: patterns plus a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss forms such as a number repeated later without its country code.  A
conditional random field therefore labels every token that holds a digit or an
``@``.  Neighbouring tokens share a potential, and so do distant tokens with
the same last digits or address; loopy message passing makes their labels agree
within a document, however long it is.  Tokens inside pattern matches are fixed
to their kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import with_findings

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

ANY = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches of these can only start where a run of digits starts, so the rest of a long run is not tried again.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Message passing: rounds for all tokens at once, then sweeps in text order; after SWEEPS of these, each changes less than the last.
ROUNDS = 8
SWEEPS = 20
SLOWER = 0.8
# Largest change of a log message that counts as none, and the probability from which a token is reported.
SETTLED = 1e-3
CERTAIN = 0.9
FEWEST_DIGITS = 5
# Numbers that end alike are similar: one can lack the country or area code.
ENDING = 7
SMOOTHING = 0.5
# Least log potential for equal labels of distant similar tokens, which are rare in small corpora.
AGREEMENT = 7.0
FIXED = 20.0


def passes_luhn(digits: str) -> bool:
    """Whether a card number's digits satisfy its check digit."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def find_by_pattern(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, as (kind, start, end) by start and kind; failing ones are dropped."""
    spans: list[Span] = []
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at + 1)):
            end = match.end()
            spans.append(("email", start, end))
        at += 1
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


class Tokens(NamedTuple):
    """The tokens of a text that can hold personal data, and the links between them."""

    spans: list[tuple[int, int]]
    shapes: list[str]
    labels: list[int]
    near: list[tuple[int, int]]
    far: list[tuple[int, int]]


def read_tokens(text: str, known: list[Span]) -> Tokens:
    """Tokens with a digit or ``@``; a label of -1 means that no pattern covers the token.

    A token's shape is its number of digits (in steps) and its marks, without
    the plus sign that the phone pattern asks for.  ``near`` links tokens with
    nothing but white space between them, ``far`` each token to another one
    with the same address or the same last digits: to one that a pattern covers
    if there is any, so that no number of repeats weakens its evidence.
    """
    spans, shapes, labels, near, far = [], [], [], [], []
    similar: dict[str, list[int]] = {}
    at = previous = 0
    for match in TOKEN.finditer(text):
        if not ANY.search(match[0]):
            continue
        word = match[0].strip(".,;:!?\"'<>[]{}|*#$%&")
        start = match.start() + match[0].find(word)
        span = (start, start + len(word))
        digits = re.sub(r"[^0-9]", "", word)
        while at < len(known) and known[at][2] <= span[0]:
            at += 1
        covering = next((kind for kind, a, b in known[at : at + 4] if a < span[1] and b > span[0]), None)
        spans.append(span)
        marks = "".join(sorted({c for c in word if c in "@.-()/:"})) + "a" * any(c.isalpha() for c in word)
        shapes.append(f"{min(len(digits), 20)}{marks}")
        labels.append(-1 if covering is None else KINDS.index(covering))
        here = len(spans) - 1
        if here and not text[previous : match.start()].strip():
            near.append((here - 1, here))
        key = word.lower() if "@" in word else digits[-ENDING:] if len(digits) >= FEWEST_DIGITS else ""
        if key:
            similar.setdefault(key, []).append(here)
        previous = match.end()
    for group in similar.values():
        last = first = next((k for k in group if labels[k] >= 0), group[0])
        for k in group:
            if k != first:
                far.append((min(last, k), max(last, k)))
            if labels[k] >= 0 or labels[first] < 0:
                last = k
    return Tokens(spans, shapes, labels, near, far)


class Potentials(NamedTuple):
    """Log potentials: by shape, for neighbours, and for distant tokens with equal content."""

    shapes: dict[str, np.ndarray]
    near: np.ndarray
    far: np.ndarray


def learn_potentials(docs: DataFrame) -> Potentials:
    """Fit the potentials piecewise: each factor by its own counts over all texts.

    Labels come from the patterns.  Only counts by shape and pair of labels
    reach the driver; shapes are coarse, so there are few thousand at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text and ANY.search(text):
                    tokens = read_tokens(text, find_by_pattern(text))
                    # Whether a token without a pattern is personal data is open if a similar one has a pattern.
                    unsure = {k for pair in tokens.far for k in pair if tokens.labels[k] < 0 <= max(tokens.labels[i] for i in pair)}
                    labels = [NONE if label < 0 else label for label in tokens.labels]
                    found.update(("shape", shape, labels[k], 0) for k, shape in enumerate(tokens.shapes) if k not in unsure)
                    found.update(("near", "", labels[i], labels[j]) for i, j in tokens.near if not unsure & {i, j})
                    found.update(("far", "", labels[i], labels[j]) for i, j in tokens.far if not unsure & {i, j})
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["factor", "shape", "a", "b", "n"])

    schema = "factor string, shape string, a int, b int, n bigint"
    rows = docs.select("text").mapInPandas(count, schema).groupBy("factor", "shape", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    pairs = {name: np.full((NONE + 1, NONE + 1), SMOOTHING) for name in ("near", "far")}
    for row in rows:
        if row.factor == "shape":
            shapes.setdefault(row["shape"], np.full(NONE + 1, SMOOTHING))[row.a] += row.n
        else:
            pairs[row.factor][row.a, row.b] += row.n
            pairs[row.factor][row.b, row.a] += row.n

    def ratio(table: np.ndarray) -> np.ndarray:
        share = table / table.sum()
        return np.log(share / (share.sum(axis=1, keepdims=True) * share.sum(axis=0)))

    far = np.maximum(ratio(pairs["far"]), np.where(np.eye(NONE + 1, dtype=bool), AGREEMENT, -np.inf))
    return Potentials({s: np.log(n / n.sum()) for s, n in shapes.items()}, ratio(pairs["near"]), far)


def infer(tokens: Tokens, potentials: Potentials) -> np.ndarray:
    """Label probabilities of every token after loopy sum-product message passing.

    A few rounds over all tokens at once settle most texts.  Where they do not,
    messages go forwards and backwards in text order until they stop changing.
    """
    unseen = np.log(np.eye(NONE + 1)[NONE] * 0.8 + 0.2 / (NONE + 1))
    local = np.array([potentials.shapes.get(shape, unseen) for shape in tokens.shapes])
    for i, label in enumerate(tokens.labels):
        if label >= 0:
            local[i] = -FIXED
            local[i, label] = 0.0
    edges = np.array(tokens.near + tokens.far, dtype=int).reshape(-1, 2)
    tables = np.exp(np.concatenate([np.repeat(potentials.near[None], len(tokens.near), 0), np.repeat(potentials.far[None], len(tokens.far), 0)]))
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    # Tokens with a fixed label take no messages.
    taken = np.array(tokens.labels)[target] < 0
    messages = np.zeros((len(source), NONE + 1))
    belief = local
    change = np.inf if taken.any() else 0.0
    for _ in range(ROUNDS):
        if change <= SETTLED:
            break
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        passed = np.einsum("ei,eij->ej", sent, tables)
        passed = np.log(passed / passed.sum(axis=1, keepdims=True)) * taken[:, None]
        change = np.abs(passed - messages).max()
        messages = passed
        belief = local.copy()
        np.add.at(belief, target, messages)
    forwards, backwards = np.argsort(edges[:, 0], kind="stable"), len(edges) + np.argsort(-edges[:, 1], kind="stable")
    order = [e for e in np.concatenate([forwards, backwards]).tolist() if taken[e]] if change > SETTLED else []
    sweep = 0
    while change > SETTLED:
        change, step = 0.0, SLOWER ** max(0, sweep - SWEEPS)
        for e in order:
            sent = belief[source[e]] - messages[back[e]]
            passed = np.exp(sent - sent.max()) @ tables[e]
            moved = step * (np.log(passed / passed.sum()) - messages[e])
            messages[e] += moved
            belief[target[e]] += moved
            change = max(change, np.abs(moved).max())
        sweep += 1
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def find_personal_data(text: str | None, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and those that the random field adds, each by start and kind."""
    if not text or not ANY.search(text):
        return [], []
    known = find_by_pattern(text)
    tokens = read_tokens(text, known)
    if all(label >= 0 for label in tokens.labels):
        return known, []
    chance = infer(tokens, potentials)
    added: list[list] = []
    joined = set(tokens.near)
    before = -1
    for i, label in enumerate(tokens.labels):
        kind = int(chance[i].argmax())
        if label >= 0 or kind == NONE or chance[i, kind] < CERTAIN:
            continue
        start, end = tokens.spans[i]
        if added and before == i - 1 and (i - 1, i) in joined and added[-1][0] == KINDS[kind]:
            added[-1][2] = end
        else:
            added.append([KINDS[kind], start, end])
        before = i
    enough = [tuple(s) for s in added if "@" in text[s[1] : s[2]] or sum(c in "0123456789" for c in text[s[1] : s[2]]) >= FEWEST_DIGITS]
    return known, enough


def scan_personal_data(docs: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """Find personal data in the whole ``text`` of every row.

    Returns ``doc_id``, ``base`` (spans found by pattern) and ``added`` (spans
    from the random field, none of which touches a token of ``base``), both
    arrays of (kind, start, end) in code points, end exclusive.  A NULL or
    empty text has none.  Potentials are learned from ``docs`` unless given.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(potentials or learn_potentials(docs))
    names = ("kind", "start", "end")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_personal_data(text, shipped.value) for text in batch]
            yield pd.DataFrame({
                "base": [[dict(zip(names, s, strict=True)) for s in base] for base, _ in found],
                "added": [[dict(zip(names, s, strict=True)) for s in added] for _, added in found],
            })

    spans = "array<struct<kind:string,start:int,end:int>>"
    return with_findings(docs, run, f"base {spans}, added {spans}")


def redact(docs: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``[email]``.

    All rows and columns stay; a NULL text stays NULL.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(potentials or learn_potentials(docs))

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for kind, start, end in sorted(sum(find_personal_data(text, shipped.value), []), key=lambda s: s[1]):
            if end > at:
                parts += [text[at:start], f"[{kind}]"] if start >= at else []
                at = end
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([clean(text) for text in texts], index=texts.index, dtype=object)

    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))
