"""Encode texts exactly as a SentencePiece BPE model does, by backtracking over its pieces.

Merging the best pair again and again has one result for every text, and a
row of pieces is that result if and only if merging leaves each two
neighbours as they are.  So the encoder takes the longest piece at each
position and checks it against the one before; where nothing fits, it takes
a shorter piece or goes back, and never tries a failed position again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from caskflow.llm.text import with_findings

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Words and neighbouring pieces remembered by each Python worker; longer words are encoded anew.
CACHED_WORDS, CACHED_CHARS = 500_000, 64
CACHED_PAIRS = 1_000_000


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a SentencePiece model file, local or on shared storage."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()


class PieceBpe:
    """Encodes and decodes texts with one model.

    The model must be of the BPE kind, with a byte piece for every byte and
    without pieces that users defined or left unused.
    """

    def __init__(self, serialised: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        kinds = model.SentencePiece
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be of the BPE kind with byte fallback")
        if any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in model.pieces):
            raise ValueError("the model must not have pieces that users defined or left unused")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialised)
        normal = [(i, piece) for i, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL]
        self.ids = {piece.piece: i for i, piece in normal}
        self.scores = {piece.piece: piece.score for _, piece in normal}
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # The longest piece or single character that a piece starts with, but for itself.
        self.shorter = {piece: self._start_of(piece) for piece in self.ids}
        # Backwards, the pieces that end at a position are those that start there in the text.
        self.backwards = ahocorasick.Automaton()
        for piece in self.ids:
            self.backwards.add_word(piece[::-1], len(piece))
        self.backwards.make_automaton()
        # No merge crosses from another character to a space unless a piece does.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.begin, self.end = (np.array([i], dtype="<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.fitting: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, bytes] = {}

    def _start_of(self, piece: str) -> str:
        shorter = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((start for start in shorter if start in self.ids), piece[:1] if len(piece) > 1 else "")

    def merge(self, text: str) -> list[str]:
        """Join the neighbours with the best score, the first of equals, until none can be joined."""
        parts = list(text)
        scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while any(score is not None for score in scores):
            at = scores.index(max(score for score in scores if score is not None))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.scores.get(parts[at - 1] + parts[at])
            if at < len(scores):
                scores[at] = self.scores.get(parts[at] + parts[at + 1])
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are; ``before`` is empty at the start."""
        if len(self.fitting) >= CACHED_PAIRS:
            self.fitting.clear()
        result = self.fitting[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return result

    def longest(self, word: str) -> list[int]:
        """For every position, the length of the longest piece that starts there, at least 1."""
        found = [1] * len(word)
        last = len(word) - 1
        for end, length in self.backwards.iter(word[::-1]):
            if length > found[last - end]:
                found[last - end] = length
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of a normalised text."""
        longest, known, shorter = self.longest(word), self.fitting.get, self.shorter.get
        size, failed = len(word), bytearray(len(word) // 8 + 1)
        pieces: list[str] = []
        at, before, piece = 0, "", word[: longest[0]]
        while True:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = known((before, piece))
                if fits or fits is None and self.fits(before, piece):
                    pieces.append(piece)
                    if end == size:
                        return pieces
                    at, before, piece = end, piece, word[end : end + longest[end]]
                    continue
            piece = shorter(piece, "")
            while not piece:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                piece = shorter(piece, "")
                before = pieces[-1] if pieces else ""

    def word_ids(self, word: str) -> bytes:
        """The ids of a normalised word as little-endian unsigned 32-bit integers; a character without a piece gives its bytes."""
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(map(self.byte_ids.__getitem__, piece.encode("utf-8", "replace")))
        coded = np.array(ids, dtype="<u4").tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self.seen) >= CACHED_WORDS:
                self.seen.clear()
            self.seen[word] = coded
        return coded

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text between the begin and the end id."""
        words = self.words.findall(self.library.normalize(text)) if text else []
        known, learn = self.seen.get, self.word_ids
        return np.frombuffer(b"".join([self.begin, *[known(word) or learn(word) for word in words], self.end]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, as the library gives it."""
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def _coder(serialised: bytes) -> PieceBpe:
    return PieceBpe(serialised)


def encode_texts(docs: DataFrame, model: bytes, keep_ids: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row with a SentencePiece BPE model and decode it again.

    Returns ``doc_id``, ``n_tokens`` (begin and end included), ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of
    the decoded text in UTF-8) and with ``keep_ids`` also ``ids``.  A NULL text
    counts as empty: only the begin and the end id.  Rows are independent;
    repeated rows, extra columns and empty tables need no care.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(model)
        names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
        for batch in batches:
            texts, rows = [text or "" for text in batch], []
            for text in texts:
                ids = coder.encode(text)
                row = [len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()]
                rows.append(row + [ids.astype(np.int64)] if keep_ids else row)
            yield pd.DataFrame(rows, columns=names)

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<bigint>" * keep_ids
    return with_findings(docs, run, schema)
