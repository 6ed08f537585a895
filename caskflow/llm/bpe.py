"""Byte-level BPE through a SentencePiece model serialised from a rank file.

Every byte is written as one printable character, so each vocabulary entry
becomes a SentencePiece piece whose score is its negative rank.  With identity
normalisation SentencePiece then merges in rank order, as byte-level BPE does.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from caskflow.llm.text import blocks, with_findings

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters and numbers assigned after Unicode 16, which the vocabulary's own
# splitter still takes as other symbols.
NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
    r"\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)

# The same split for texts within Latin-1, whose letters, numbers and spaces
# are listed so that the faster standard matcher can be used.
_LETTERS = r"A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\xFF"
_NUMBERS = r"0-9\xB2\xB3\xB9\xBC-\xBE"
_SPACES = r"\t-\r\x20\x85\xA0"
LATIN_SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)

# Bytes are written as the characters from here on.
FIRST_CHARACTER = 0x4E00

# Pre-tokens remembered by each Python worker (about 100 MB).
CACHED_WORDS = 500_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary's byte strings in rank order, from a file of base64 entries and ranks.

    A vocabulary is a small file of fixed size; ranks must run from 0 without gaps.
    """
    if "://" in path:
        text = [line.value for line in spark.read.text(path).collect()]
    else:
        text = Path(path).read_text(encoding="ascii").splitlines()
    lines = [line.split() for line in text if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(entry)) for entry, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [entry for _, entry in ranked]


def as_characters(raw: bytes) -> str:
    """The bytes as printable characters, one each, none of them a space or control character."""
    return (np.frombuffer(raw, dtype=np.uint8).astype("<u2") + np.uint16(FIRST_CHARACTER)).tobytes().decode("utf-16-le")


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the ranks of ``vocabulary``."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, entry in enumerate(vocabulary):
        model.pieces.add(piece=as_characters(entry), score=-float(rank))
    unknown = model.pieces.add(piece="<unk>", score=0.0)
    unknown.type = sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN
    trainer = model.trainer_spec
    trainer.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normalizer = model.normalizer_spec
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes texts; pre-tokens seen before are looked up in a bounded cache."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.vocabulary = vocabulary
        self.whole = {entry: np.uint32(rank).tobytes() for rank, entry in enumerate(vocabulary)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(vocabulary))
        self.split = regex.compile(SPLIT_PATTERN)
        self.split_latin = re.compile(LATIN_SPLIT_PATTERN)
        self.newer = regex.compile(f"[{NEWER_CHARACTERS}]")
        self.seen: dict[str, bytes] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """The text cut by the split pattern, each part to be encoded separately."""
        try:
            text.encode("latin-1")
            return self.split_latin.findall(text)
        except UnicodeEncodeError:
            if not self.newer.search(text):
                return self.split.findall(text)
        plain = self.newer.sub("\N{SECTION SIGN}", text)
        return [text[match.start() : match.end()] for match in self.split.finditer(plain)]

    def _learn(self, words: list[str]) -> None:
        """Encode the given pre-tokens; one that is itself an entry keeps that entry's id."""
        merged, raws = [], []
        for word in words:
            raw = word.encode("utf-8", "replace")
            if raw in self.whole:
                self.seen[word] = self.whole[raw]
            else:
                merged.append(word)
                raws.append(raw)
        if merged:
            # 0xFF occurs in no UTF-8 text, so it can stand between the words.
            mapped = as_characters(b"\xff".join(raws)).split(chr(FIRST_CHARACTER + 0xFF))
            for word, ids in zip(merged, self.processor.encode(mapped, num_threads=1), strict=True):
                self.seen[word] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.pre_tokens(text) for text in texts]
        distinct = set().union(*split)
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        self._learn([word for word in distinct if word not in self.seen])
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, parts)), dtype="<u4") for parts in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _coder(key: str, load) -> ByteBpe:
    return ByteBpe(load())


class _Shipped:
    """A broadcast vocabulary; each Python worker builds its coder from it once."""

    def __init__(self, spark: SparkSession, vocabulary: list[bytes]) -> None:
        self.key = hashlib.sha256(b"\n".join(vocabulary)).hexdigest()
        self.values = spark.sparkContext.broadcast(vocabulary)

    def coder(self) -> ByteBpe:
        return _coder(self.key, _Loader(self.values))


class _Loader:
    """Reads a broadcast value on demand; all loaders are equal, so that the cache goes by key."""

    def __init__(self, values) -> None:
        self.values = values

    def __call__(self) -> list[bytes]:
        return self.values.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Loader)

    def __hash__(self) -> int:
        return 0


def encode_texts(docs: DataFrame, vocabulary: list[bytes], keep_ids: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of ids, only with
    ``keep_ids``), ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded bytes).  A NULL text
    counts as empty: no tokens.  Rows are independent; repeated rows, extra
    columns and empty tables need no care.
    """
    shipped = _Shipped(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = shipped.coder()
        for batch in batches:
            texts = [text or "" for text in batch]
            # Each block is passed on by itself, so that the ids of a whole batch are never held at once.
            for start, end in blocks(texts):
                rows = []
                for ids in coder.encode(texts[start:end]):
                    row = [len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()]
                    rows.append(row + [ids.astype(np.int32)] if keep_ids else row)
                yield pd.DataFrame(rows, columns=names)

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return with_findings(docs, run, schema)
