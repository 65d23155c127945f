"""Byte-level BPE: encode texts to token ids by ranked merges, and decode ids back to bytes.

A vocabulary file lists byte strings with their rank, which is also their id.
A text is cut by the vocabulary's split pattern, and within each piece the
adjacent pair with the lowest rank merges first. Language reuses its words, so
every worker folds the merges once per distinct piece and looks repeats up. The
store of known pieces is emptied when full, which costs time but changes nothing.

Null and empty texts have no ids. Special tokens' names are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from omnisales.llm.corpus import map_texts, read_table

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space is Unicode's property, which leaves out the control characters U+001C to U+001F.
SPLIT = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
KNOWN_PIECES = 500_000
LONG_PIECE = 100
# The library's pattern search runs out of stack on blank runs of about a million characters.
LONG_BLANKS = 100_000
UNRANKED = 1 << 32


def read_vocabulary(path: str) -> bytes:
    """The contents of a rank file, small enough to travel with every task."""
    with open(path, "rb") as f:
        return f.read()


def default_vocabulary() -> bytes:
    """The English byte-pair vocabulary of the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@lru_cache(maxsize=2)
def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    order = [ranks.get(piece[i : i + 2], UNRANKED) for i in range(len(piece) - 1)]
    while order and (lowest := min(order)) != UNRANKED:
        i = order.index(lowest)
        merged = parts[i] + parts.pop(i + 1)
        parts[i] = merged
        del order[i]
        if i < len(order):
            order[i] = ranks.get(merged + parts[i + 1], UNRANKED)
        if i:
            order[i - 1] = ranks.get(parts[i - 1] + merged, UNRANKED)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, so that a word of a megabyte takes no quadratic time."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    following = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    pairs = [(ranks[piece[i : i + 2]], i, piece[i : i + 2]) for i in range(len(parts) - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, merged = heapq.heappop(pairs)
        j = following[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != merged:
            continue  # one of the two has merged with another neighbour
        parts[i], parts[j] = merged, None
        following[i] = k = following[j]
        if k < len(parts):
            before[k] = i
            if (pair := merged + parts[k]) in ranks:
                heapq.heappush(pairs, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := parts[h] + merged) in ranks:
            heapq.heappush(pairs, (ranks[pair], h, pair))
    return [ranks[p] for p in parts if p is not None]


class PieceStore(dict):
    """Of every piece of text met so far: its ids, the same as decimal numbers, and the bytes they decode to."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> tuple[list[int], str, bytes]:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        ids = merge_ranked(piece.encode(), self.ranks)
        self[piece] = known = (ids, " ".join(map(str, ids)), decode(ids, self.tokens))
        return known

    def pieces(self, text: str | None) -> list[tuple[list[int], str, bytes]]:
        return [self[piece] for piece in SPLIT.findall(text or "")]


def decode(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes of a text from its ids: its tokens one after another."""
    return b"".join([tokens[i] for i in ids])


@lru_cache(maxsize=2)
def piece_store(vocabulary: bytes) -> PieceStore:
    """The store that a worker's tasks share."""
    return PieceStore(parse_ranks(vocabulary))


@lru_cache(maxsize=2)
def library_encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    """The same ids from the tiktoken library, for operators that only need tokens quickly."""
    encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=parse_ranks(vocabulary), special_tokens={})
    blanks = regex.compile(r"\s{%d}" % LONG_BLANKS)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANKS and blanks.search(text):
            return [i for ids, _, _ in piece_store(vocabulary).pieces(text) for i in ids]
        return encoding.encode_ordinary(text)

    return encode


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the array ``ids`` of every text."""

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        store = piece_store(vocabulary)

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            yield doc_id, [i for ids, _, _ in store.pieces(text) for i in ids]

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return map_texts(docs, ["doc_id", "text"], "doc_id long, ids array<int>", schema, make)


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the text's bytes as ``decoded``, from ``encode_texts``' rows; null ids give no bytes."""

    def make() -> Callable[[Any, list[int] | None], Iterator[tuple]]:
        tokens = {rank: token for token, rank in parse_ranks(vocabulary).items()}

        def row(doc_id: Any, ids: list[int] | None) -> Iterator[tuple]:
            yield doc_id, decode(ids or [], tokens)

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("decoded", pa.binary())])
    return map_texts(encoded, ["doc_id", "ids"], "doc_id long, decoded binary", schema, make)


def round_trip_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: its number of tokens, and SHA-256 of its ids and of the bytes they decode to.

    The ids are hashed as decimal numbers joined by one space. Rows that repeat
    come out as often as they go in.
    """

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        store = piece_store(vocabulary)

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            pieces = store.pieces(text)
            yield (
                doc_id,
                sum([len(ids) for ids, _, _ in pieces]),
                hashlib.sha256(" ".join([decimals for _, decimals, _ in pieces]).encode()).hexdigest(),
                hashlib.sha256(b"".join([decoded for _, _, decoded in pieces])).hexdigest(),
            )

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, ["doc_id", "text"], ddl, schema, make)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the default vocabulary."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), default_vocabulary())
