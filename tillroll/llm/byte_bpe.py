"""Exact byte-level BPE encoding and decoding in time linear in the text.

A text is cut by the tokenizer's split pattern, and each piece is encoded on its own.  Bytes are mapped to Latin-1
characters, so that the trie of an Aho-Corasick automaton over the vocabulary finds the longest token at a position.  The
encoder takes that token and steps back to a shorter one where two neighbours could not stand side by side in a merged
text.  Whether two tokens can be neighbours depends on these two alone, so the answer
is worked out once by merging their bytes and then remembered.

Null texts are treated as empty: no ids, and no bytes after decoding.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pattern that cuts a text into the pieces which are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries a worker remembers of pieces and of token pairs before it starts afresh; both only save time.
CACHE_ENTRIES = 300_000
#: Texts that a worker encodes or decodes before it hands on their results.
PORTION = 256


def bytes_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token id."""
    found = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        found[rank] = token
    return found


class BytePairEncoder:
    """Encodes by merge ranks: token bytes to id, a lower id being merged earlier."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = bytes_by_id(ranks)
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ids:
            self.tokens.add_word(token)
        self.pieces = regex.compile(pattern).findall
        self.known = _KnownPieces(self)
        self.neighbours: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.known.__getitem__, self.pieces(text)))

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids that merging ``piece`` by rank ends with."""
        text = piece.decode("latin-1")
        whole = self.ids.get(text)
        if whole is not None:
            return [whole]
        ids: list[int] = []
        begins: list[int] = []
        dead_ends: set[int] = set()
        at, end = 0, self.tokens.longest_prefix(text[: self.longest])
        while at < len(text):
            while end > at:  # from the longest token that begins here to the shortest
                token = self.ids.get(text[at:end])
                if token is not None and end not in dead_ends and (not ids or self.can_follow(ids[-1], token)):
                    break
                end -= 1
            if end > at:
                ids.append(token)
                begins.append(at)
                at = end
                end += self.tokens.longest_prefix(text[at : at + self.longest])
            else:
                dead_ends.add(at)
                ids.pop()
                at, end = begins.pop(), at - 1
        return ids

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back just these two."""
        answer = self.neighbours.get((left, right))
        if answer is None:
            if len(self.neighbours) >= CACHE_ENTRIES:
                self.neighbours.clear()
            answer = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self.neighbours[left, right] = answer
        return answer

    def merge(self, piece: bytes) -> list[int]:
        """The definition: join the adjacent pair of lowest rank, leftmost first, until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, len(self.token_bytes)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.token_bytes):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]


class _KnownPieces(dict):
    """Ids by piece; a piece not seen before is encoded."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.encoder.encode_piece(piece.encode("utf-8")))
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


def read_rank_file(path: str) -> bytes:
    """The content of a ``.tiktoken`` file: a line for each token with its base64 bytes and its rank."""
    with open(path, "rb") as file:
        return file.read()


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def encoder_of(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The encoder of a rank file's content; each Python worker builds it once."""
    return BytePairEncoder(read_ranks(rank_file), pattern)


@lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> list[bytes]:
    return bytes_by_id(read_ranks(rank_file))


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches cut to ``PORTION`` rows, so that a worker never holds the results of many thousand texts at once."""
    return (batch[first : first + PORTION] for batch in batches for first in range(0, len(batch), PORTION))


def encode_column(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """Token ids of each whole text as ``array<int>``; the vocabulary is broadcast, as executors may lack the file."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(shared.value)
        for texts in _portions(batches):
            ids, ends = array("i"), [0]
            for text in texts:
                ids.extend(encoder.encode(text.as_py() or ""))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return encode(text)


def decode_column(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that each array of token ids stands for."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _token_bytes(shared.value).__getitem__
        for lists in _portions(batches):
            found = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in lists)
            yield pa.array([b"".join(map(token, ids)) for ids in found], pa.binary())

    return decode(ids)
