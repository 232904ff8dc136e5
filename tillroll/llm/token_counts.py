"""Token counts of whole texts, looked up piece by piece without moving any text between machines.

A tokenizer first cuts a text into pieces (words with their leading blank, numbers, punctuation) and then encodes
each piece on its own, so a text has as many tokens as its pieces have together.  Two tiers give a piece's length:

1. a table of the pieces that were frequent enough to get a token of their own, with the length the tokenizer gives
   them.  Its size is bounded by the vocabulary, and every executor receives a copy;
2. a cache in each Python worker for all other pieces, filled by encoding a piece when it is first met.

Null texts count as empty.  Strings of special tokens inside a text count as one token, as the tokenizer has it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.byte_bpe import SPLIT_PATTERN

#: Pieces a worker remembers besides the shared table before it starts afresh; the cache only saves time.
CACHE_ENTRIES = 500_000


def read_tokenizer(path: str) -> str:
    """The content of a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    settings = json.loads(content)
    splitter = settings["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or settings["normalizer"]:
        raise ValueError("only byte-level tokenizers that leave the text as it is can be counted piece by piece")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
        raise ValueError("special tokens that take in blanks or need word boundaries are not supported")
    return content


def frequent_piece_lengths(content: str) -> dict[str, int]:
    """Number of tokens of every vocabulary entry that can occur as a whole piece."""
    tokenizer = Tokenizer.from_str(content)
    specials = {token["content"] for token in json.loads(content)["added_tokens"]}
    texts = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))
    whole = regex.compile(SPLIT_PATTERN)
    pieces = [t for t in texts if t and "�" not in t and t not in specials and whole.findall(t) == [t]]
    return {p: len(e.ids) for p, e in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False))}


class _PieceLengths(dict):
    """Length by piece: the shared table, then what this worker has encoded itself."""

    def __init__(self, table: dict[str, int], tokenizer: Tokenizer):
        super().__init__(table)
        self.table, self.tokenizer = table, tokenizer

    def __missing__(self, piece: str) -> int:
        length = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= len(self.table) + CACHE_ENTRIES:
                self.clear()
                self.update(self.table)
            self[piece] = length
        return length


class TokenCounter:
    def __init__(self, content: str, table: dict[str, int]):
        specials = sorted((t["content"] for t in json.loads(content)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.length = _PieceLengths(table, Tokenizer.from_str(content)).__getitem__

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.length, self.pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(content: str, table: tuple[tuple[str, int], ...]) -> TokenCounter:
    return TokenCounter(content, dict(table))


def count_column(spark: SparkSession, text: Column, content: str) -> Column:
    """Number of tokens of each whole text as ``bigint``."""
    shared = spark.sparkContext.broadcast((content, tuple(frequent_piece_lengths(content).items())))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)
