"""Alignment of two tokenizers' tokens on the same text, by coalescing their byte intervals.

A byte-level BPE and a piece BPE cut a text at different places.  Every token covers an interval of bytes.  All intervals of
both tokenizers are sorted by where they start; a running maximum of their ends tells how far the tokens so far reach, and
where a token starts at that maximum, a new group begins.  A group is thus the smallest stretch that both cut out of the
text.  Within groups, each token of the first tokenizer is paired with those of the second that it overlaps; pairs that also
end together are links.

Both tokenizers see the text with a leading space and take the strings of special tokens as plain text.  Null and empty texts
have no tokens, and neither has a text that one of them doesn't give back byte by byte.  Texts are aligned on their own, so
repeated rows get equal results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.byte_bpe import SPLIT_PATTERN
from tillroll.llm.portions import portions

#: Largest number of different links that every executor gets a copy of; more are joined by a shuffle.
BROADCAST_LINKS = 2_000_000


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE, given as a file of the ``tokenizers`` library, and a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, byte_level: str, pieces: bytes):
        settings, alphabet = json.loads(byte_level), byte_level_alphabet()
        specials = {token["content"] for token in settings["added_tokens"]}
        ids = {entry: i for entry, i in settings["model"]["vocab"].items() if entry not in specials}
        merges = [ids["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in settings["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError("ids have to follow the order of merges")
        self.first_bytes = {i: bytes(alphabet[c] for c in entry) for entry, i in ids.items()}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={b: i for i, b in self.first_bytes.items()}, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = {
            i: bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        }

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both for every text; none where the tokens don't give the text back."""
        spaced = [" " + text if text else "" for text in texts]
        first = [self.first.encode_ordinary(text) for text in spaced]
        second = self.second.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            whole = text.encode("utf-8")
            if b"".join(map(self.first_bytes.__getitem__, first[i])) != whole or b"".join(map(self.second_bytes.__getitem__, second[i])) != whole:
                first[i], second[i] = [], []
        return first, second


def groups_of(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group, from 0, of every token of both tokenizers, whose byte intervals end at ``first_ends`` and ``second_ends``."""
    ends = np.concatenate([first_ends, second_ends])
    starts = np.concatenate([[0], first_ends[:-1], [0], second_ends[:-1]]) if len(ends) else ends
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])) if len(ends) else 0
    return group[: len(first_ends)], group[len(first_ends) :]


def overlaps(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of the first and one of the second tokenizer that share a byte, as their positions."""
    begins = np.searchsorted(second_ends, np.concatenate([[0], first_ends])[:-1], side="right")
    counts = np.searchsorted(second_ends, first_ends, side="left") - begins + 1
    left = np.repeat(np.arange(len(first_ends)), counts)
    return left, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begins, counts)


@lru_cache(maxsize=2)
def _pair_of(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


class GroupWriter:
    """Writes groups of token ids as text, by a table of the digits of every id below ``ids``."""

    def __init__(self, ids: int):
        numbers = np.arange(ids)[:, None]
        powers = 10 ** np.arange(len(str(ids)) - 1, -1, -1)
        self.signs = np.pad(numbers // powers % 10 + ord("0"), ((0, 0), (0, 1))).astype(np.uint8)
        self.shown = np.pad(numbers >= powers, ((0, 0), (0, 1)), constant_values=True)
        self.shown[:, -2] = True  # the last digit of 0

    def write(self, groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All groups as one run of characters, ``a,a|b;a|b,b;``, and where each group ends there."""
        key = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
        order = np.argsort(key, kind="stable")
        key, numbers = key[order], np.concatenate(ids)[order]
        signs, shown = self.signs[numbers], self.shown[numbers]
        step = np.diff(key, append=key[-1:] + 1)
        signs[:, -1] = np.frombuffer(b",|;", np.uint8)[np.where(step == 0, 0, 1 + (key & 1))]
        return signs[shown], np.cumsum(shown.sum(axis=1))[(step > 0) & (key & 1 == 1)]


def alignment_column(spark: SparkSession, text: Column, byte_level: str, pieces: bytes) -> Column:
    """``struct<n_a, n_b, groups, links>`` of each whole text.

    ``groups`` lists the token ids of every group in order, as in ``5,17|9;3|2,80``: those of the first tokenizer, then those
    of the second.  ``links`` has a number for each link, which :func:`link_ids` takes apart.  ``byte_level`` is the content of a
    tokenizer file, ``pieces`` that of a model file; both are sent to the executors.
    """
    shared = spark.sparkContext.broadcast((byte_level, pieces))

    @F.arrow_udf("n_a bigint, n_b bigint, groups string, links array<bigint>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _pair_of(*shared.value)
        sizes = [np.zeros(max(known) + 1, np.int64) for known in (pair.first_bytes, pair.second_bytes)]
        for size, known in zip(sizes, (pair.first_bytes, pair.second_bytes)):
            size[list(known)] = list(map(len, known.values()))
        writer = GroupWriter(max(map(len, sizes)))
        for texts in portions(batches):
            found = pair.encode([text or "" for text in texts.to_pylist()])
            # Both tokenizers cover every text from end to end, so all texts together are one line of bytes.
            ids = tuple(np.fromiter(chain.from_iterable(side), np.int32) for side in found)
            counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in found]
            ends = [np.cumsum(size[i]) for size, i in zip(sizes, ids)]
            a, b = overlaps(*ends)
            together = ends[0][a] == ends[1][b]
            a, b = a[together], b[together]
            groups = groups_of(*ends)
            signs, group_ends = writer.write(groups, ids)
            until = np.cumsum(counts[0])  # tokens up to each text's end
            line = signs.tobytes()
            cuts = np.append(0, np.append(0, group_ends)[np.append(0, groups[0] + 1)[until]])
            yield pa.StructArray.from_arrays(
                [
                    *map(pa.array, counts),
                    pa.array([line[i : max(i, j - 1)].decode("ascii") for i, j in zip(cuts, cuts[1:])], pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(a, until)), pa.int32()), pa.array(ids[0][a].astype(np.int64) << 32 | ids[1][b])),
                ],
                ["n_a", "n_b", "groups", "links"],
            )

    return align(text)


def link_ids(link: Column) -> tuple[Column, Column]:
    """The two token ids that a link joins."""
    return F.shiftright(link, 32).cast("int"), link.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def link_counts(links: DataFrame) -> DataFrame:
    """``link, count, is_best`` of every different ``link``; the best of a token of the second tokenizer have its highest count."""
    counts = links.groupBy("link").count().withColumn("b", link_ids(F.col("link"))[1])
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("is_best"))


def rated_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` for every ``row`` of ``aligned`` that has ``links``: how many are a best one, and their counts' sum."""
    known = F.broadcast(counts) if counts.count() <= BROADCAST_LINKS else counts
    rated = aligned.select("row", F.explode("links").alias("link")).join(known, "link")
    return rated.groupBy("row").agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
