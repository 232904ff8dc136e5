"""Repetition coverage: the share of a text's characters that lie in repeated runs of words or in repeated lines.

Texts of boilerplate, lists and spam say the same thing over and over.  Every run of 5 to 10 words gets a rolling hash,
which grows from the hash of the run that is one word shorter; only runs whose shorter run occurs twice can do so
themselves, so each length looks at what the one before it left.  A text is turned down if runs and lines that stood there
before hold too many of its characters; where something occurs first, it does not count against the text.

Words are separated by ASCII blanks and lines by line feeds; both are compared as they are.  A null, empty or blank text
has no words and nothing that repeats, and is turned down as too short.  Texts are judged on their own, so repeated rows get
equal results.  Memory grows with the longest single text, as it is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.portions import portions

#: Largest share of a text's characters in runs of so many words, and in lines, that are equal to an earlier one.  These
#: are the limits that Rae et al. (2021) use for web text.
MOST_IN_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_IN_LINES = 0.20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Repetition:
    """Measures of several texts; every array has an entry for each text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray  # words in runs of the shortest length that occur twice, the first included
    in_runs: np.ndarray  # lengths x texts: share of the words' characters
    in_lines: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count + 1, base)
    found[0] = 1
    return np.multiply.accumulate(found)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of ``keys``, and which of them in that order equal the one before."""
    order = np.argsort(keys, kind="stable")
    return order, np.concatenate([[False], keys[order][1:] == keys[order][:-1]])[: len(keys)]


def _covered(begins: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run of ``size`` words that begins at one of ``begins``."""
    edge = np.zeros(count + 1, np.int64)
    edge[begins] += 1
    edge[begins + size] -= 1
    return np.cumsum(edge)[:-1] > 0


def measure(texts: list[bytes]) -> Repetition:
    """Measure whole texts given in UTF-8."""
    count = len(texts)
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    first = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data))[:-1])])
    back = _powers(_INVERSE, len(data))
    hash_of = lambda starts, ends: _mixed((hashes[ends] - hashes[starts]) * back[starts])

    edges = np.flatnonzero(np.diff(~_BLANK[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(first, starts, side="right") - 1
    length = chars[ends] - chars[starts]
    word_chars = np.bincount(owner, length, count).astype(np.int64)
    share = lambda part: part / np.maximum(word_chars, 1)

    words, salt = hash_of(starts, ends), _mixed(owner.astype(np.uint64) + _BASE)
    runs, at, size, in_runs = np.zeros(len(words), np.uint64), np.arange(len(words)), 0, []
    for wanted in MOST_IN_RUNS:
        while size < wanted:
            fits = at + size < len(words)
            at, runs = at[fits], runs[fits]
            same_text = owner[at + size] == owner[at]
            at, runs = at[same_text], runs[same_text]
            runs = _mixed(runs * _BASE + words[at + size])
            size += 1
        order, again = _grouped(runs ^ salt[at])
        covered = _covered(at[order[again]], size, len(words))
        in_runs.append(share(np.bincount(owner[covered], length[covered], count)))
        twice = np.sort(order[again | np.append(again[1:], False)])
        at, runs = at[twice], runs[twice]
        if len(in_runs) == 1:
            repeat_words = np.bincount(owner[_covered(at, size, len(words))], minlength=count)

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[held], line_ends[held]
    line_owner = np.searchsorted(first, line_starts, side="right") - 1
    order, again = _grouped(hash_of(line_starts, line_ends) ^ _mixed(line_owner.astype(np.uint64) + _BASE))
    again = order[again]
    in_words = np.concatenate([[0], np.cumsum(length)])
    line_chars = in_words[np.searchsorted(starts, line_ends)] - in_words[np.searchsorted(starts, line_starts)]
    return Repetition(
        n_words=np.bincount(owner, minlength=count),
        word_chars=word_chars,
        n_symbols=np.bincount(np.searchsorted(first, np.flatnonzero(_SYMBOLS[data]), side="right") - 1, minlength=count),
        n_dup_lines=np.bincount(line_owner[again], minlength=count),
        n_repeat_words=repeat_words,
        in_runs=np.array(in_runs),
        in_lines=share(np.bincount(line_owner[again], line_chars[again], count)),
    )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = ", ".join(f"{name} bigint" for name in _COUNTS) + ", in_runs double, in_lines double, repetitive boolean"


def repetition_column(text: Column) -> Column:
    """Counts of each whole text, its shares in repeated runs of 5 words and in repeated lines, and the verdict on it."""
    limits = np.array(list(MOST_IN_RUNS.values()))[:, None]

    @F.arrow_udf(_MEASURED)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            found = measure([text or b"" for text in texts.cast(pa.binary()).to_pylist()])
            repetitive = (found.in_runs > limits).any(axis=0) | (found.in_lines > MOST_IN_LINES)
            columns = [*(getattr(found, name).astype(np.int64) for name in _COUNTS), found.in_runs[0], found.in_lines, repetitive]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], [*_COUNTS, "in_runs", "in_lines", "repetitive"])

    return measured(text)
