"""Quality grades by ordinal cumulative-link regression on hashed text features.

One weight vector gives every text a score; ordered thresholds on that score part the grades.  The model states for
each grade how likely a text is to reach it at least, which gives the expected grade and the tail probability that
selection uses.

Features are the distinct words and signs of the whole text, hashed into a fixed number of slots, with two signs of
its form: whether it holds words in capitals, and how much it repeats itself.  Words are hashed with array operations
over the bytes of many texts at a time.  A null or empty text has no features and gets the grade that the thresholds
alone imply; it is never selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT_BITS = 18
#: Rated texts used for fitting, about this many.
RATED_TEXTS = 6000
#: Bytes hashed at a time; longer texts are cut at blanks and their features united.
CHUNK = 4 << 20

_CAPITALS, _REPETITION = 0, 1  # slots 0 to 9 are kept for the text's form
_FORM_SLOTS = 10

_KIND = np.full(256, 3, np.uint8)  # blank, letter, digit or other sign
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIXED = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, slot and whether it is in capitals, of every run of letters, digits or signs."""
    kinds = _KIND[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=255))
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
    hashed = np.add.reduceat(_MIXED[_LOWER[data]] * _PLACES[np.minimum(place, 63, out=place)], starts)
    slots = (hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    capitals = np.add.reduceat((data >= 65) & (data <= 90), starts, dtype=np.int32)
    kept = kinds[starts] > 0
    return starts[kept], np.maximum(slots, _FORM_SLOTS)[kept], ((capitals == sizes) & (sizes > 1))[kept]


def text_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of all texts, one after the other, and where each text's slots end."""
    data = [(text or "").encode("utf-8") + b"\n" for text in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    ends, joined = np.cumsum(sizes), b"".join(data)
    seen: list[np.ndarray] = []
    words, capitals = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    first = 0
    while first < len(joined):
        last = min(first + CHUNK, len(joined))
        if last < len(joined):
            last = max(joined.rfind(b"\n", first, last), joined.rfind(b" ", first, last)) + 1 or last
        starts, slots, upper = _runs(np.frombuffer(joined, np.uint8, last - first, first))
        owner = np.searchsorted(ends, starts + first, side="right")
        words += np.bincount(owner, minlength=len(data))
        capitals += np.bincount(owner, upper, len(data)).astype(np.int64)
        seen.append(np.unique(owner << SLOT_BITS | slots))
        first = last
    pairs = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.int64)
    distinct = np.bincount(pairs >> SLOT_BITS, minlength=len(data))
    some = np.flatnonzero(words)
    form = [
        some[2 * capitals[some] > words[some]] << SLOT_BITS | _CAPITALS,
        some << SLOT_BITS | (_REPETITION + np.minimum(8 * distinct[some] // words[some], 8)),
    ]
    pairs = np.sort(np.concatenate([pairs, *form]))
    return pairs & ((1 << SLOT_BITS) - 1), np.searchsorted(pairs >> SLOT_BITS, np.arange(len(data)), side="right")


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than there are grades

    def tails(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of reaching at least grade 1, 2, ... as texts x thresholds."""
        return _sigmoid(_scores(self.weights, slots, ends)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _scores(weights: np.ndarray, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(weights[slots])])[ends], prepend=0.0)


def fit(slots: np.ndarray, ends: np.ndarray, grades: np.ndarray, n_grades: int = 0, rounds: int = 300, sparsity: float = 3e-4) -> OrdinalModel:
    """Penalised maximum likelihood; words that do not help keep a weight of zero.

    There are ``n_grades`` grades, or as many as occur if that is more.
    """
    count = max(n_grades, int(grades.max()) + 1)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    weights, thresholds = np.zeros(1 << SLOT_BITS), np.linspace(-1, 1, count - 1) if count > 2 else np.zeros(count - 1)
    padded = lambda t: np.concatenate([[-np.inf], t, [np.inf]])
    squares, bound_squares = np.full_like(weights, 1e-8), np.full_like(thresholds, 1e-8)
    for _ in range(rounds):
        score, bounds = _scores(weights, slots, ends), padded(thresholds)
        above, below = _sigmoid(bounds[grades + 1] - score), _sigmoid(bounds[grades] - score)
        inside = np.maximum(above - below, 1e-9)
        up, down = above * (1 - above) / inside / len(grades), below * (1 - below) / inside / len(grades)
        gradient = np.bincount(slots, (up - down)[owner], len(weights))
        to_bounds = (np.bincount(grades, -up, count + 1)[: count - 1]) + np.bincount(grades, down, count + 1)[1:count]
        squares += gradient**2
        bound_squares += to_bounds**2
        step = 0.3 / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        thresholds = np.sort(thresholds - 0.3 * to_bounds / np.sqrt(bound_squares))
    return OrdinalModel(weights, thresholds)


def fit_on_ratings(documents: DataFrame, ratings: DataFrame, n_grades: int, at_most: int = RATED_TEXTS) -> OrdinalModel:
    """Fit on ``ratings`` (doc_id, grade from 0) of ``documents``, taking about ``at_most`` of them by hash.

    Ratings without id or grade do not count, and of several ratings of one document the lowest does.
    Without any rating, every text reaches every grade with a probability of one half.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    count = rated.count()
    picked = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit((1 << 20) * at_most / max(count, 1)))

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        found, ends = text_slots(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(found, pa.int32()))

    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # bounded by at_most
    rows = sorted((r["doc_id"], r["grade"], r["slots"]) for r in chosen.select("doc_id", "grade", slots("text").alias("slots")).collect())
    if not rows:
        return OrdinalModel(np.zeros(1 << SLOT_BITS), np.zeros(n_grades - 1))
    ends = np.cumsum([len(r[2]) for r in rows])
    return fit(np.concatenate([np.array(r[2], np.int64) for r in rows]), ends, np.array([r[1] for r in rows]), n_grades)


def grade_column(spark: SparkSession, text: Column, model: OrdinalModel, wanted: int) -> Column:
    """``struct<expected_grade: double, tail_probability: double>``; the tail is that of reaching grade ``wanted``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, tail_probability double")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            tails = shared.value.tails(*text_slots(texts.to_pylist()))
            yield pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])], ["expected_grade", "tail_probability"])

    return grade(text)
