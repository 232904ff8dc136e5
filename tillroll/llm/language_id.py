"""Language identification with a bidirectional gated recurrent network over bytes.

Every byte position gets language probabilities from a network that has read the bytes before it and, in a second
direction, the bytes after it.  A document's probabilities are the mean over its letters, so a text in two languages
is judged by the larger share.  Whole texts are read, cut into segments that the network runs through side by side.

The network is small enough to be trained by backpropagation through time in a few seconds, on passages of a bounded
number of labelled documents; ``PASSAGES_PER_LANGUAGE`` is that bound.  Texts that are null or hold no letter get
``und`` and a score of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.portions import portions

UNDETERMINED = "und"
#: Labelled passages used for training, about this many for each language, each of so many characters.
PASSAGES_PER_LANGUAGE = 1500
PASSAGE_CHARACTERS = 200

HIDDEN = 8
SEGMENT = 128
SEGMENTS_AT_ONCE = 2048

_LETTERS = np.zeros(256, np.float32)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_has_letter = regex.compile(r"\p{L}").search


@dataclass
class Direction:
    """One direction's weights: update gate, reset gate and candidate stacked, by input byte and by previous state."""

    by_byte: np.ndarray  # 3 * HIDDEN x 256
    by_state: np.ndarray  # 3 * HIDDEN x HIDDEN
    out: np.ndarray  # languages x HIDDEN


@dataclass
class ByteTagger:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray  # languages x 1

    def position_scores(self, steps: np.ndarray) -> np.ndarray:
        """Language scores at every position; ``steps`` holds bytes as time x segments."""
        scores = np.empty((len(steps), len(self.languages), steps.shape[1]), np.float32)
        for way, order in ((self.forward, range(len(steps))), (self.backward, range(len(steps) - 1, -1, -1))):
            half = np.full((3 * HIDDEN, 1), 0.5, np.float32)  # a sigmoid is a tanh of half the input
            half[2 * HIDDEN :] = 1
            by_byte, by_state = way.by_byte * half, way.by_state * half
            state = np.zeros((HIDDEN, steps.shape[1]), np.float32)
            given, kept = np.empty((2, 3 * HIDDEN, steps.shape[1]), np.float32)
            for t in order:
                by_byte.take(steps[t], axis=1, out=given, mode="clip")
                np.matmul(by_state, state, out=kept)
                gates = given[: 2 * HIDDEN]
                gates += kept[: 2 * HIDDEN]
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                candidate, recalled = given[2 * HIDDEN :], kept[2 * HIDDEN :]
                recalled *= gates[HIDDEN:]
                candidate += recalled
                np.tanh(candidate, out=candidate)
                candidate -= state
                candidate *= gates[:HIDDEN]
                state += candidate
                if way is self.forward:
                    np.matmul(way.out, state, out=scores[t])
                else:
                    scores[t] += way.out @ state
        scores += self.bias
        return scores

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over the letters of each text, as texts x languages; zeros where there is none."""
        data = [text.encode("utf-8") for text in texts]
        owners = np.repeat(np.arange(len(data)), [-(-len(d) // SEGMENT) for d in data])
        padded = np.frombuffer(b"".join(d + bytes(-len(d) % SEGMENT) for d in data), np.uint8).reshape(-1, SEGMENT)
        total = np.zeros((len(self.languages), len(data)))
        letters = np.zeros(len(data))
        for first in range(0, len(padded), SEGMENTS_AT_ONCE):
            steps = padded[first : first + SEGMENTS_AT_ONCE].T.astype(np.intp, order="C")
            owner = owners[first : first + SEGMENTS_AT_ONCE]
            weight = _LETTERS[steps]
            scores = self.position_scores(steps)
            np.exp(scores, out=scores)
            scores *= (weight / scores.sum(axis=1))[:, None]
            for language, by_segment in enumerate(scores.sum(axis=0)):
                total[language] += np.bincount(owner, by_segment, len(data))
            letters += np.bincount(owner, weight.sum(axis=0), len(data))
        return (total / np.maximum(letters, 1)).T


def _run(way: Direction, steps: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The direction's states with what backpropagation needs of each step."""
    state, kept = np.zeros((HIDDEN, steps.shape[1]), np.float32), []
    for x in steps:
        given, recalled = way.by_byte.take(x, axis=1), way.by_state @ state
        gates = 1 / (1 + np.exp(-given[: 2 * HIDDEN] - recalled[: 2 * HIDDEN]))
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        candidate = np.tanh(given[2 * HIDDEN :] + reset * recalled[2 * HIDDEN :])
        before, state = state, state + update * (candidate - state)
        kept.append((before, update, reset, candidate, recalled[2 * HIDDEN :], state))
    return kept


def _gradients(way: Direction, steps: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
    """Gradients of the direction's weights, going back through time; ``errors``: time x languages x segments."""
    later = np.zeros((HIDDEN, steps.shape[1]), np.float32)
    by_state, out = np.zeros_like(way.by_state), np.zeros_like(way.out)
    inputs = np.empty((len(steps), 3 * HIDDEN, steps.shape[1]), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        before, update, reset, candidate, recalled, state = kept[t]
        out += errors[t] @ state.T
        later = later + way.out.T @ errors[t]
        to_candidate = later * update * (1 - candidate**2)
        to_update = later * (candidate - before) * update * (1 - update)
        to_reset = to_candidate * recalled * reset * (1 - reset)
        inputs[t] = np.concatenate([to_update, to_reset, to_candidate])
        to_state = np.concatenate([to_update, to_reset, to_candidate * reset])
        by_state += to_state @ before.T
        later = later * (1 - update) + way.by_state.T @ to_state
    seen = np.zeros((steps.size, 256), np.float32)
    seen[np.arange(steps.size), steps.ravel()] = 1
    return [inputs.transpose(1, 0, 2).reshape(3 * HIDDEN, -1) @ seen, by_state, out]


def train(passages: list[tuple[str, str]], rounds: int = 300, length: int = 48, at_once: int = 128) -> ByteTagger:
    """Fit the network to (text, language) passages; the same passages give the same network.

    Without passages no language is known, and every text is undetermined.
    """
    chance = np.random.default_rng(7)
    languages = sorted({language for _, language in passages}) or [UNDETERMINED]
    by_language: list[list[np.ndarray]] = [[] for _ in languages]
    for text, language in passages:
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        by_language[languages.index(language)].append(np.pad(data, (0, max(0, length - len(data)))))
    normal = lambda *shape, scale: (chance.standard_normal(shape) * scale).astype(np.float32)
    weights = [
        *(w for _ in range(2) for w in (normal(3 * HIDDEN, 256, scale=0.3), normal(3 * HIDDEN, HIDDEN, scale=0.3), normal(len(languages), HIDDEN, scale=0.3))),
        np.zeros((len(languages), 1), np.float32),
    ]
    tagger = ByteTagger(languages, Direction(*weights[:3]), Direction(*weights[3:6]), weights[6])
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1 if passages else 1):
        labels = chance.integers(len(languages), size=at_once)  # every language as often
        steps = np.empty((length, at_once), np.uint8)
        for column, label in enumerate(labels):
            data = by_language[label][chance.integers(len(by_language[label]))]
            start = chance.integers(len(data) - length + 1)
            steps[:, column] = data[start : start + length]
        ahead, back = _run(tagger.forward, steps), _run(tagger.backward, steps[::-1])
        scores = np.stack([tagger.forward.out @ a[-1] + tagger.backward.out @ b[-1] for a, b in zip(ahead, back[::-1])]) + tagger.bias
        errors = np.exp(scores - scores.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        errors[:, labels, np.arange(at_once)] -= 1
        errors *= (_LETTERS[steps] / max(1, _LETTERS[steps].sum()))[:, None]
        gradients = [
            *_gradients(tagger.forward, steps, ahead, errors),
            *_gradients(tagger.backward, steps[::-1], back, errors[::-1]),
            errors.sum(axis=(0, 2))[:, None],
        ]
        rate = 0.02 * (1 - step / (rounds + 1))
        for weight, gradient, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def labelled_passages(
    documents: DataFrame, per_language: int = PASSAGES_PER_LANGUAGE, characters: int = PASSAGE_CHARACTERS
) -> list[tuple[str, str]]:
    """About ``per_language`` passages of each language, from documents and places within them picked by hash.

    Copies of a text count once for each language.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {row["lang"]: row["texts"] for row in labelled.groupBy("lang").agg(F.count_distinct("key").alias("texts")).collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang"))
    picked = labelled.where(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20))
    places = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    start = (1 + F.pmod(F.xxhash64("text", F.lit(1)), places)).cast("int")
    passages = picked.select("key", F.substring("text", start, F.lit(characters)).alias("text"), "lang").distinct().collect()
    return sorted((p["text"], p["lang"]) for p in passages)


def language_column(spark: SparkSession, text: Column, tagger: ByteTagger) -> Column:
    """Predicted language and its probability of each whole text, as ``struct<lang: string, score: double>``."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = shared.value
        names = np.array([*tagger.languages, UNDETERMINED])
        for texts in portions(batches):
            known = [text if text and _has_letter(text) else "" for text in texts.to_pylist()]
            probabilities = tagger.document_probabilities(known)
            best = np.where([bool(text) for text in known], probabilities.argmax(axis=1), len(names) - 1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(probabilities.max(axis=1).clip(0, 1))], ["lang", "score"])

    return predict.asNondeterministic()(text)  # or Spark would run the network again for every use of the result
